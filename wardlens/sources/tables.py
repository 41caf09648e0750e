"""Parquet landing tables, each read with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.fields import ADMISSION_FIELDS_SCHEMA
from wardlens.sources.filesystem import Location, require_input
from wardlens.sources.versions import VersionedFolder

FILES_PER_BATCH = 1000
# By default, a stream skips new files modified more than a week before the latest file.
UNLIMITED_FILE_AGE = "36500d"

# Below the minimum, a shuffle costs more than it saves; above the maximum, there are enough splits.
_REPARTITION_MIN_BYTES = 512 * 1024
_REPARTITION_MAX_BYTES_PER_CORE = 16 * 1024**2


class InvalidInputError(ValueError):
    """Raised when an input exists but does not meet a job's requirements."""


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as the file or folder ``<name>.parquet``.

    The output folder of a job that publishes a table of this name is accepted in place of either
    the data folder or the table path.

    CSV text costs far more to parse than to read. If a table of CSV text is too small to give each
    core an input split, it is first repartitioned by the ``spread_by`` columns.
    """

    name: str
    schema: str
    spread_by: tuple[str, ...] = ()

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from a data folder."""
        return self.read_path(spark, self.path(folder))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a table with this schema from any path."""
        path = self._locate(spark, path)
        self._require_columns(spark, path)
        df = self.scan(spark, path)
        if self.spread_by:
            size = Location(spark, path).size()
            cores = spark.sparkContext.defaultParallelism
            if _REPARTITION_MIN_BYTES < size < cores * _REPARTITION_MAX_BYTES_PER_CORE:
                return df.repartition(cores, *self.spread_by)
        return df

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns from a path, without validation or repartitioning."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the existing files at a path, then new files as they arrive."""
        self._require_columns(spark, path)
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        parent, slash, name = path.rstrip("/").rpartition("/")
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(self.schema).parquet(f"{parent}{slash}{{{name}}}")

    def _locate(self, spark: SparkSession, path: str) -> str:
        if is_table(path) and Location(spark, path).exists():
            return path
        latest_version = VersionedFolder(
            spark, path.removesuffix(self.path(""))
        ).latest()
        return latest_version.path(self.name) if latest_version else path

    def _require_columns(self, spark: SparkSession, path: str) -> None:
        """Check one file's schema for missing columns, which Spark would fill with nulls."""
        require_input(spark, path)
        actual_cols = {name.lower() for name in Location(spark, path).parquet_columns()}
        expected_cols = StructType.fromDDL(self.schema).names if actual_cols else []
        if missing := [name for name in expected_cols if name not in actual_cols]:
            raise InvalidInputError(
                f"{path} lacks the {self.name} columns {', '.join(missing)}"
            )


def is_table(path: str) -> bool:
    """Return whether an input path refers to a landing table rather than raw text files."""
    return path.rstrip("/").endswith(".parquet")


ADMISSIONS = Table(
    "admissions",
    f"admission_id bigint, {ADMISSION_FIELDS_SCHEMA}, received_at timestamp_ntz",
)
ADMISSION_LINES = Table(
    "admission_lines",
    "file_id bigint, line_no bigint, raw_line string",
    spread_by=("file_id", "line_no"),
)
UPLOADS = Table(
    "uploads",
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string",
    spread_by=("upload_id",),
)
KEY_COUNT_LINES = Table(
    "key_count_lines",
    "line_id bigint, count_run_id bigint, count_file string, raw_line string",
)
LABEL_PAIRS = Table(
    "label_pairs",
    "batch_id bigint, region string, area_type string, emergency_risk string, "
    "aid_eligible string, predicted_aid string, total_patients bigint, logged_at timestamp_ntz",
)
METRIC_SAMPLES = Table(
    "metric_samples",
    "run_id bigint, series string, elapsed_ms bigint, sampled_at timestamp_ntz, "
    "metric_value double",
)
METRIC_HISTORIES = Table(
    "metric_histories", "snapshot_id bigint, series string, readings array<double>"
)
