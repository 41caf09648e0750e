"""Incrementally maintained tables with atomic batch upserts.

Each table commits its ingestion state in the same version as its data, so upserts are idempotent
and a batch can safely be retried after an interruption.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.values import timestamp_ntz_literal
from wardlens.operators.aggregates import aggregate_billing, count_by
from wardlens.operators.batches import split_by_range, compute_range_upper_bounds
from wardlens.operators.columns import with_calendar_columns
from wardlens.settings import BROADCAST_BYTES
from wardlens.sources.filesystem import require_input
from wardlens.sources.key_count_files import read_run_lines, with_mergeable_counts
from wardlens.sources.scratch import checkpoint_with_metrics, new_scratch_path
from wardlens.sources.tables import ADMISSIONS, KEY_COUNT_LINES, UPLOADS
from wardlens.sources.uploads import (
    FAILED,
    RECORDS,
    UPLOAD_RECORDS_SCHEMA,
    read_uploads,
    materialize_split_uploads,
    parse_upload_records,
    get_unreadable_uploads,
    list_uploads,
)
from wardlens.sources.versions import FULL, Version, VersionedFolder

# Estimated memory per id in a broadcast table.
_BYTES_PER_ID = 40


class KeyTotals:
    """Cumulative patient counts per key across all merged count runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = VersionedFolder(spark, folder)

    def read(self) -> DataFrame:
        """Return each key's ``total_patients`` and the number of ``runs`` containing it."""
        schema = "composite_key string, total_patients bigint, runs bigint"
        return self._folder.read_current("totals", schema)

    def merged_runs(self) -> DataFrame:
        """Return the string id of each merged ``run`` and a ``checksum`` of its lines.

        A run is ``in_conflict`` if different lines later arrived under its id and were ignored.
        """
        schema = "run string, checksum bigint, in_conflict boolean"
        return self._folder.read_current("merged_runs", schema)

    def merge(self, lines: DataFrame) -> Version:
        """Merge the key-count lines of complete runs, skipping runs that are already merged."""
        lines = lines.withColumn("run", F.expr("string(count_run_id)"))
        run_totals = (
            with_mergeable_counts(lines)
            .filter("total_patients IS NOT NULL")
            .groupBy("run", "composite_key")
            .agg(F.expr("sum(total_patients) AS total_patients"), F.expr("1L AS runs"))
        )
        with self._folder.publish() as version:
            merged_runs = self.merged_runs()
            new_totals = run_totals.join(merged_runs, "run", "left_anti").drop("run")
            version.write_all(
                {
                    "totals": _merge_totals(self.read(), new_totals, ["composite_key"]),
                    "merged_runs": _merge_run_checksums(merged_runs, lines),
                }
            )
        return version


class MonthlySummary:
    """Patient and billing aggregates by admission month, region and insurer."""

    KEY = ("admission_year", "admission_month", "region", "insurance_provider")
    _SCHEMA = (
        "admission_year int, admission_month int, region string, insurance_provider string, "
        "patients bigint, billed_patients bigint, total_billing double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = VersionedFolder(spark, folder)

    def read(self) -> DataFrame:
        """Return the summary with averages. The table stores sums because they are additive."""
        return self._sums().selectExpr(
            "* EXCEPT (total_billing)",
            "try_divide(total_billing, billed_patients) AS avg_billing",
        )

    def applied_until(self) -> datetime | None:
        """Return the ``received_at`` high-water mark, or None before the first refresh."""
        latest = self._folder.latest()
        return latest and datetime.fromisoformat(latest.read_summary()["applied_until"])

    def refresh(self, admissions: DataFrame, until: datetime) -> Version:
        """Merge admissions received since the last refresh into their admission months.

        A naive ``until`` is treated as UTC. Ingestion must be complete up to that time: a
        late-arriving row with an earlier ``received_at`` would be missed.
        """
        if until.tzinfo:
            until = until.astimezone(timezone.utc).replace(tzinfo=None)
        since = self.applied_until()
        if since and until <= since:
            return self._folder.current()
        new_rows = admissions.filter(
            F.col("received_at") <= timestamp_ntz_literal(until)
        )
        if since:
            new_rows = new_rows.filter(
                F.col("received_at") > timestamp_ntz_literal(since)
            )
        new_totals = aggregate_billing(with_calendar_columns(new_rows), self.KEY).drop(
            "avg_billing"
        )
        with self._folder.publish() as version:
            version.write("summary", _merge_totals(self._sums(), new_totals, self.KEY))
            version.write_summary(applied_until=until.isoformat())
        return version

    def _sums(self) -> DataFrame:
        return self._folder.read_current("summary", self._SCHEMA)


class UploadedAdmissions:
    """Admission records from the latest readable upload of each file name.

    The table is merge-on-read: each batch writes only its own records and a manifest of all
    uploads. The manifest determines which records are current, so replacing a file does not
    rewrite any other file.
    """

    _UPLOADS_SCHEMA = (
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, readable boolean, "
        "batch_no bigint"
    )
    # Join key that matches only the first copy of an upload stored by multiple batches.
    _COPY = ["upload_id", "batch_no"]

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = VersionedFolder(spark, folder)

    def read(self) -> DataFrame:
        """Return the current records with the 21 admission fields."""
        return self._records().drop("batch_no")

    def files(self) -> DataFrame:
        """Return each file's current ``upload_id`` and its ``versions`` and ``records`` counts."""
        counts = count_by(
            self._stored(RECORDS, "upload_id bigint"), self._COPY, "records"
        )
        return (
            _get_latest_uploads(self._uploads())
            .join(counts, self._COPY, "left")
            .selectExpr(
                "file_name", "upload_id", "versions", "coalesce(records, 0) AS records"
            )
        )

    def failed_uploads(self) -> DataFrame:
        """Return the uploads quarantined for invalid quoting."""
        return self._failed().drop("batch_no")

    def apply(self, uploads: DataFrame) -> Version:
        """Upsert a batch of distinct uploads. Batches may overlap and arrive out of order.

        Each upload's text is read once and never shuffled.
        """
        with materialize_split_uploads(
            uploads
        ) as split_df, self._folder.publish() as version:
            batch_column = {"batch_no": F.lit(version.number).cast("bigint")}
            manifest = (
                self._uploads()
                .unionByName(list_uploads(split_df).withColumns(batch_column))
                .groupBy("upload_id", "file_name", "uploaded_at", "readable")
                .agg(F.expr("min(batch_no) AS batch_no"))
            )
            version.write("uploads", manifest)
            uploads_to_write = _drop_duplicate_and_stale_uploads(
                split_df, version.read("uploads"), version.number
            )
            tables = {
                RECORDS: parse_upload_records(uploads_to_write),
                FAILED: get_unreadable_uploads(uploads_to_write),
            }
            version.write_all(
                {name: df.withColumns(batch_column) for name, df in tables.items()}
            )
        return version

    def compact(self) -> Version:
        """Rewrite the table without superseded records, making earlier versions obsolete."""
        tables = {
            "uploads": self._uploads(),
            RECORDS: self._records(),
            FAILED: self._failed(),
        }
        with self._folder.publish(label=FULL) as version:
            version.write_all(tables)
        return version

    def _records(self) -> DataFrame:
        current = _get_latest_uploads(self._uploads())
        return self._stored(RECORDS, UPLOAD_RECORDS_SCHEMA).join(
            current, self._COPY, "left_semi"
        )

    def _failed(self) -> DataFrame:
        failed = self._uploads().filter("NOT readable")
        return self._stored(FAILED, UPLOADS.schema).join(
            failed, self._COPY, "left_semi"
        )

    def _stored(self, table: str, schema: str) -> DataFrame:
        return self._folder.read(
            table, f"{schema}, batch_no bigint", self._folder.since_full()
        )

    def _uploads(self) -> DataFrame:
        return self._folder.read_current("uploads", self._UPLOADS_SCHEMA)


def run_key_count_delivery(
    spark: SparkSession, key_counts_path: str, table_folder: str
) -> Version:
    """Merge the count runs at a path into the stored totals, skipping runs already merged.

    A run is identified by its folder name within the input path, so names must be unique.
    """
    return KeyTotals(spark, table_folder).merge(read_run_lines(spark, key_counts_path))


def run_summary_refresh(
    spark: SparkSession, admissions_path: str, table_folder: str, until: str
) -> Version:
    """Refresh the stored monthly summary up to a UTC ingestion time in ISO 8601 format."""
    admissions = ADMISSIONS.read_path(spark, admissions_path)
    return MonthlySummary(spark, table_folder).refresh(
        admissions, datetime.fromisoformat(until)
    )


def run_upload_batch(
    spark: SparkSession, uploads_path: str, table_folder: str
) -> Version:
    """Upsert the uploads at a path into an admission table, replacing earlier file versions."""
    return UploadedAdmissions(spark, table_folder).apply(
        read_uploads(spark, uploads_path)
    )


def run_upload_compaction(spark: SparkSession, table_folder: str) -> Version:
    """Compact an admission table, dropping the records of superseded uploads."""
    require_input(spark, table_folder)
    return UploadedAdmissions(spark, table_folder).compact()


def key_count_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all count runs in batches and return the resulting totals."""
    totals = KeyTotals(spark, new_scratch_path(spark, "key-totals"))
    for batch in split_by_range(KEY_COUNT_LINES.read(spark, sf_dir), "count_run_id"):
        totals.merge(batch)
    return totals.read()


def monthly_summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the monthly summary incrementally from all ingested admissions and return it."""
    admissions = ADMISSIONS.read(spark, sf_dir)
    summary = MonthlySummary(spark, new_scratch_path(spark, "monthly-summary"))
    for until in compute_range_upper_bounds(admissions, "received_at"):
        summary.refresh(admissions, until)
    return summary.read()


def upload_replace_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all uploads in batches and return the admission table's current files."""
    table = UploadedAdmissions(spark, new_scratch_path(spark, "uploaded-admissions"))
    for batch in split_by_range(UPLOADS.read(spark, sf_dir), "upload_id"):
        table.apply(batch)
    return table.files()


def _merge_totals(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in existing.columns
        if name not in keys
    ]
    return existing.unionByName(incoming).groupBy(*keys).agg(*sums)


def _merge_run_checksums(merged_runs: DataFrame, lines: DataFrame) -> DataFrame:
    incoming_checksums = lines.groupBy("run").agg(
        F.sum(F.hash("raw_line")).alias("delivered")
    )
    return merged_runs.join(incoming_checksums, "run", "full").selectExpr(
        "run",
        "coalesce(checksum, delivered) AS checksum",
        "coalesce(in_conflict OR checksum != delivered, false) AS in_conflict",
    )


def _drop_duplicate_and_stale_uploads(
    split_df: DataFrame, manifest: DataFrame, batch_no: int
) -> DataFrame:
    """Drop duplicate and stale uploads if the remaining ids fit within the broadcast threshold.

    Otherwise keep them all; they are filtered out on read and removed by compaction.
    """
    retained_uploads = _get_latest_uploads(manifest).unionByName(
        manifest.filter("NOT readable"), True
    )
    ids = retained_uploads.filter(f"batch_no = {batch_no}").select("upload_id")
    ids, metrics = checkpoint_with_metrics(ids, count="count(*)")
    if metrics["count"] * _BYTES_PER_ID > BROADCAST_BYTES.get(split_df.sparkSession):
        return split_df
    return split_df.join(F.broadcast(ids), "upload_id", "left_semi")


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    return (
        uploads.filter("readable")
        .groupBy("file_name")
        .agg(
            F.expr("max(struct(uploaded_at, upload_id, batch_no)) AS newest"),
            F.expr("count(*) AS versions"),
        )
        .selectExpr("file_name", "newest.upload_id", "newest.batch_no", "versions")
    )
