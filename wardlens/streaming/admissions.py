"""Streaming patient counts and billing aggregates over admissions.

These streams have no watermark because an admission may arrive months late and must still count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import CALENDAR_SCHEMA
from wardlens.operators.aggregates import aggregate_billing, count_by
from wardlens.operators.columns import with_calendar_columns
from wardlens.plans.counting import count_lines
from wardlens.plans.hospitals import get_top_hospitals
from wardlens.sources.key_count_files import KEY_COUNTS_SCHEMA
from wardlens.sources.tables import ADMISSION_LINES, ADMISSIONS, UPLOADS
from wardlens.sources.uploads import (
    FAILED,
    UPLOAD_RECORDS_SCHEMA,
    materialize_split_uploads,
    stream_uploads,
    parse_upload_records,
    get_unreadable_uploads,
)
from wardlens.sources.versions import Version
from wardlens.streaming.live import ROWS, AppendedTable, ReplacedTable, UpdatedTable
from wardlens.streaming.state import StateSize


class PatientCounts(UpdatedTable):
    """Running patient count per composite key over all admission lines.

    Truncated lines have names and dates in their keys, so key cardinality grows with the data.
    """

    source = ADMISSION_LINES
    schema = KEY_COUNTS_SCHEMA
    key = ("composite_key",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_lines(stream_df)


class MonthlyAdmissions(ReplacedTable):
    """Admission counts per month."""

    source = ADMISSIONS
    schema = "admission_year int, admission_month int, patients bigint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_by(
            with_calendar_columns(stream_df), ["admission_year", "admission_month"]
        )


class InsurerBilling(ReplacedTable):
    """Admission count and average billing amount per insurer."""

    source = ADMISSIONS
    schema = "insurance_provider string, patients bigint, billed_patients bigint, avg_billing double"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_billing(stream_df, ["insurance_provider"]).drop(
            "total_billing"
        )


class BusiestHospitals(ReplacedTable):
    """Top 15 hospitals by admission count. The state store holds counts for all hospitals.

    Counts never decrease, so the new ranking needs only the previous top 15 and the hospitals
    updated in the micro-batch. The rest of the state is never scanned.
    """

    source = ADMISSIONS
    schema = "volume_rank int, hospital string, patients bigint"
    output_mode = "update"
    state = StateSize.LARGE

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_by(stream_df, ["hospital"])

    def write(self, version: Version, batch_df: DataFrame) -> None:
        candidates_df = self.read().unionByName(get_top_hospitals(batch_df))
        counts_df = candidates_df.groupBy("hospital").agg(
            F.max("patients").alias("patients")
        )
        version.write(ROWS, get_top_hospitals(counts_df))


class IngestedUploads(AppendedTable):
    """Parsed records from all readable uploads in a landing table or a directory of files."""

    source = UPLOADS
    schema = f"{UPLOAD_RECORDS_SCHEMA}, {CALENDAR_SCHEMA}"

    def arriving(self, path: str, files_per_batch: int) -> DataFrame:
        return stream_uploads(self.spark, path, files_per_batch)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write(self, version: Version, batch_df: DataFrame) -> None:
        with materialize_split_uploads(batch_df) as split_df:
            self.append(
                version,
                ROWS,
                self.schema,
                with_calendar_columns(parse_upload_records(split_df)),
            )
            self.append(
                version, FAILED, UPLOADS.schema, get_unreadable_uploads(split_df)
            )

    def failed_uploads(self) -> DataFrame:
        """Return the uploads quarantined for invalid quoting."""
        return self.versions.read(FAILED, UPLOADS.schema, self.current_versions())


def patient_count_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all admission lines and return the final patient counts."""
    return PatientCounts.over(spark, sf_dir)


def monthly_admissions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all admissions and return the final monthly counts."""
    return MonthlyAdmissions.over(spark, sf_dir)


def avg_billing_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all admissions and return the final average billing amount per insurer."""
    return InsurerBilling.over(spark, sf_dir)


def hospital_volume_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all admissions and return the top hospitals by admission count."""
    return BusiestHospitals.over(spark, sf_dir)


def upload_ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all uploads and summarize the ingested records per upload."""
    return (
        IngestedUploads.over(spark, sf_dir)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("records"),
            F.count("admission_date").alias("dated_records"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
            F.avg("billing_amount").alias("avg_billing"),
        )
    )
