"""Load jobs for prepared admission tables: typed fields plus admission date, year and month."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import CALENDAR_SCHEMA
from wardlens.operators.columns import with_calendar_columns
from wardlens.operators.joins import GroupStats
from wardlens.operators.ranking import with_row_number
from wardlens.plans.analysis import AVG_BILLING, HOSPITAL_VOLUME, run_table_analysis
from wardlens.sources.admission_files import (
    parse_admission_records,
    invalid_lines,
    list_admission_files,
    read_admission_lines,
)
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.tables import ADMISSION_LINES, ADMISSIONS
from wardlens.sources.versions import Version, VersionedFolder

PREPARED = "admissions"
INVALID_LINES = "invalid_lines"
MONTH_COLUMNS = ("admission_year", "admission_month")
# Multiplier for the surrogate key: admission_id = file_no * MAX_LINES_PER_FILE + line_no.
MAX_LINES_PER_FILE = 10**11

_log = logging.getLogger(__name__)


def run_admission_load(
    spark: SparkSession, input_path: str, output_folder: str
) -> Version:
    """Load raw admission files into the ``admissions`` table.

    Any job or report that reads landed admissions also accepts the output folder as input.
    ``admission_id`` is derived from the file's position in name order and the line number, and
    ``received_at`` is the file's modification time, so reloading the same files is idempotent.

    Lines with invalid quoting go to ``invalid_lines``. The summary holds the ``records`` count.
    """
    lines = read_admission_lines(spark, input_path)
    files = with_row_number(
        list_admission_files(spark, input_path), ["file_id"], "file_no"
    )
    lines_with_ids = (
        GroupStats(files, ["file_id"], size="size")
        .attach_to(lines)
        .withColumn("admission_id", F.expr(f"file_no * {MAX_LINES_PER_FILE} + line_no"))
    )
    prepared = with_calendar_columns(
        parse_admission_records(lines_with_ids, "admission_id", "received_at")
    )
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write_all({PREPARED: prepared, INVALID_LINES: invalid_lines(lines)})
        record_count = output.read(PREPARED).count()
        output.write_summary(records=record_count)
    _log.info("Loaded %d records into %s", record_count, output.folder)
    return output


def run_load_to_report(
    spark: SparkSession, input_path: str, table_folder: str
) -> Version:
    """Load raw admission files and publish the analysis of the stored table under ``analysis``."""
    run_admission_load(spark, input_path, table_folder)
    return run_table_analysis(spark, table_folder, f"{table_folder}/analysis")


def run_calendar_table(
    spark: SparkSession, admissions_path: str, output_folder: str
) -> Version:
    """Write landed admissions to the ``admissions`` table, partitioned by year and month.

    Rebalancing writes a small partition as one file and splits a skewed one across tasks.
    """
    admissions = with_calendar_columns(ADMISSIONS.read_path(spark, admissions_path))
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write(
            PREPARED,
            admissions.hint("rebalance", *MONTH_COLUMNS),
            partition_by=MONTH_COLUMNS,
        )
    return output


def read_month(
    spark: SparkSession, folder: str, year: int | None, month: int | None
) -> DataFrame:
    """Read one month of a calendar table with partition pruning; ``None`` selects null dates."""
    output = VersionedFolder(spark, folder).current()
    admissions = output.read(PREPARED, f"{ADMISSIONS.schema}, {CALENDAR_SCHEMA}")
    return admissions.filter(
        F.col("admission_year").eqNullSafe(year)
        & F.col("admission_month").eqNullSafe(month)
    )


def admission_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw admission lines and return the prepared table."""
    folder = new_scratch_path(spark, "loaded-admissions")
    admissions = run_admission_load(spark, ADMISSION_LINES.path(sf_dir), folder).read(
        PREPARED
    )
    return admissions.drop("admission_id", "received_at")


def load_to_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the load and analysis end to end and return the hospital and billing bar chart data."""
    folder = new_scratch_path(spark, "load-to-report")
    output = run_load_to_report(spark, ADMISSION_LINES.path(sf_dir), folder)
    hospitals = output.read(HOSPITAL_VOLUME).selectExpr(
        f"'{HOSPITAL_VOLUME}'",
        "volume_rank",
        "hospital",
        "double(patients)",
        "string(patients)",
    )
    insurers = output.read(AVG_BILLING).selectExpr(
        f"'{AVG_BILLING}'",
        "billing_rank",
        "insurance_provider",
        "avg_billing",
        "billing_label",
    )
    bars = hospitals.union(insurers).toDF(
        "chart", "bar_rank", "bar_name", "figure", "bar_label"
    )
    return bars.withColumn(
        "loaded_records", F.lit(output.read_summary()["records"]).cast("bigint")
    )


def admission_calendar_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the month-partitioned table and read back each admission's date, year and month."""
    output = run_calendar_table(
        spark, ADMISSIONS.path(sf_dir), new_scratch_path(spark, "calendar")
    )
    admissions = output.read(PREPARED)
    return admissions.select(
        "admission_id", "date_of_admission", "admission_date", *MONTH_COLUMNS
    )
