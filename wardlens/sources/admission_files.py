"""Parse admission CSV lines into typed records, indexing fields from either end of the record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import ADMISSION_FIELDS
from wardlens.functions import csv
from wardlens.functions.values import decimal_number, whole_number
from wardlens.sources.filesystem import require_input
from wardlens.sources.tables import ADMISSION_LINES, is_table
from wardlens.sources.text_files import list_files, read_numbered_lines

# 1-based position of each field from the start of a record.
FIELD_POSITIONS = {name: position for position, name in enumerate(ADMISSION_FIELDS, 1)}
# Positions of the patient group key fields, relative to the end of a record.
KEY_POSITIONS = {
    "region": -6,
    "area_type": -5,
    "emergency_risk": -4,
    "aid_eligible": -2,
}
MIN_KEY_FIELDS = 6
LINE_KEY = ("file_id", "line_no")


def read_admission_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical lines of admission files as ``file_id``, ``line_no`` and ``raw_line``.

    The path is a ``.parquet`` landing table of lines, a CSV file or a folder of CSV files. For CSV
    input, ``file_id`` is the file path.
    """
    if is_table(path):
        return ADMISSION_LINES.read_path(spark, path)
    return read_numbered_lines(spark, path).withColumnRenamed("file", "file_id")


def list_admission_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file_id`` of ``read_admission_lines`` with its ``size`` and ``received_at``.

    For CSV files, these are the size in bytes and the UTC modification time. For a landing table,
    they are the line count and the UTC time of the latest write. Line contents are not read.
    """
    if is_table(path):
        lines = spark.read.schema(ADMISSION_LINES.schema).parquet(path)
        modified_times = lines.selectExpr(
            "file_id", "_metadata.file_modification_time AS modified"
        )
        files = modified_times.groupBy("file_id").agg(
            F.count("*").alias("length"), F.max("modified").alias("modified")
        )
    else:
        files = list_files(spark, path).withColumnRenamed("file", "file_id")
    modified_utc = (
        "timestampadd(MICROSECOND, unix_micros(modified), TIMESTAMP_NTZ'1970-01-01')"
    )
    return files.selectExpr(
        "file_id", "length AS size", f"{modified_utc} AS received_at"
    )


def read_admission_csv(
    spark: SparkSession, path: str, multi_line: bool = False, escape: str = '"'
) -> DataFrame:
    """Read CSV files with headers into the 21 typed fields in one pass of Spark's CSV reader.

    Use only for trusted files: invalid quoting is not detected and lines are not numbered.
    ``multi_line`` allows line breaks in quoted fields, but each file is then read by a single
    task. ``escape`` is the character that escapes a quote inside a quoted field.
    """
    require_input(spark, path)
    schema = ", ".join(f"{name} string" for name in ADMISSION_FIELDS)
    raw_df = spark.read.csv(
        path, schema, header=True, escape=escape, multiLine=multi_line
    )
    return _cast_numeric_fields(raw_df)


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and add ``fields``, which is null for blank or invalidly quoted lines."""
    fields = F.when(_is_valid_record(), csv.split_fields("raw_line"))
    return _drop_headers(lines).withColumn("fields", fields)


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid, non-blank data lines with their parsed ``fields``."""
    return (
        _drop_headers(lines)
        .filter(_is_valid_record())
        .withColumn("fields", csv.split_fields("raw_line"))
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with invalid quoting."""
    return _drop_headers(lines).filter(~csv.is_valid_record("raw_line"))


def select_typed_fields(records: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Select ``extra_cols`` and the 21 admission fields, extracted from ``fields`` by position.

    Missing, empty and unparseable fields are null; surplus trailing fields are dropped.
    """
    field_cols = {
        name: csv.non_empty_field("fields", i) for name, i in FIELD_POSITIONS.items()
    }
    return _cast_numeric_fields(
        records.withColumns(field_cols).selectExpr(*extra_cols, *ADMISSION_FIELDS)
    )


def parse_admission_records(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse valid data lines into typed records with ``file_id``, ``line_no`` and ``extra_cols``."""
    return select_typed_fields(parse_valid_lines(lines), [*LINE_KEY, *extra_cols])


def extract_key_fields(lines: DataFrame) -> DataFrame:
    """Extract the patient group key from each record with at least ``MIN_KEY_FIELDS`` fields.

    Indexing from the end still finds the key when an unquoted comma has shifted earlier fields.
    """
    key_cols = [
        csv.field("last_fields", i).alias(name) for name, i in KEY_POSITIONS.items()
    ]
    # Filtering on the field count would split each line a second time.
    key_array = F.when(
        F.array_size("last_fields") >= MIN_KEY_FIELDS, F.array(F.struct(key_cols))
    )
    return (
        parse_valid_lines(lines)
        .withColumn("field_count", F.array_size("fields"))
        .withColumn("line_end", csv.trim_to_last_fields("raw_line", MIN_KEY_FIELDS))
        .withColumn("last_fields", csv.split_fields("line_end"))
        .select(*LINE_KEY, "field_count", F.inline(key_array))
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1")


def _is_valid_record() -> Column:
    return ~csv.is_blank("raw_line") & csv.is_valid_record("raw_line")


def _cast_numeric_fields(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"age": whole_number("age"), "billing_amount": decimal_number("billing_amount")}
    )
