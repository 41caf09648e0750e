"""Read and parse uploaded CSVs as whole files, since quoted fields may contain line breaks."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import ADMISSION_FIELDS_SCHEMA
from wardlens.functions import csv
from wardlens.sources.admission_files import select_typed_fields
from wardlens.sources.overlooked_files import read_skipped_files
from wardlens.sources.scratch import stored_meanwhile
from wardlens.sources.tables import UPLOADS, is_table
from wardlens.sources.text_files import read_whole_files, stream_whole_files

# Output table names for parsed records and for unreadable uploads.
RECORDS = "records"
FAILED = "failed"
UPLOAD_RECORDS_SCHEMA = (
    f"upload_id bigint, record_no bigint, field_count int, {ADMISSION_FIELDS_SCHEMA}"
)

_UPLOAD_COLUMNS = ("upload_id", "file_name", "uploaded_at")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads from a ``.parquet`` landing table or a directory of files.

    In a directory, every file counts as an upload, including empty files but excluding other tools'
    marker files. A file is treated as a new upload whenever its modification time changes.
    """
    if is_table(path):
        return UPLOADS.read_path(spark, path)
    files_df = read_whole_files(spark, path)
    return _files_to_uploads(files_df.unionByName(read_skipped_files(spark, path)))


def stream_uploads(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Read uploads as a stream; the streaming counterpart of ``read_uploads``.

    In a directory, each upload must have a unique path. Files whose names start with ``_`` or ``.``
    are treated as still being written.
    """
    if is_table(path):
        return UPLOADS.stream(spark, path, files_per_batch)
    return _files_to_uploads(stream_whole_files(spark, path, files_per_batch))


def split_uploads(uploads_df: DataFrame) -> DataFrame:
    """Explode uploads into one row per CSV ``record``.

    Each row has the upload's metadata, a ``readable`` flag and ``record_no`` (0 for the header).
    Invalid quoting makes the whole upload unreadable, as later record boundaries are unreliable.
    Empty and unreadable uploads yield one row with a null record; the latter keep ``csv_text``.
    """
    explode_expr = (
        "posexplode_outer(if(readable, records, NULL)) AS (record_no, record)"
    )
    return (
        uploads_df.withColumn("records", csv.split_records("csv_text"))
        .withColumn("readable", csv.all_records_valid("records"))
        .withColumn("csv_text", F.expr("if(readable, NULL, csv_text)"))
        .selectExpr(*_UPLOAD_COLUMNS, "readable", "csv_text", explode_expr)
        .withColumn("record_no", F.expr("bigint(record_no)"))
    )


def materialize_split_uploads(
    uploads_df: DataFrame,
) -> AbstractContextManager[DataFrame]:
    """Materialize the result of ``split_uploads`` for the duration of a ``with`` block.

    Each upload is read once, by a task that only finds record boundaries. Downstream stages read
    the stored records in input splits, so a large upload is parsed in parallel without a shuffle.
    """
    return stored_meanwhile(split_uploads(uploads_df), "split-uploads")


def list_uploads(split_df: DataFrame) -> DataFrame:
    """Return one row per upload, with its metadata and ``readable`` flag."""
    return split_df.filter("record_no = 0 OR record_no IS NULL").select(
        *_UPLOAD_COLUMNS, "readable"
    )


def parse_upload_records(split_df: DataFrame) -> DataFrame:
    """Parse each upload's records into the 21 admission fields, skipping the header."""
    records_df = split_df.filter("record_no > 0").withColumn(
        "fields", csv.split_fields("record")
    )
    with_field_count_df = records_df.withColumn("field_count", F.array_size("fields"))
    return select_typed_fields(
        with_field_count_df, ["upload_id", "record_no", "field_count"]
    )


def get_unreadable_uploads(split_df: DataFrame) -> DataFrame:
    """Return the uploads with invalid quoting, including their full CSV text."""
    return split_df.filter("NOT readable").select(*_UPLOAD_COLUMNS, "csv_text")


def _files_to_uploads(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "xxhash64(file, modified_ms) AS upload_id",
        "substring_index(file, '/', -1) AS file_name",
        "timestampadd(MILLISECOND, modified_ms, TIMESTAMP_NTZ'1970-01-01') AS uploaded_at",
        "text AS csv_text",
    )
