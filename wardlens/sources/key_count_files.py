"""Key-count files: headerless, unquoted UTF-8 TSV with a composite key and a patient count."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.concurrency import run_concurrently
from wardlens.fields import NO, YES
from wardlens.functions.csv import BYTE_ORDER_MARK
from wardlens.functions.keys import is_line_safe_key
from wardlens.functions.labels import is_yes_or_no
from wardlens.functions.values import decimal_number
from wardlens.operators.aggregates import count_by
from wardlens.operators.columns import with_pushdown_barrier, with_key_parts
from wardlens.operators.joins import GroupStats
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import checkpoint_rows
from wardlens.sources.tables import KEY_COUNT_LINES, is_table
from wardlens.sources.text_files import list_files, read_numbered_lines
from wardlens.sources.versions import VERSION_NAME_PATTERN, Version

KEY_COUNTS_SCHEMA = "composite_key string, total_patients bigint"
COUNTS = "counts"
UNWRITABLE_KEYS = "unwritable_keys"
# A merge accepts counts of up to twelve digits.
MAX_LINE_COUNT = 999_999_999_999

_LINE_SCHEMA = "composite_key string, count_text string"
_MERGEABLE_LINE_PATTERN = r"\A[^\t]++\t *+([+-]?[0-9]{1,12}) *+\z"
# Matches a file in a published version, capturing the output folder and the version number.
_VERSIONED_PATH_PATTERN = rf"^(.*)/{VERSION_NAME_PATTERN.pattern}/"
_NON_COUNTS_PATH_PATTERN = rf"/{VERSION_NAME_PATTERN.pattern}/(?!{COUNTS}/)"
_DUPLICATES_PER_CHUNK = 100_000


def read_key_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_run_lines``, with a ``line_id`` that is stable across file moves and reruns.

    For file input, it hashes the run id, the line text and the line's occurrence number among its
    duplicates in the run.
    """
    if is_table(path):
        return KEY_COUNT_LINES.read_path(spark, path)
    line_counts = count_by(
        read_run_lines(spark, path), ["count_run_id", "count_file", "raw_line"], "n"
    )
    duplicates_window = Window.partitionBy("count_run_id", "raw_line").orderBy(
        "count_file"
    )
    chunk_starts = f"explode(sequence(last - n + 1, last, {_DUPLICATES_PER_CHUNK}))"
    occurrences = (
        f"explode(sequence(first, least(first + {_DUPLICATES_PER_CHUNK - 1}, last)))"
    )
    return (
        line_counts.withColumn("last", F.sum("n").over(duplicates_window))
        .withColumn("first", F.expr(chunk_starts))
        .withColumn("occurrence", F.expr(occurrences))
        .withColumn("line_id", F.xxhash64("count_run_id", "raw_line", "occurrence"))
        .select("line_id", "count_run_id", "count_file", "raw_line")
    )


def read_run_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw_line`` with ``count_run_id``, ``count_file`` and ``line_id`` or ``line_no``.

    The path is a ``.parquet`` landing table or raw files. For raw files, a count run is either a
    folder of files or the output of a counting job, in which case only the current version's
    counts are read. The run id is the run's folder relative to ``path``, or the folder name if
    ``path`` points directly at the run.
    """
    if is_table(path):
        return KEY_COUNT_LINES.read_path(spark, path)
    lines = _with_run_id(
        read_numbered_lines(spark, path, skipped=_NON_COUNTS_PATH_PATTERN), spark, path
    )
    versioned_files = _with_run_id(list_files(spark, path), spark, path).filter(
        "version IS NOT NULL"
    )
    current_versions = versioned_files.groupBy("count_run_id").agg(
        F.max("version").alias("current"), F.sum("length").alias("size")
    )
    return (
        GroupStats(current_versions, ["count_run_id"], size="size")
        .attach_to(lines, "left")
        .filter("version IS NULL OR version = current")
        .selectExpr("count_run_id", "file AS count_file", "line_no", "raw_line")
    )


def parse_key_counts(lines: DataFrame) -> DataFrame:
    """Add ``composite_key``, its four parts, ``total_patients`` and ``status`` to each line.

    This is the lenient parser used by the aid page: it accepts any decimal count and ignores text
    after a second tab. ``status`` is the first failed validation check, or ``usable``.
    """
    columns = (
        "struct(substring_index(raw_line, '\t', 1), get(split(raw_line, '\t', 3), 1))"
    )
    split_df = lines.selectExpr(
        "*", f"inline(array(CAST({columns} AS struct<{_LINE_SCHEMA}>)))"
    )
    typed_df = with_pushdown_barrier(
        with_key_parts(split_df), "total_patients", decimal_number("count_text")
    )
    status = (
        F.when(F.isnull("aid_eligible"), "short_key")
        .when(~is_yes_or_no("aid_eligible"), "other_aid")
        .when(F.isnull("total_patients"), "bad_count")
        .otherwise("usable")
    )
    return typed_df.withColumn("status", status).drop("raw_line", "count_text")


def get_valid_key_counts(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have a yes/no aid status and a valid count."""
    # A cheap substring prefilter avoids parsing the many lines with a pending aid status.
    candidates = lines.filter(
        f"contains(raw_line, '_{YES}') OR contains(raw_line, '_{NO}')"
    )
    return parse_key_counts(candidates).filter("status = 'usable'").drop("status")


def with_mergeable_counts(lines: DataFrame) -> DataFrame:
    """Add ``composite_key`` and ``total_patients``; the count is null for unmergeable lines.

    This is the strict parser used by merges: it requires a key, exactly one tab and an integer.
    """
    count = F.expr(
        f"try_cast(regexp_extract(raw_line, r'{_MERGEABLE_LINE_PATTERN}', 1) AS BIGINT)"
    )
    parsed_df = with_pushdown_barrier(lines, "total_patients", count)
    return parsed_df.withColumn("composite_key", F.substring_index("raw_line", "\t", 1))


def write_key_counts(version: Version, counts: DataFrame) -> None:
    """Write key-count files, routing keys that would break the line format to a separate table."""
    counts = checkpoint_rows(counts)
    is_writable = is_line_safe_key("composite_key")
    # Readers strip a file's leading BOM, so prepend another if the first key starts with one.
    is_first_row = f"monotonically_increasing_id() % {2**33} = 0"
    has_bom = f"startswith(composite_key, '{BYTE_ORDER_MARK}')"
    bom_prefix = f"if({is_first_row} AND {has_bom}, '{BYTE_ORDER_MARK}', '')"
    lines = counts.filter(is_writable).selectExpr(
        f"concat({bom_prefix}, composite_key, '\t', total_patients)"
    )
    run_concurrently(
        version.spark,
        [
            lambda: lines.write.text(version.path(COUNTS), lineSep="\n"),
            lambda: version.write(UNWRITABLE_KEYS, counts.filter(~is_writable)),
        ],
    )


def read_key_counts(version: Version) -> DataFrame:
    """Read all of a version's key-count files using ``KEY_COUNTS_SCHEMA``."""
    columns = (
        "struct(substring_index(value, '\t', 1), substring_index(value, '\t', -1))"
    )
    lines = version.spark.read.text(version.path(COUNTS), lineSep="\n")
    return lines.selectExpr(
        f"inline(array(CAST({columns} AS struct<{KEY_COUNTS_SCHEMA}>)))"
    )


def read_all_key_counts(version: Version) -> DataFrame:
    """Return the union of a version's key-count files and its table of unwritable keys."""
    return read_key_counts(version).unionByName(
        version.read(UNWRITABLE_KEYS, KEY_COUNTS_SCHEMA)
    )


def _with_run_id(files: DataFrame, spark: SparkSession, root_path: str) -> DataFrame:
    """Add ``count_run_id`` and, for published job output, ``version`` from each ``file`` path."""
    root_depth = len(re.split("/+", Location(spark, root_path).qualified()))
    captures = (
        F.regexp_extract("file", _VERSIONED_PATH_PATTERN, group) for group in (1, 2)
    )
    output_folder, version = (F.nullif(capture, F.lit("")) for capture in captures)
    folders = F.split(
        F.coalesce(output_folder, F.regexp_extract("file", "^(.*)/", 1)), "/+"
    )
    relative_parts = F.slice(
        folders, F.least(F.size(folders), F.lit(root_depth + 1)), F.size(folders)
    )
    run_id = F.url_decode(
        F.replace(F.array_join(relative_parts, "/"), F.lit("+"), F.lit("%2B"))
    )
    return files.withColumns({"count_run_id": run_id, "version": version})
