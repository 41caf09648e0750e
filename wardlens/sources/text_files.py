"""Read raw text files as numbered lines or as one row per file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions import csv
from wardlens.operators.joins import GroupStats
from wardlens.settings import WHOLE_FILE_BYTES
from wardlens.sources.filesystem import require_input
from wardlens.sources.tables import UNLIMITED_FILE_AGE


def read_numbered_lines(
    spark: SparkSession, path: str, skipped: str | None = None
) -> DataFrame:
    """Read every line under a path as ``file``, ``line_no`` (1-based) and ``raw_line``.

    Lines end with LF or CRLF. Before any file is opened, its size in the listing determines
    whether it is read whole or split across tasks. Files whose path matches the ``skipped`` regex
    are not opened.
    """
    require_input(spark, path)
    is_small = F.expr(f"_metadata.file_size <= {WHOLE_FILE_BYTES.get(spark)}")
    small_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True).filter(
        is_small
    )
    large_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        ~is_small
    )
    if skipped:
        is_included = ~F.col("_metadata.file_path").rlike(skipped)
        small_df = small_df.filter(is_included)
        large_df = large_df.filter(is_included)
    without_cr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    lines = _number_lines_within_files(small_df).unionByName(
        _number_lines_across_blocks(large_df)
    )
    return lines.selectExpr("file", "line_no", f"{without_cr} AS raw_line")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file Spark discovers as ``file``, ``modified_ms``, ``length`` and ``text``."""
    require_input(spark, path)
    return _decode_binary_files(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def stream_whole_files(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Like ``read_whole_files``, but as a stream that processes each file path once."""
    require_input(spark, path)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return _decode_binary_files(
        reader.load(path, "binaryFile", schema, maxFileAge=UNLIMITED_FILE_AGE)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the input files of ``read_numbered_lines`` as ``file``, ``length`` and ``modified``."""
    require_input(spark, path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS file", "length", "modificationTime AS modified"
    )


def listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file names, sizes and modification times under a path without reading contents."""
    files = read_whole_files(spark, path)
    digest = "hex(coalesce(bit_xor(xxhash64(file, length, modified_ms)), 0))"
    return files.selectExpr(digest).first()[0]


def _number_lines_within_files(files: DataFrame) -> DataFrame:
    lines = F.posexplode(csv.split_lines("value")).alias("place", "line")
    return files.select("_metadata.file_path", lines).selectExpr(
        "file_path AS file", "place + 1L AS line_no", "line"
    )


def _number_lines_across_blocks(lines: DataFrame) -> DataFrame:
    """Number lines in two passes: count lines per block, then offset by the preceding blocks."""
    lines = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        lines.groupBy("file", "start", "block")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        .withColumn(
            "lines_before", F.coalesce(F.sum("lines").over(preceding_window), F.lit(0))
        )
        .drop("file", "start")
    )
    # Both passes must use the same input splits. If they differ, fail rather than misnumber lines.
    line_no = """CASE WHEN place - first_place BETWEEN 0 AND lines - 1
        THEN lines_before + place - first_place + 1
        ELSE raise_error(concat('Blocks changed while reading ', file)) END AS line_no"""
    lines_with_offsets = GroupStats(block_offsets, ["block"], size="lines").attach_to(
        lines, "left"
    )
    return lines_with_offsets.selectExpr("file", line_no, "line")


def _decode_binary_files(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "path AS file",
        "unix_millis(modificationTime) AS modified_ms",
        "length",
        "string(content) AS text",
    )
