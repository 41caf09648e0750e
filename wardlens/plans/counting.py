"""Patient counts per group, and the key-count files used to exchange them between sites."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.concurrency import run_concurrently
from wardlens.fields import GROUP_FIELDS, KEY_PARTS
from wardlens.functions.keys import composite_key
from wardlens.operators.aggregates import count_by
from wardlens.sources.admission_files import extract_key_fields, read_admission_lines
from wardlens.sources.key_count_files import (
    MAX_LINE_COUNT,
    parse_key_counts,
    read_all_key_counts,
    read_key_counts,
    read_run_lines,
    with_mergeable_counts,
    write_key_counts,
)
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.tables import ADMISSION_LINES, ADMISSIONS, KEY_COUNT_LINES
from wardlens.sources.versions import Version, VersionedFolder

UNUSABLE_LINES = "unusable_lines"


def count_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count ``total_patients`` per ``composite_key`` built from ``key_columns``."""
    keys = df.select(composite_key(key_columns).alias("composite_key"))
    return count_by(keys, ["composite_key"], "total_patients")


def count_lines(lines: DataFrame) -> DataFrame:
    """Count ``total_patients`` per ``composite_key`` in raw admission lines; supports streaming."""
    return count_keys(extract_key_fields(lines), KEY_PARTS)


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one total per key, regardless of input order."""
    return counts.groupBy("composite_key").agg(
        F.expr("sum(total_patients) AS total_patients")
    )


def run_patient_count(
    spark: SparkSession, input_path: str, output_folder: str
) -> Version:
    """Count patients per key in raw admission files and publish key-count files."""
    counts = count_lines(read_admission_lines(spark, input_path))
    with VersionedFolder(spark, output_folder).publish() as output:
        write_key_counts(output, counts)
    return output


def run_key_count_merge(
    spark: SparkSession, input_paths: Sequence[str], output_folder: str
) -> Version:
    """Merge key-count files from multiple runs into files of the same format.

    Lines that cannot be merged are published to the ``unusable_lines`` table.
    """
    if not input_paths:
        raise ValueError("A merge needs at least one input")
    run_id_cast = {"count_run_id": F.expr("string(count_run_id)")}
    inputs = [
        read_run_lines(spark, path).withColumns(run_id_cast) for path in input_paths
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    lines = with_mergeable_counts(reduce(union_by_name, inputs))
    totals = merge_counts(lines.filter("total_patients IS NOT NULL"))
    unusable_lines = lines.filter("total_patients IS NULL").drop(
        "composite_key", "total_patients"
    )
    with VersionedFolder(spark, output_folder).publish() as output:
        run_concurrently(
            spark,
            [
                lambda: write_key_counts(output, _split_oversized_counts(totals)),
                lambda: output.write(UNUSABLE_LINES, unusable_lines),
            ],
        )
    return output


def run_key_count_export(
    spark: SparkSession, admissions_path: str, output_folder: str, replace: bool = False
) -> Version:
    """Export patient counts from a landed admissions table as key-count files.

    Raises ``FileExistsError`` if the folder already contains an export, unless ``replace`` is set.
    """
    counts = count_keys(ADMISSIONS.read_path(spark, admissions_path), GROUP_FIELDS)
    folder = VersionedFolder(spark, output_folder)
    if not replace and folder.latest():
        raise FileExistsError(f"{output_folder} already holds an export")
    with folder.publish() as output:
        write_key_counts(output, counts)
    return output


def patient_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw admission lines and return the published counts, including unwritable keys."""
    folder = new_scratch_path(spark, "patient-counts")
    return read_all_key_counts(
        run_patient_count(spark, ADMISSION_LINES.path(sf_dir), folder)
    )


def key_count_merge_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all delivered counting runs and return the published total per key."""
    folder = new_scratch_path(spark, "merged-counts")
    output = run_key_count_merge(spark, [KEY_COUNT_LINES.path(sf_dir)], folder)
    return merge_counts(read_all_key_counts(output))


def key_count_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export key-count files for the landed admissions and read them back."""
    folder = new_scratch_path(spark, "exported-counts")
    return read_key_counts(run_key_count_export(spark, ADMISSIONS.path(sf_dir), folder))


def patient_group_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count patients by region, area type, risk and aid status, without the lossy composite key."""
    return count_by(ADMISSIONS.read(spark, sf_dir), GROUP_FIELDS, "total_patients")


def ragged_key_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the key fields from the end of each admission line with at least six fields."""
    return extract_key_fields(ADMISSION_LINES.read(spark, sf_dir))


def key_count_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each key-count line into typed columns and flag whether the aid page can use it."""
    return parse_key_counts(KEY_COUNT_LINES.read(spark, sf_dir)).drop("count_file")


def _split_oversized_counts(totals: DataFrame) -> DataFrame:
    """Split totals exceeding ``MAX_LINE_COUNT`` across multiple rows, which a later merge sums."""
    limit = f"{MAX_LINE_COUNT}L"
    signed_limit = f"if(total_patients < 0, -{limit}, {limit})"
    full_chunks = f"array_repeat({signed_limit}, int(abs(total_patients) div {limit}))"
    chunks = f"array_append({full_chunks}, total_patients % {limit})"
    partial_counts = (
        f"if(abs(total_patients) <= {limit}, array(total_patients), {chunks})"
    )
    return totals.selectExpr(
        "composite_key", f"explode({partial_counts}) AS total_patients"
    )
