"""Per-file validation and analysis of uploads."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import ADMISSION_FIELDS, ADMISSION_HEADER
from wardlens.functions import csv
from wardlens.plans.analysis import (
    AVG_BILLING,
    HEAT_MAP_CELLS,
    HOSPITAL_VOLUME,
    aggregate_analyses,
    aggregate_count_analyses,
    build_preview,
    string_key_exprs,
)
from wardlens.plans.billing import rank_insurers
from wardlens.plans.heatmaps import heat_map_cells
from wardlens.plans.hospitals import get_top_hospitals
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import (
    new_scratch_path,
    materialize_to_parquet,
    stored_meanwhile,
)
from wardlens.sources.tables import UPLOADS
from wardlens.sources.uploads import (
    FAILED,
    RECORDS,
    read_uploads,
    materialize_split_uploads,
    parse_upload_records,
    get_unreadable_uploads,
    list_uploads,
)
from wardlens.sources.versions import Version, VersionedFolder

RESULTS = "results"
OUTCOMES = "outcomes"
VALIDATION = "validation"
PREVIEW = "preview"

_MIN_BUCKETS = 4
_INPUT_BYTES_PER_BUCKET = 256 * 1024**2


def validate_uploads(split_df: DataFrame) -> DataFrame:
    """Return each upload's ``status``, header check, and total and ragged record counts."""
    is_expected_header = F.col("fields") == F.lit(list(ADMISSION_HEADER.values()))
    is_ragged = f"array_size(fields) != {len(ADMISSION_FIELDS)}"
    status_expr = """CASE WHEN NOT readable THEN 'unreadable' WHEN last_record IS NULL THEN 'empty'
        WHEN last_record = 0 THEN 'header_only' ELSE 'ok' END AS status"""
    return (
        split_df.withColumn("fields", csv.split_fields("record"))
        .groupBy("upload_id", "readable")
        .agg(
            F.max("record_no").alias("last_record"),
            F.count_if(F.expr("record_no = 0") & is_expected_header).alias(
                "usual_headers"
            ),
            F.expr(f"count_if(record_no > 0 AND {is_ragged}) AS ragged"),
        )
        .selectExpr(
            "upload_id",
            status_expr,
            "if(readable, usual_headers = 1, NULL) AS header_ok",
            "if(readable, coalesce(last_record, 0), NULL) AS records",
            "if(readable, ragged, NULL) AS ragged_records",
        )
    )


def build_upload_results(aggregates: DataFrame) -> DataFrame:
    """Build each upload's six results from its aggregates; hospital rows get a ``volume_rank``."""
    is_hospital = F.col("analysis") == HOSPITAL_VOLUME
    hospitals = get_top_hospitals(aggregates.filter(is_hospital), by=["upload_id"])
    results = aggregates.filter(~is_hospital).unionByName(
        hospitals, allowMissingColumns=True
    )
    return results.selectExpr(
        "upload_id",
        "analysis",
        *string_key_exprs(),
        "patients",
        "avg_billing",
        "volume_rank",
    )


def run_upload_load(
    spark: SparkSession, uploads_path: str, output_folder: str
) -> Version:
    """Publish the typed ``records`` of all readable uploads, and the ``failed`` uploads in full."""
    with (
        materialize_split_uploads(read_uploads(spark, uploads_path)) as split_df,
        VersionedFolder(spark, output_folder).publish() as output,
    ):
        output.write_all(
            {
                RECORDS: parse_upload_records(split_df),
                FAILED: get_unreadable_uploads(split_df),
            }
        )
    return output


def run_upload_analysis(
    spark: SparkSession, uploads_path: str, output_folder: str
) -> Version:
    """Publish the six ``results`` of every readable upload, and the ``outcomes`` of all uploads."""
    with (
        materialize_split_uploads(read_uploads(spark, uploads_path)) as split_df,
        stored_meanwhile(_aggregate_by_upload(split_df), "upload-groups") as aggregates,
    ):
        tables = {
            RESULTS: build_upload_results(aggregates),
            OUTCOMES: _get_upload_outcomes(split_df),
        }
        return _publish_by_upload(spark, tables, uploads_path, output_folder)


def run_upload_dashboard(
    spark: SparkSession, uploads_path: str, output_folder: str
) -> Version:
    """Publish the dashboard tables for each upload.

    All uploads appear in ``outcomes`` and ``validation``. Readable uploads also get the six
    ``results`` (with insurer ranks and dollar labels), ``heat_map_cells`` and a ``preview``.
    """
    with (
        materialize_split_uploads(read_uploads(spark, uploads_path)) as split_df,
        stored_meanwhile(_aggregate_by_upload(split_df), "upload-groups") as aggregates,
    ):
        is_insurer = F.col("analysis") == AVG_BILLING
        billing_averages = aggregates.filter(is_insurer).select(
            "upload_id", "analysis", "insurance_provider", "patients", "avg_billing"
        )
        insurers = rank_insurers(billing_averages, by=["upload_id"])
        results = build_upload_results(aggregates.filter(~is_insurer)).unionByName(
            insurers.withColumnRenamed("insurance_provider", "key_1"),
            allowMissingColumns=True,
        )
        tables = {
            OUTCOMES: _get_upload_outcomes(split_df),
            VALIDATION: validate_uploads(split_df),
            RESULTS: results,
            HEAT_MAP_CELLS: heat_map_cells(aggregates, ["upload_id"]),
            PREVIEW: build_preview(aggregates, ["upload_id"]),
        }
        return _publish_by_upload(spark, tables, uploads_path, output_folder)


def read_upload_results(
    spark: SparkSession, folder: str, upload_id: int, table: str = RESULTS
) -> DataFrame:
    """Read one upload's rows from a published table, scanning only its bucket partition."""
    output = VersionedFolder(spark, folder).current()
    summary = output.read_summary()
    upload_id_lit = F.lit(upload_id).cast("bigint")
    df = output.read(table, summary["schemas"][table])
    bucket_df = df.filter(
        F.col("bucket") == _hash_bucket(upload_id_lit, summary["buckets"])
    )
    return bucket_df.filter(F.col("upload_id") == upload_id_lit).drop("bucket")


def upload_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed records of all readable uploads, numbered within each file."""
    folder = new_scratch_path(spark, "upload-records")
    return run_upload_load(spark, UPLOADS.path(sf_dir), folder).read(RECORDS)


def upload_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pre-analysis validation results for each upload."""
    with materialize_split_uploads(UPLOADS.read(spark, sf_dir)) as split_df:
        return materialize_to_parquet(validate_uploads(split_df), "upload-validation")


def upload_analysis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the six analysis results for each upload."""
    output = run_upload_analysis(
        spark, UPLOADS.path(sf_dir), new_scratch_path(spark, "analyses")
    )
    return output.read(RESULTS).drop("volume_rank", "bucket")


def upload_dashboard_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each upload's published preview, or its validation status if it has no preview."""
    output = run_upload_dashboard(
        spark, UPLOADS.path(sf_dir), new_scratch_path(spark, "dashboards")
    )
    invalid_uploads = (
        output.read(VALIDATION).filter("status != 'ok'").select("upload_id", "status")
    )
    previews = output.read(PREVIEW).drop("bucket").withColumn("status", F.lit("ok"))
    return invalid_uploads.unionByName(previews, allowMissingColumns=True)


def upload_heatmap_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all cells of each upload's four heat maps, with axes derived from that file only."""
    with materialize_split_uploads(UPLOADS.read(spark, sf_dir)) as split_df:
        aggregates = materialize_to_parquet(
            aggregate_count_analyses(parse_upload_records(split_df), ["upload_id"]),
            "upload-groups",
        )
    return heat_map_cells(aggregates, ["upload_id"])


def _aggregate_by_upload(split_df: DataFrame) -> DataFrame:
    return aggregate_analyses(parse_upload_records(split_df), by=["upload_id"])


def _get_upload_outcomes(split_df: DataFrame) -> DataFrame:
    return list_uploads(split_df).selectExpr(
        "upload_id", "file_name", "readable AS succeeded"
    )


def _publish_by_upload(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    uploads_path: str,
    output_folder: str,
) -> Version:
    """Publish the tables partitioned into hash buckets of ``upload_id`` and sorted within them.

    Partitioning by upload would create too many small files. Rebalancing splits a bucket skewed
    by a large upload across multiple write tasks.
    """
    input_bytes = Location(spark, uploads_path).size()
    num_buckets = max(_MIN_BUCKETS, math.ceil(input_bytes / _INPUT_BYTES_PER_BUCKET))
    bucketed = {
        name: df.withColumn("bucket", _hash_bucket(F.col("upload_id"), num_buckets))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "upload_id")
        for name, df in tables.items()
    }
    schemas = {name: df.schema.toNullable().toDDL() for name, df in bucketed.items()}
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write_all(bucketed, partition_by=dict.fromkeys(tables, ["bucket"]))
        output.write_summary(buckets=num_buckets, schemas=schemas)
    return output


def _hash_bucket(upload_id: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(upload_id), F.lit(num_buckets))
