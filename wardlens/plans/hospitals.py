"""Admission volume and rankings by hospital."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.aggregates import aggregate_billing, count_by
from wardlens.operators.columns import with_calendar_columns
from wardlens.operators.ranking import (
    desc_with_tiebreakers,
    top_k,
    with_cumulative_pct,
    with_running_totals,
)
from wardlens.operators.sketches import approx_distinct, heavy_hitters
from wardlens.sources.tables import ADMISSIONS

TOP_HOSPITALS = 15
HEAVY_HITTER_THRESHOLD = 0.005


def get_top_hospitals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top hospitals by ``patients`` in each group, with their ``volume_rank``."""
    top = top_k(
        counts,
        desc_with_tiebreakers("patients", "hospital"),
        TOP_HOSPITALS,
        "volume_rank",
        by,
    )
    leading_columns = [*by, "volume_rank"]
    return top.selectExpr(*leading_columns, f"* EXCEPT ({', '.join(leading_columns)})")


def hospital_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 hospitals by patient count."""
    return get_top_hospitals(count_by(ADMISSIONS.read(spark, sf_dir), ["hospital"]))


def top_hospitals_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each region's 15 busiest hospitals, with mean billing and cumulative share among them."""
    aggregates = aggregate_billing(
        ADMISSIONS.read(spark, sf_dir), ["region", "hospital"]
    )
    top = get_top_hospitals(
        aggregates.drop("billed_patients", "total_billing"), by=["region"]
    )
    return with_cumulative_pct(top, "patients", "volume_rank", by=["region"])


def hospital_cumulative_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all hospitals by volume and add the cumulative share of patients at each rank."""
    counts = count_by(ADMISSIONS.read(spark, sf_dir), ["hospital"])
    total_exprs = {"volume_rank": "1", "cumulative_patients": "patients"}
    ranked = with_running_totals(
        counts, desc_with_tiebreakers("patients", "hospital"), total_exprs
    )
    total_patients = ranked.agg(F.sum("patients")).scalar()
    return ranked.withColumn(
        "cumulative_pct", F.col("cumulative_patients") / total_patients * 100
    )


def hospital_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hospitals with at least 0.5% of admissions, using a sketch instead of a full count."""
    frequent_hospitals = heavy_hitters(
        ADMISSIONS.read(spark, sf_dir), "hospital", HEAVY_HITTER_THRESHOLD
    )
    return frequent_hospitals.toDF("hospital", "estimated_patients", "total_patients")


def distinct_patients_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count admissions and estimate distinct patient names and hospitals per region and year."""
    return (
        with_calendar_columns(ADMISSIONS.read(spark, sf_dir))
        .groupBy("region", "admission_year")
        .agg(
            F.count("*").alias("stays"),
            approx_distinct("patient_name").alias("distinct_names"),
            approx_distinct("hospital").alias("distinct_hospitals"),
        )
    )
