"""Average billing per insurer and billing amount distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.formatting import format_dollars
from wardlens.functions.values import is_finite
from wardlens.operators.aggregates import aggregate_billing
from wardlens.operators.box_plots import approx_quartiles, box_stats
from wardlens.operators.distributions import histogram
from wardlens.operators.ranking import desc_with_tiebreakers, with_row_number
from wardlens.sources.tables import ADMISSIONS


def rank_insurers(insurer_averages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each insurer's ``billing_rank`` within its group and a ``billing_label`` for charts."""
    order = desc_with_tiebreakers("avg_billing", "insurance_provider")
    return with_row_number(insurer_averages, order, "billing_rank", by).withColumns(
        {
            "billing_rank": F.expr("int(billing_rank)"),
            "billing_label": format_dollars("avg_billing"),
        }
    )


def avg_billing_by_insurance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all insurers by average billing amount and add dollar-formatted chart labels."""
    insurers = aggregate_billing(ADMISSIONS.read(spark, sf_dir), ["insurance_provider"])
    return rank_insurers(insurers.select("insurance_provider", "avg_billing"))


def billing_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of billing amounts per insurer, using 20 equal-width bins."""
    admissions = ADMISSIONS.read(spark, sf_dir)
    return histogram(
        admissions, "billing_amount", ["insurance_provider"], count="patients"
    )


def billing_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact billing box plot statistics per hospital, regardless of group size."""
    admissions = ADMISSIONS.read(spark, sf_dir)
    return box_stats(
        admissions, "billing_amount", ["hospital"], count="billed_patients"
    )


def billing_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate billing quartiles and the exact min and max per insurer and region."""
    return (
        ADMISSIONS.read(spark, sf_dir)
        .filter(is_finite("billing_amount"))
        .groupBy("insurance_provider", "region")
        .agg(
            F.count("*").alias("billed_patients"),
            F.min("billing_amount").alias("min_billing"),
            F.max("billing_amount").alias("max_billing"),
            *approx_quartiles("billing_amount"),
        )
    )
