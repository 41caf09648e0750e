"""Common report aggregations. All support map-side partial aggregation and streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.values import finite_or_null


def count_by(
    df: DataFrame, group_cols: Sequence[str], count_col: str = "patients"
) -> DataFrame:
    """Count the rows in each group present in the data. Null keys form their own group."""
    return df.groupBy(*group_cols).agg(F.expr(f"count(*) AS {count_col}"))


def aggregate_billing(admissions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``patients`` per group and compute the count, sum and mean of finite billing amounts.

    The billing columns are ``billed_patients``, ``total_billing`` and ``avg_billing``.
    """
    return (
        admissions_df.withColumn("bill", finite_or_null("billing_amount"))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS patients"),
            F.expr("count(bill) AS billed_patients"),
            F.expr("sum(bill) AS total_billing"),
            F.expr("avg(bill) AS avg_billing"),
        )
    )
