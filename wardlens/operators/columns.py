"""Derived columns shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.fields import KEY_PARTS
from wardlens.functions.keys import split_key
from wardlens.functions.values import real_day


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, which would parse each line
    once per condition. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_calendar_columns(admissions_df: DataFrame) -> DataFrame:
    """Add ``admission_date``, ``admission_year`` and ``admission_month``; null without a date."""
    dated_df = admissions_df.withColumn("admission_date", real_day("date_of_admission"))
    return dated_df.selectExpr(
        "*",
        "year(admission_date) AS admission_year",
        "month(admission_date) AS admission_month",
    )


def with_key_parts(df: DataFrame) -> DataFrame:
    """Add the first four parts of ``composite_key`` as columns; missing parts are null."""
    part_exprs = [
        f"get(_pieces, {index}) AS {name}" for index, name in enumerate(KEY_PARTS)
    ]
    split_df = with_pushdown_barrier(df, "_pieces", split_key("composite_key"))
    return split_df.selectExpr("* EXCEPT (_pieces)", *part_exprs)
