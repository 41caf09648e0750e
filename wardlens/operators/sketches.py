"""Approximate aggregates using fixed-size sketches, to avoid shuffling high-cardinality columns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Partial sketches are first merged into this many buckets, so that no task has to merge them all.
_MERGE_BUCKETS = 256


def approx_distinct(column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values."""
    # Hash the values first, because the sketch ignores empty strings.
    hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return F.expr(f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_REGISTER_BITS}))")


def heavy_hitters(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Find values that make up at least ``min_fraction`` of a column's non-null rows, in one pass.

    Returns the value, its ``estimate`` and the exact ``total`` of non-null rows. A sketch tracking
    k values has an error of at most 3.5 / k of the total, here under ``0.1 * min_fraction``. So no
    heavy hitter is missed, and no value below ``0.8 * min_fraction`` is returned.
    """
    max_tracked = math.ceil(40 / min_fraction)
    num_candidates = math.ceil(2 / min_fraction)
    partial_sketches = (
        df.filter(f"{column} IS NOT NULL")
        .selectExpr(column, f"pmod(spark_partition_id(), {_MERGE_BUCKETS}) AS share_no")
        .groupBy("share_no")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked}) AS sketch"),
            F.expr("count(*) AS total"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {num_candidates})"
    # Spark fails when combining zero sketches; grouping by a constant gives no rows on empty input.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(F.expr(f"{top_k_sql} AS commonest"), F.expr("sum(total) AS total"))
        .selectExpr(f"inline(commonest) AS ({column}, estimate)", "total")
        .filter(f"estimate >= 0.9 * {min_fraction} * total")
    )
