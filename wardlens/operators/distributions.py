"""Histograms and min-max scaling per group, over the finite values of a column.

``identity`` is an optional deduplication key. Duplicates do not affect the minimum or maximum, so
only the second pass pays for deduplication. Callers can skip the first pass by supplying
precomputed ``ranges`` with each group's ``low``, ``high`` and ``size``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.values import is_finite
from wardlens.operators.joins import GroupStats

BINS = 20
# Added to a range before dividing by it, so that a constant series scales to 0.
RANGE_PADDING = 1e-9


def histogram(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    count: str,
    num_bins: int = BINS,
    identity: Sequence[str] = (),
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins.

    Returns a 0-based ``bin_no``, ``lower_edge``, ``upper_edge`` and the column named by ``count``.
    """
    bin_no_sql = f"if(high = low, 0, least({num_bins - 1}, floor(({value_col} - low) / (high - low) * {num_bins})))"
    bin_counts_sql = ", ".join(
        f"count_if(bin_no = {bin_no})" for bin_no in range(num_bins)
    )
    return (
        _with_min_max(df, value_col, by, identity, ranges)
        .withColumn("bin_no", F.expr(bin_no_sql))
        .groupBy(*by, "low", "high")
        .agg(F.expr(f"array({bin_counts_sql}) AS per_bin"))
        .selectExpr(*by, "low", "high", f"posexplode(per_bin) AS (bin_no, {count})")
        .selectExpr(
            *by,
            "bin_no",
            f"low + (high - low) * bin_no / {num_bins} AS lower_edge",
            f"low + (high - low) * (bin_no + 1) / {num_bins} AS upper_edge",
            count,
        )
    )


def with_intensity(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    identity: Sequence[str] = (),
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Add ``intensity``: the value min-max scaled to [0, 1] within its group."""
    scaled = intensity(F.col(value_col), F.col("low"), F.col("high"))
    min_max_df = _with_min_max(df, value_col, by, identity, ranges)
    return min_max_df.withColumn("intensity", scaled).drop("low", "high")


def intensity(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale a value between ``low`` and ``high`` to [0, 1]."""
    return (value - low) / (high - low + RANGE_PADDING)


def deduplicate(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Drop duplicates on the ``identity`` columns, or return all rows if none are given."""
    return df.dropDuplicates(list(identity)) if identity else df


def _with_min_max(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    identity: Sequence[str],
    ranges: DataFrame | None,
) -> DataFrame:
    df = df.filter(is_finite(value_col))
    if ranges is None:
        ranges = df.groupBy(*by).agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            F.count("*").alias("size"),
        )
    ranges = ranges.selectExpr(
        *by, "double(low) AS low", "double(high) AS high", "size AS _rows"
    )
    stats = GroupStats(ranges, by, size="_rows")
    return stats.attach_to(deduplicate(df, identity)).drop("_rows")
