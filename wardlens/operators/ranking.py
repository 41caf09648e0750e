"""Top-k selection, row numbering and running totals.

Every sort order must be free of ties within a group, so that results are deterministic.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.aggregates import count_by
from wardlens.operators.joins import null_safe_join
from wardlens.settings import LOCAL_SORT_ROWS
from wardlens.sources.scratch import checkpoint_rows, checkpoint_with_metrics

Order = Sequence[Column | str]

_SALT_BUCKETS = 256


def desc_with_tiebreakers(value_col: str, *tiebreakers: str) -> list[Column]:
    """Order by a value descending, then tiebreakers ascending (code point order), nulls last."""
    return [F.desc_nulls_last(value_col), *map(F.asc_nulls_last, tiebreakers)]


def top_k(
    df: DataFrame, order_by: Order, k: int, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 in ``rank_col``.

    Each task keeps its local top ``k`` per group before the shuffle, so only candidate rows reach
    the final ranking task, regardless of group size.
    """
    if k < 1:
        raise ValueError(f"A top list needs at least one entry, not {k}")
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark applies no pre-shuffle limit, so pre-filter per salt bucket.
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        df = _window_top_k(df, [*by, salt], order_by, k, rank_col).drop(rank_col)
    return _window_top_k(df, by, order_by, k, rank_col)


def with_cumulative_pct(
    top_df: DataFrame, value_col: str, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cumulative_pct``: the running total as a percentage of each group's top-k total.

    The last row of each group is 100. Groups that sum to zero get nulls.
    """
    rank_window = Window.partitionBy(*by).orderBy(rank_col)
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fraction = F.try_divide(
        F.sum(value_col).over(running_window), F.sum(value_col).over(full_window)
    )
    return top_df.withColumn("cumulative_pct", fraction * 100)


def with_running_totals(
    df: DataFrame, order_by: Order, totals: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add running sums over groups of any size; ``totals`` maps new columns to the SQL to sum.

    A plain window would sort a whole group in one task. Instead, the rows are counted and split
    into range partitions of about ``LOCAL_SORT_ROWS``. Each partition is summed independently, and
    a group that spans several partitions is offset by its total from the preceding ones.
    """
    df, metrics = checkpoint_with_metrics(df, size="count(*)")
    num_partitions = math.ceil(metrics["size"] / LOCAL_SORT_ROWS.get(df.sparkSession))
    if num_partitions <= 1:
        partitioned = df.coalesce(1).withColumn("_slice", F.spark_partition_id())
    else:
        # Range boundaries are sampled, so checkpoint: both reads below need the same partitions.
        range_partitioned = df.repartitionByRange(num_partitions, *by, *order_by)
        partitioned = checkpoint_rows(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )

    running_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {name: F.expr(f"sum({expr})") for name, expr in totals.items()}
    local_totals = partitioned.withColumns(
        {name: total.over(running_window) for name, total in sums.items()}
    )
    if num_partitions <= 1:
        return local_totals.drop("_slice")

    offset_cols = {name: f"_carried_{name}" for name in totals}
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(total.alias(offset_cols[name]) for name, total in sums.items()))
        .withColumns(
            {
                column: F.sum(column).over(preceding_window)
                for column in offset_cols.values()
            }
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    # Only a partition's first group can start in an earlier one: at most one offset row each.
    return (
        null_safe_join(local_totals, F.broadcast(offsets), [*by, "_slice"], "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce({offset_cols[name]}, 0)")
                for name in totals
            }
        )
        .drop("_slice", *offset_cols.values())
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    return with_running_totals(df, order_by, {output_col: "1"}, by)


def index_categories_by_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each string column's non-null values from 0, most frequent first, ties by code point.

    Returns ``column_name``, ``category``, ``occurrences`` and ``category_index``.
    """
    order_by = desc_with_tiebreakers("occurrences", "category")
    ranked = with_row_number(
        count_categories(df, columns), order_by, "position", ["column_name"]
    )
    return ranked.selectExpr("* EXCEPT (position)", "position - 1 AS category_index")


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``category`` per ``column_name`` in one scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "category")
    return count_by(
        unpivoted.filter("category IS NOT NULL"), unpivoted.columns, "occurrences"
    )


def _window_top_k(
    df: DataFrame, by: Order, order_by: Order, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")
