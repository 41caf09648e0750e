"""Box-plot statistics per group, over the finite values of a column.

Results contain the grouping columns, a count column named by ``count``, the quartiles ``q1`` to
``q3``, ``whisker_low`` and ``whisker_high`` (the extreme values inside the fences, which lie 1.5
interquartile ranges outside the box) and the number of ``outliers`` beyond them. Rows are
deduplicated on the ``identity`` columns.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.values import is_finite
from wardlens.operators.distributions import deduplicate
from wardlens.operators.joins import GroupStats
from wardlens.operators.ranking import with_running_totals
from wardlens.settings import LOCAL_SORT_ROWS
from wardlens.sources.scratch import materialize_to_parquet

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
# Fraction of ranks to search on either side of an estimate to find the exact quartile.
BAND = 3 / SKETCH_ACCURACY

# The tolerance stops floating-point error from turning a value exactly on a fence into an outlier.
_WITHIN_IQR_FENCES = (
    "value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6"
)


def box_stats(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    count: str,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Compute exact statistics, with linearly interpolated quartiles, for groups of any size.

    Groups are counted first. Those with at most ``LOCAL_SORT_ROWS`` rows are each sorted as a
    single array. Larger groups are materialized once, and only the values near the quartiles go
    through a distributed sort.
    """
    values_df = _select_finite_values(df, value_col, group_cols, identity)
    max_local_rows = LOCAL_SORT_ROWS.get(df.sparkSession)
    sizes_df = values_df.groupBy(*group_cols).agg(F.expr("count(*) AS large_size"))
    large_groups = GroupStats(
        sizes_df.filter(f"large_size > {max_local_rows}"), group_cols, size="large_size"
    )
    if large_groups.is_empty:
        stats_df = _small_group_stats(deduplicate(values_df, identity), group_cols)
    else:
        small_df = large_groups.attach_to(values_df, "left").filter(
            "large_size IS NULL"
        )
        large_df = deduplicate(large_groups.attach_to(values_df), identity)
        large_df = materialize_to_parquet(
            large_df.select(*group_cols, "value"), "large-groups"
        )
        stats_df = _small_group_stats(
            deduplicate(small_df, identity), group_cols
        ).unionByName(
            _with_whiskers(
                _large_group_quartiles(large_df, group_cols),
                large_df,
                group_cols,
                identity=(),
            )
        )
    return stats_df.withColumnRenamed("n", count)


def approx_box_stats(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    count: str,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics from approximate quartiles, without sorting.

    All other statistics are exact with respect to those quartiles.
    """
    values_df = _select_finite_values(df, value_col, group_cols, identity)
    grouped = deduplicate(values_df, identity).groupBy(*group_cols)
    quartiles_df = grouped.agg(F.expr("count(*) AS n"), *approx_quartiles("value"))
    return _with_whiskers(
        quartiles_df, values_df, group_cols, identity
    ).withColumnRenamed("n", count)


def approx_quartiles(value_col: str) -> list[Column]:
    """Return the aggregates ``q1`` to ``q3``, which Spark computes from one shared sketch."""
    percentiles_sql = _approx_percentiles_sql(value_col, QUARTILES.values())
    return [
        F.expr(f"{percentiles_sql}[{index}] AS {name}")
        for index, name in enumerate(QUARTILES)
    ]


def _select_finite_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    key_cols = dict.fromkeys([*group_cols, *identity])
    return df.filter(is_finite(value_col)).selectExpr(
        *key_cols, f"double({value_col}) AS value"
    )


def _approx_percentiles_sql(value_col: str, probabilities: Iterable[float]) -> str:
    return f"percentile_approx({value_col}, array({', '.join(map(str, probabilities))}), {SKETCH_ACCURACY})"


def _small_group_stats(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        values_df.groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sort_array(collect_list(value)) AS ascending"),
        )
        .filter("n > 0")
        .selectExpr("*", *_quartile_exprs(value_at="ascending[int({0})]"))
        .selectExpr("*", f"filter(ascending, value -> {_WITHIN_IQR_FENCES}) AS inside")
        .selectExpr(
            *group_cols,
            "n",
            *QUARTILES,
            "array_min(inside) AS whisker_low",
            "array_max(inside) AS whisker_high",
            "n - size(inside) AS outliers",
        )
    )


def _large_group_quartiles(
    values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles while shuffling only about 2% of the values.

    A quantile sketch gives a narrow band around each quartile. Values outside the bands are
    clamped to a band edge, which preserves ranks within the bands and lets map-side aggregation
    reduce those values to a few counts. If a quartile falls on a clamped value, the job fails
    rather than returning an inexact result.
    """
    percentiles_sql = _approx_percentiles_sql(
        "value", (p + side * BAND for p in QUARTILES.values() for side in (-1, 1))
    )
    edge_cols = [f"{name}_{side}" for name in QUARTILES for side in ("from", "to")]
    edge_exprs = [
        F.expr(f"{percentiles_sql}[{index}] AS {edge}")
        for index, edge in enumerate(edge_cols)
    ]
    bands_df = values_df.groupBy(*group_cols).agg(F.expr("count(*) AS n"), *edge_exprs)

    clamp_clauses = [
        f"WHEN value >= {q}_from THEN least(value, {q}_to)" for q in reversed(QUARTILES)
    ]
    # Skip clamping for small groups, where a band may not cover both values adjacent to a quartile.
    clamp_sql = f"CASE WHEN n < {SKETCH_ACCURACY} THEN value {' '.join(clamp_clauses)} ELSE q1_from END"
    counts_df = (
        GroupStats(bands_df, group_cols, size="n")
        .attach_to(values_df)
        .withColumn("placed", F.expr(clamp_sql))
        .groupBy(
            *group_cols, "n", "placed", F.expr("sign(value - placed) AS moved_from")
        )
        .agg(F.expr("count(*) AS weight"))
    )
    ranked_df = with_running_totals(
        counts_df, ["placed", "moved_from"], {"up_to": "weight"}, group_cols
    )

    rank_lookup_sql = "min(placed) FILTER (WHERE moved_from = 0 AND up_to - weight <= {0} AND {0} < up_to)"
    agg_exprs = _quartile_exprs(
        value_at=f"coalesce({rank_lookup_sql}, raise_error('A quartile missed its band'))"
    )
    return ranked_df.groupBy(*group_cols, "n").agg(*map(F.expr, agg_exprs))


def _quartile_exprs(value_at: str) -> list[str]:
    """Build quartile SQL expressions from a template for the value at a zero-based rank."""
    exprs = []
    for name, probability in QUARTILES.items():
        rank = f"(n - 1) * {probability}D"
        lower = value_at.format(f"floor({rank})")
        upper = value_at.format(f"ceil({rank})")
        exprs.append(
            f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank})) AS {name}"
        )
    return exprs


def _with_whiskers(
    quartiles_df: DataFrame,
    values_df: DataFrame,
    group_cols: Sequence[str],
    identity: Sequence[str],
) -> DataFrame:
    """Add whiskers and outlier counts to the quartiles.

    Duplicates do not affect the whiskers, so only the outliers are deduplicated.
    """
    distinct_outliers_sql = f"DISTINCT if(inside, NULL, struct({', '.join(identity)}))"
    outlier_count_sql = (
        f"count({distinct_outliers_sql})" if identity else "count_if(NOT inside)"
    )
    return (
        GroupStats(quartiles_df, group_cols, size="n")
        .attach_to(values_df)
        .withColumn("inside", F.expr(_WITHIN_IQR_FENCES))
        .groupBy(*group_cols, "n", *QUARTILES)
        .agg(
            F.expr("min(if(inside, value, NULL)) AS whisker_low"),
            F.expr("max(if(inside, value, NULL)) AS whisker_high"),
            F.expr(f"{outlier_count_sql} AS outliers"),
        )
    )
