"""Join per-group statistics back to their rows while avoiding skew from large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.settings import BROADCAST_BYTES, HOT_GROUPS
from wardlens.sources.scratch import checkpoint_rows, checkpoint_with_metrics


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, since null is a valid group key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class GroupStats:
    """One row of statistics per group, checkpointed and sized to choose a join strategy.

    If the statistics fit the broadcast limit, they are broadcast to avoid a shuffle. Otherwise only
    those of the ``HOT_GROUPS`` largest groups are broadcast, within the same limit. Each remaining
    group then holds a small fraction of the rows and will not skew a shuffle join.

    ``size`` names the column holding each group's row count. Without ``keys``, all rows form one
    group.
    """

    def __init__(self, stats: DataFrame, keys: Sequence[str], size: str):
        self._keys = list(keys)
        self._figures, metrics = checkpoint_with_metrics(
            stats, groups="count(*)", bytes=f"coalesce(sum({_row_size_sql(stats)}), 0)"
        )
        self.is_empty = metrics["groups"] == 0
        self._hot = None
        max_bytes = BROADCAST_BYTES.get(stats.sparkSession)
        if keys and metrics["bytes"] > max_bytes:
            max_hot_groups = HOT_GROUPS.get(stats.sparkSession)
            broadcastable = self._figures.filter(
                f"{_row_size_sql(stats)} <= {max_bytes // max_hot_groups}"
            )
            self._hot = F.broadcast(
                checkpoint_rows(
                    broadcastable.orderBy(F.desc(size)).limit(max_hot_groups)
                )
            )

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the statistics onto ``df``; ``how="left"`` keeps unmatched rows."""
        if not self._keys:
            global_stats = self._figures.select(F.struct("*")).scalar()
            enriched = df.withColumn("_figures", global_stats)
            if how == "inner":
                enriched = enriched.filter("_figures IS NOT NULL")
            return enriched.selectExpr("* EXCEPT (_figures)", "_figures.*")
        if self._hot is None:
            return null_safe_join(df, F.broadcast(self._figures), self._keys, how)
        non_hot_df = null_safe_join(df, self._hot, self._keys, "left_anti")
        return null_safe_join(df, self._hot, self._keys).unionByName(
            null_safe_join(non_hot_df, self._figures, self._keys, how)
        )


def _row_size_sql(df: DataFrame) -> str:
    """Build SQL that estimates the bytes a row of scalar columns takes in a broadcast table."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return " + ".join([f"{32 + 8 * len(df.columns)}L", *string_sizes])
