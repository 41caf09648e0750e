"""Split historical data into batches for backfilling an incrementally maintained table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKFILL_BATCHES = 3


def compute_range_upper_bounds(
    df: DataFrame, column: str, num_batches: int = BACKFILL_BATCHES
) -> list[int] | list[datetime]:
    """Return inclusive upper bounds of equal-width ranges covering an integer or timestamp column."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    return sorted(
        {low + (high - low) * step // num_batches for step in range(1, num_batches + 1)}
    )


def split_by_range(
    df: DataFrame, column: str, num_batches: int = BACKFILL_BATCHES
) -> list[DataFrame]:
    """Split rows into consecutive ranges of a non-null integer column.

    Each row belongs to exactly one batch. The range filters are pushed down to the scan, so a
    table written in order of this column is read only once across all batches.
    """
    batches, remaining_df = [], df
    for upper_bound in compute_range_upper_bounds(df, column, num_batches):
        batches.append(remaining_df.filter(F.col(column) <= upper_bound))
        remaining_df = df.filter(F.col(column) > upper_bound)
    return batches
