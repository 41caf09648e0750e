"""Aid labels, risk scores, and deterministic sampling that is reproducible across clusters."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.fields import NO, YES

SEED = 42
# Risk levels in ascending order, scored 1, 2 and 3. Any other value scores 4.
RISK_LEVELS = ("Low", "Moderate", "High")


def is_yes_or_no(status: str) -> Column:
    """Return whether an aid status is exactly Yes or No, or null for null input."""
    return F.expr(f"{status} IN ('{YES}', '{NO}')")


def binary_label(status: str) -> Column:
    """Encode Yes as 1, No as 0 and any other status as null."""
    return F.expr(f"CASE {status} WHEN '{YES}' THEN 1 WHEN '{NO}' THEN 0 END")


def label_text(label: str) -> Column:
    """Decode 1 as Yes and 0 as No."""
    return F.expr(f"CASE {label} WHEN 1 THEN '{YES}' WHEN 0 THEN '{NO}' END")


def ordinal_score(level: str, levels: Sequence[str] = RISK_LEVELS) -> Column:
    """Return a level's 1-based position, or ``len(levels) + 1`` if it is unknown or null."""
    position = F.array_position(F.lit(list(levels)), F.col(level))
    return F.coalesce(F.nullifzero(position), F.lit(len(levels) + 1)).cast("int")


def deterministic_uniform(row_id: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) that depends only on the row ID, salt and seed.

    Unlike ``rand``, it is stable across task retries, repartitioning and added rows. Different
    salts give independent values.
    """
    row_hash = F.xxhash64(F.lit(salt), F.lit(seed), row_id)
    return F.shiftrightunsigned(row_hash, 11) / float(2**53)


def is_held_out(row_id: str, test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Return whether a row belongs to the test set."""
    return deterministic_uniform(row_id, "hold out", seed) < test_fraction


def fold_number(row_id: str, num_folds: int, seed: int = SEED) -> Column:
    """Return a row's 0-based cross-validation fold."""
    return (deterministic_uniform(row_id, "fold", seed) * num_folds).cast("int")


def noisy_label(
    status: str, row_id: str, rate: float = 0.1, seed: int = SEED
) -> Column:
    """Add label noise by flipping a Yes/No status with probability ``rate``."""
    flipped = F.expr(f"if({status} = '{YES}', '{NO}', '{YES}')")
    return F.when(
        deterministic_uniform(row_id, "noise", seed) < rate, flipped
    ).otherwise(F.col(status))
