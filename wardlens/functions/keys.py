"""The composite key ``Region_AreaType_Risk_Aid`` that sites use to exchange patient counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "_"


def composite_key(columns: Sequence[str]) -> Column:
    """Concatenate columns into a key. Nulls become empty strings to preserve part positions."""
    parts = ", ".join(f"coalesce({name}, '')" for name in columns)
    return F.expr(f"concat_ws('{SEPARATOR}', {parts})")


def split_key(key: str) -> Column:
    """Split a key into its parts. A value containing the separator yields multiple parts."""
    return F.split(key, SEPARATOR)


def is_line_safe_key(key: str) -> Column:
    """Return whether a key has no tabs or line breaks, the delimiters in key-count files."""
    return F.expr(rf"{key} NOT RLIKE r'[\t\r\n]'")
