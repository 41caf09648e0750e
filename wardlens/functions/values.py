"""Strict number and date parsing. Invalid values become null instead of raising an error.

Spark's casts are too lenient for dirty data (they accept ``1d``, ``nan`` and ``2024-1-5``),
so each cast is guarded by a regex. Results are the same with ANSI mode on or off.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_finite(value: str) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return F.expr(f"abs({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), F.expr(value))


def finite_elements(values: str) -> Column:
    """Remove null, NaN and infinite elements from an array of doubles."""
    return F.expr(f"filter({values}, number -> abs(number) < double('inf'))")


def whole_number(text: str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_WHOLE_NUMBER}' THEN try_cast({text} AS INT) END"
    )


def decimal_number(text: str) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    well_formed = F.expr(f"{text} RLIKE r'{_DECIMAL_NUMBER}'")
    return F.when(well_formed, finite_or_null(f"try_cast({text} AS DOUBLE)"))


def real_day(text: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a Gregorian date in the years 1 to 9999."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_cast({text} AS DATE) END"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the session and system time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two expressions, returning 0 when the denominator is 0."""
    return F.expr(f"coalesce(try_divide(double({numerator}), {denominator}), 0D)")
