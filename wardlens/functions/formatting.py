"""Number and name formatting for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_dollars(amount: str) -> Column:
    """Format as whole dollars with commas, rounding half to even: 1234.5 becomes ``$1,234``."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def format_fixed_point(number: str, decimals: int, unit: str = "") -> Column:
    """Round half to even and format with a unit and no thousands separators, e.g. ``12.5 MB``."""
    return F.expr(
        f"concat(replace(format_number({number}, {decimals}), ',', ''), '{unit}')"
    )


def display_name(name: str) -> str:
    """A result's name as a title: ``Hospital Volume`` for ``hospital_volume``."""
    return name.replace("_", " ").title()
