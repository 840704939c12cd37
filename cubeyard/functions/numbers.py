"""Parse numbers from text and round stored values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_SCALES = range(10)

# Stricter than Spark's cast, which also accepts '1d', 'Inf' and 'NaN'.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number rather than a placeholder such as '..' or 'X'."""
    return text.rlike(_NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a decimal number."""
    return F.when(is_number(text), text.try_cast("double"))


def to_cell_value(text: Column) -> Column:
    """Parse ``text`` as a decimal cell value, returning null if it is non-numeric or overflows."""
    number = to_number(text)
    # Handle near-zero values first: casting '0e99' to decimal fails, and '1e-999999999' takes hours.
    is_near_zero = F.abs(number) < 1e-10
    return (
        F.when(is_near_zero, "0").when(is_number(text), text).try_cast("decimal(28,9)")
    )


def round_half_up(value: str, digits: str, as_type: str = "double") -> Column:
    """Round a decimal ``value`` half away from zero to ``digits`` decimal places.

    Rounding is applied before the cast, so 1.005 becomes 1.01. The value is not rounded unless
    ``digits`` is 0 to 9. Spark only rounds to constant scales, so each scale has its own branch.
    """
    branches = " ".join(
        f"WHEN {scale} THEN CAST(round({value}, {scale}) AS {as_type})"
        for scale in ROUNDING_SCALES
    )
    return F.expr(f"CASE {digits} {branches} ELSE CAST({value} AS {as_type}) END")


def is_finite(value: str) -> Column:
    """Check whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"abs({value}) < double('inf')")
