"""Calendar arithmetic on period codes, which are yearly ('2024') or monthly ('202403')."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_yearly(code: str = "period_code") -> Column:
    """Check whether the code is a four-digit year."""
    return F.col(code).rlike(r"\A[0-9]{4}\z")


def is_monthly(code: str = "period_code") -> Column:
    """Check whether the code is a year followed by a month from 01 to 12."""
    return F.col(code).rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z")


def is_dated(code: str = "period_code") -> Column:
    """Check whether the code is yearly or monthly."""
    return F.col(code).rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])?\z")


def year_of(code: str = "period_code") -> Column:
    """Extract the year of a yearly or monthly code as an integer."""
    return F.expr(f"try_cast(left({code}, 4) AS int)")


def month_number(code: str = "period_code") -> Column:
    """Return the months since January of year 0, so subtraction gives an interval in months.

    A yearly code is treated as January of that year.
    """
    return F.expr(
        f"12 * try_cast(left({code}, 4) AS int)"
        f" + IF(length({code}) = 4, 0, try_cast(right({code}, 2) AS int) - 1)"
    )


def month_number_from_date(moment: str) -> Column:
    """Return the ``month_number`` of a date or timestamp."""
    return F.expr(f"12 * year({moment}) + month({moment}) - 1")


def month_number_from_period(period: str) -> int:
    """Return the ``month_number`` of a literal monthly period code, such as '202403'."""
    year, month = divmod(int(period), 100)
    if len(period) != 6 or not 1 <= month <= 12:
        raise ValueError(f"{period!r} is not a monthly period code.")
    return 12 * year + month - 1


def monthly_code(moment: str) -> Column:
    """Format a date or timestamp as a monthly period code."""
    return F.expr(
        f"lpad(CAST(100 * year({moment}) + month({moment}) AS string), 6, '0')"
    )


def yearly_code(moment: str) -> Column:
    """Format a date or timestamp as a yearly period code."""
    return F.expr(f"lpad(CAST(year({moment}) AS string), 4, '0')")
