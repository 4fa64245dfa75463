"""Time codes: ``YYYY00MMMM`` for a month (the month written twice) and
``YYYY000000`` for a year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly code: ten ASCII digits, '00' in characters 5-6, the month (01-12)
# in characters 7-8 and repeated in characters 9-10. ``\z`` ends the text
# strictly (``$`` would also accept a trailing line break).
MONTHLY_CODE = r"^[0-9]{4}00(0[1-9]|1[0-2])\1\z"
# An annual code: four digits followed by six zeros.
YEARLY_CODE = r"^[0-9]{4}000000\z"


def is_monthly(code: Column) -> Column:
    """True for a valid monthly time code, false otherwise (NULL for NULL)."""
    return code.rlike(MONTHLY_CODE)


def time_code_kind(code: Column) -> Column:
    """Classify a time code as 'missing', 'month', 'year' or 'invalid'."""
    return (
        F.when(code.isNull(), F.lit("missing"))
        .when(is_monthly(code), F.lit("month"))
        .when(code.rlike(YEARLY_CODE), F.lit("year"))
        .otherwise(F.lit("invalid"))
    )


def monthly_code(year: Column, month: Column) -> Column:
    """Build the monthly code of a year and month number."""
    mm = F.lpad(month.cast("string"), 2, "0")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("00"), mm, mm)


def period_from_code(code: Column) -> Column:
    """First day of the month named by characters 1-4 (year) and 7-8 (month).

    Characters 5-6 and 9-10 are ignored. A non-numeric year or a month outside
    01-12 raises an error that fails the job; it never becomes NULL.
    """
    year_txt = F.substring(code, 1, 4)
    month_txt = F.substring(code, 7, 2)
    valid = year_txt.rlike(r"^[0-9]{4}\z") & month_txt.rlike(r"^(0[1-9]|1[0-2])\z")
    period = F.make_date(year_txt.cast("int"), month_txt.cast("int"), F.lit(1))
    return (
        F.when(code.isNull(), F.lit(None).cast("date"))
        .when(valid, period)
        .otherwise(F.raise_error(F.concat(F.lit("time code is not a month: "), code)).cast("date"))
    )


def code_to_month_index(code: Column) -> Column:
    """Months since year 0 of a monthly code, for month arithmetic."""
    return F.substring(code, 1, 4).cast("int") * 12 + F.substring(code, 7, 2).cast("int") - 1
