"""Lenient parsing of cell texts into decimals, kept JVM-side.

A cell is a number only when its trimmed text matches ``NUMBER_PATTERN``;
everything else (``***``, ``-``, ``1,234``, full-width digits, ``NaN``,
``inf``, ``1d``) becomes NULL. The guard matters because Spark's own casts
accept some of those texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsilo.spec import NUMBER_PATTERN, VALUE_TYPE

# The white space trimmed around a cell text: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(text: Column) -> Column:
    """The text without surrounding white space (a native trim, no regex)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_value(text: Column, value_type=VALUE_TYPE) -> Column:
    """Parse a cell text into ``decimal(18,6)``; junk and overflow give NULL.

    Rounding is half-up to six decimals. A value whose magnitude does not fit
    in twelve integer digits (for example ``1e30``) is NULL, never an error.
    """
    t = trimmed(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(value_type))
