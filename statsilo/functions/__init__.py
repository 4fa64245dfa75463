"""Column-level functions: number parsing, time codes and response envelopes."""

from statsilo.functions.numbers import parse_value, trimmed
from statsilo.functions.timecodes import (
    is_monthly,
    monthly_code,
    period_from_code,
    time_code_kind,
)

__all__ = [
    "is_monthly",
    "monthly_code",
    "parse_value",
    "period_from_code",
    "time_code_kind",
    "trimmed",
]
