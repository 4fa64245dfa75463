"""Cell parsing, time codes and the response envelope on small built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statsilo.functions import is_monthly, parse_value, period_from_code, time_code_kind


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_value(F.col("t"))).collect()]


def test_numbers_that_parse(spark):
    got = _parse(spark, [" 12.5 ", "1e3", "+5", ".5", "5.", "-1.5", "1.2345678", "\t7\n"])
    assert got == [Decimal(x) for x in ["12.5", "1000", "5", "0.5", "5", "-1.5", "1.234568", "7"]]


def test_junk_becomes_null_never_nan(spark):
    # Deliberately malformed cell texts, made up for the test.
    junk = ["***", "-", "", "1,234", "１２３", "NaN", "1d", "1e30", "inf", "x", None, "…"]
    assert _parse(spark, junk) == [None] * len(junk)


def test_rounding_is_half_up(spark):
    assert _parse(spark, ["1.2345675", "-1.2345675", "0.0000005"]) == [
        Decimal("1.234568"), Decimal("-1.234568"), Decimal("0.000001")]


def test_period_ignores_characters_five_six_nine_ten(spark):
    df = spark.createDataFrame([("2026000606",), ("9999000101",), ("2024000607",), (None,)], "c string")
    got = [r[0].isoformat() if r[0] else None for r in df.select(period_from_code(F.col("c"))).collect()]
    assert got == ["2026-06-01", "9999-01-01", "2024-06-01", None]


@pytest.mark.parametrize("code", ["2025000000", "2025001313", "abcd000101", "202405"])
def test_period_of_a_bad_code_fails_the_job(spark, code):
    df = spark.createDataFrame([(code,)], "c string")
    with pytest.raises(PySparkException):
        df.select(period_from_code(F.col("c"))).collect()


def test_time_code_kinds(spark):
    codes = ["2025000707", "2025000000", "2025000013", "2025001313", "2024000607", "202405", None, "２０２５000101",
             "2025000101\n"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(time_code_kind(F.col("c"))).collect()]
    assert got == ["month", "year", "invalid", "invalid", "invalid", "invalid", "missing", "invalid", "invalid"]
    monthly = [r[0] for r in df.select(is_monthly(F.col("c"))).collect()]
    assert monthly[:2] == [True, False]
