"""Seasonal anomaly flags on a built series with a regular yearly pattern."""

from __future__ import annotations

import datetime as dt
import math

from statsilo.operators.anomalies import index_anomaly_flags
from statsilo.spec import LOAD_BATCHES, STORED_CELLS

T0 = dt.datetime(2026, 1, 1)


def _code(year, month):
    return f"{year:04d}00{month:02d}{month:02d}"


def test_a_break_in_the_seasonal_pattern_is_flagged(spark):
    rows = []
    level = 100.0
    for year in range(2018, 2026):
        for month in range(1, 13):
            level *= math.exp(0.01 if month in (3, 9) else 0.002 + 0.0005 * ((year * 7 + month) % 3))
            for area in ("00000", "01K01"):
                rows.append((1, "D", "1", area, "0001", _code(year, month), f"{level:.1f}", None, T0))
    # The newest batch: January 2026 follows the pattern in one area and jumps in the other.
    newest = T0 + dt.timedelta(days=30)
    rows.append((2, "D", "1", "00000", "0001", _code(2026, 1), f"{level * 1.002:.1f}", None, newest))
    rows.append((2, "D", "1", "01K01", "0001", _code(2026, 1), f"{level * 1.25:.1f}", None, newest))
    flags = index_anomaly_flags(spark.createDataFrame([], STORED_CELLS), spark.createDataFrame(rows, LOAD_BATCHES))
    got = [(r["area_code"], r["time_code"]) for r in flags.collect()]
    assert got == [("01K01", "2026000101")]


def test_a_junk_month_does_not_flag_the_month_after_it(spark):
    rows = []
    level = 100.0
    for year in range(2018, 2026):
        for month in range(1, 13):
            level *= math.exp(0.003)
            text = f"{level:.1f}"
            if (year, month) == (2025, 12):
                text = "0.5"  # a junk cell in the history, made up for the test
            rows.append((1, "D", "1", "00000", "0001", _code(year, month), text, None, T0))
    newest = T0 + dt.timedelta(days=30)
    rows.append((2, "D", "1", "00000", "0001", _code(2026, 1), f"{level * 1.003:.1f}", None, newest))
    flags = index_anomaly_flags(spark.createDataFrame([], STORED_CELLS), spark.createDataFrame(rows, LOAD_BATCHES))
    assert flags.count() == 0
