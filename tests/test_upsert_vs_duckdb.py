"""The keyed upsert against DuckDB's INSERT ... ON CONFLICT DO UPDATE, and the gate's boundary."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest

from statsilo.operators.checks import DataCheckError, enforce_row_count_gate, row_count_gate
from statsilo.plans.store import StoredTable
from statsilo.spec import STORED_CELLS

BATCH = ("dataset_id string, tab_code string, area_code string, category_code string, time_code string, "
         "value decimal(18,6), value_raw string, unit string")


def _random_batch(rng, size):
    keys = set()
    while len(keys) < size:
        keys.add(("D", rng.choice(["1", "2"]), rng.choice(["00000", "01K01", "02K01"]),
                  rng.choice(["0001", "0002", "0003"]), rng.choice(["2025000101", "2025000202", "2025000303"])))
    rows = []
    for k in sorted(keys):
        text = rng.choice(["1.5", "***", "2", "-"])
        value = Decimal(text).quantize(Decimal("0.000001")) if text not in ("***", "-") else None
        rows.append((*k, value, text, rng.choice([None, ""])))
    return rows


def test_upserts_match_insert_on_conflict(spark, fresh_dir):
    rng = random.Random(11)
    table = StoredTable.create(spark, f"{fresh_dir}/stored", spark.createDataFrame([], STORED_CELLS))
    con = duckdb.connect()
    con.execute("CREATE TABLE cells (dataset_id VARCHAR, tab_code VARCHAR, area_code VARCHAR, category_code VARCHAR, "
                "time_code VARCHAR, value DECIMAL(18,6), value_raw VARCHAR, unit VARCHAR, loaded_at TIMESTAMP, "
                "PRIMARY KEY (dataset_id, tab_code, area_code, category_code, time_code))")
    for step in range(4):
        rows = _random_batch(rng, rng.randint(5, 30))
        when = dt.datetime(2025, 1, 1) + dt.timedelta(days=step)
        table.upsert(spark.createDataFrame(rows, BATCH), when)
        con.executemany(
            "INSERT INTO cells VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?) ON CONFLICT DO UPDATE SET value = excluded.value, "
            "value_raw = excluded.value_raw, unit = excluded.unit, loaded_at = excluded.loaded_at",
            [(*r, when) for r in rows])
        got = sorted(tuple(r) for r in table.read().collect())
        expected = sorted(tuple(r) for r in con.execute("SELECT * FROM cells").fetchall())
        assert got == expected
    again = sorted(tuple(r) for r in table.read().collect())
    table.upsert(spark.createDataFrame(rows, BATCH), when)
    assert sorted(tuple(r) for r in table.read().collect()) == again


@pytest.mark.parametrize("n_rows, passes", [(19_999, False), (20_000, True)])
def test_gate_boundary(spark, n_rows, passes):
    stamp = dt.datetime(2025, 1, 1)
    rows = [("D", "1", "00000", "0001", f"{i:010d}", None, "x", None, stamp) for i in range(n_rows)]
    rows += [("D", "TEST", "00000", "0001", f"{i:010d}", None, "x", None, stamp) for i in range(5)]
    stored = spark.createDataFrame(rows, STORED_CELLS)
    report = row_count_gate(stored).first()
    assert (report["n_rows"], report["min_rows"], report["passed"]) == (n_rows, 20_000, passes)
    if passes:
        assert enforce_row_count_gate(stored) == n_rows
    else:
        with pytest.raises(DataCheckError):
            enforce_row_count_gate(stored)
