"""Physical plans: filters reach the scan, upserts read only touched months, no Python in the hot path."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from compare import shuffles
from statsilo.operators import batches, checks, scope, sizing
from statsilo.plans.store import StoredTable
from statsilo.sources import read_table
from statsilo.spec import LOAD_BATCHES, STORED_CELLS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_reaches_the_parquet_scan(spark, small):
    plan = _plan(scope.scope_filter(read_table(spark, small, "load_batches"), read_table(spark, small, "scope_codes")))
    assert "PushedFilters: [" in plan and "EqualTo(tab_code,1)" in plan and "In(category_code" in plan


def test_upsert_reads_only_the_touched_months(spark, fresh_dir):
    old = dt.datetime(2024, 1, 1)
    rows = [("D", "1", "00000", "0001", f"2025{m:02d}00"[:4] + "00" + f"{m:02d}{m:02d}", Decimal(1), "1", None, old)
            for m in range(1, 13)]
    table = StoredTable.create(spark, f"{fresh_dir}/stored", spark.createDataFrame(rows, STORED_CELLS))
    from pyspark.sql import functions as F
    plan = _plan(table.read().where(F.col("time_code").isin(["2025000303"])))
    assert "PartitionFilters: [isnotnull(time_code" in plan and "2025000303" in plan


def test_no_python_evaluation_in_batch_jobs(spark, small):
    from statsilo.plans import jobs
    for name in ["coerce_numeric", "batch_replay_last_wins", "observation_unnest", "load_summary"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(checks.batch_quarantine(read_table(spark, small, "load_batches"), read_table(spark, small, "scope_codes")))
    assert "BatchEvalPython" not in plan


def test_replaying_sorts_the_batch_rows_once(spark, small):
    plan = _plan(batches.replay_last_wins(read_table(spark, small, "load_batches"), read_table(spark, small, "stored_cells")))
    assert plan.count("- Sort [") == 2  # the other one is of the stored rows


def test_repeated_keys_are_found_with_one_shuffle_in_even_shares(spark, monkeypatch):
    at = dt.datetime(2025, 1, 1)
    texts = [("0001", "1", None), ("0001", "1", None), ("0001", "1", ""), ("0002", None, None), ("0002", None, None), (None, "1", None), (None, "1", None)]
    texts += [(f"1{i:03d}", "1", None) for i in range(5)]
    rows = [(7, "D", "1", "00000", category, "2025000101", value, unit, at) for category, value, unit in texts]
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    found = checks.primary_key_check(spark.createDataFrame(rows, LOAD_BATCHES))
    assert len(shuffles(found)) == 1 and "12), REPARTITION_BY_NUM" in _plan(found)
    assert {(r["category_code"], r["copies"], r["distinct_values"]) for r in found.collect()} == {("0001", 3, 2), ("0002", 2, 1)}
