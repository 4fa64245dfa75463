"""The published index follows a load: equal to a full rebuild, with no other month rewritten."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from compare import diff, duck, spark_rows, sql_rows
from statsilo.operators import sizing
from statsilo.operators.marts import linked_index, monthly_index
from statsilo.plans import jobs
from statsilo.plans.index_table import IndexTable
from statsilo.plans.store import StoredTable
from statsilo.sources import read_table
from statsilo.spec import INDEX_HISTORY, KEY, SCOPE_CODES, STORED_CELLS
from statsilo.sql_files import load_sql


def _code(year, month):
    return f"{year}00{month:02d}{month:02d}"


def _cell(year, month, value):
    return ("D", "1", "00000", "0001", _code(year, month), Decimal(value) if value else None, value, None, dt.datetime(2024, 1, 1))


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_months_that_a_load_changes_are_rewritten(spark, fresh_dir):
    scope = spark.createDataFrame([("area", "00000", "all"), ("cat01", "0001", "food")], SCOPE_CODES)
    cells = [_cell(y, m, str(100 + m)) for y in (2023, 2024) for m in range(1, 13)]
    table = StoredTable.create(spark, f"{fresh_dir}/stored", spark.createDataFrame(cells, STORED_CELLS))
    index = IndexTable.publish(spark, f"{fresh_dir}/index", table.read(), scope, name="marts.index_of_the_test")
    before = _files(index.path)
    # March changes, May becomes NULL, June is delivered again as it was, a month is new.
    batch = spark.createDataFrame([_cell(2023, 3, "7"), _cell(2023, 5, None), _cell(2023, 6, "106"), _cell(2025, 1, "9")], STORED_CELLS)
    batch = batch.select(*KEY, "value", "value_raw", "unit")
    table.upsert(batch, dt.datetime(2025, 2, 1))
    changed = index.update(batch, table.read(), scope)
    assert changed == [_code(*m) for m in [(2023, 3), (2023, 4), (2023, 5), (2023, 6), (2024, 3), (2024, 5), (2025, 1)]]
    after = _files(index.path)
    assert {os.path.basename(os.path.dirname(f))[len("time_code="):] for f in before ^ after} == set(changed)
    assert spark_rows(index.read())[1] == spark_rows(monthly_index(table.read(), scope))[1]
    assert index.update(batch, table.read(), scope) == [] and _files(index.path) == after


def test_rewritten_months_keep_the_rows_of_datasets_that_were_not_loaded(spark, fresh_dir):
    scope = spark.createDataFrame([("area", "00000", "all"), ("cat01", "0001", "food")], SCOPE_CODES)
    cells = [(dataset, *_cell(2024, m, str(100 + m))[1:]) for dataset in "DE" for m in (1, 2, 3)]
    table = StoredTable.create(spark, f"{fresh_dir}/stored", spark.createDataFrame(cells, STORED_CELLS))
    index = IndexTable.publish(spark, f"{fresh_dir}/index", table.read(), scope, name="marts.index_of_two_datasets")
    batch = spark.createDataFrame([_cell(2024, 2, "7")], STORED_CELLS).select(*KEY, "value", "value_raw", "unit")
    table.upsert(batch, dt.datetime(2025, 2, 1))
    assert index.update(batch, table.read(), scope) == [_code(2024, 2), _code(2024, 3)]
    found = spark_rows(index.read())[1]
    assert len(found) == 6 and found == spark_rows(monthly_index(table.read(), scope))[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_updated_index_equals_a_full_rebuild(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such folder of sample tables")
    columns, actual = spark_rows(jobs.index_mart_incremental(spark, path))
    expected_columns, expected = sql_rows(duck(path), load_sql("index_mart_publish"))
    assert columns == expected_columns
    assert actual == expected, diff(expected, actual)


def test_labels_join_after_the_rows_are_shuffled_by_series(spark, small):
    index = monthly_index(read_table(spark, small, "stored_cells"), read_table(spark, small, "scope_codes"))
    plan = index._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = max(i for i, line in enumerate(plan) if "Window [" in line) + 1
    assert "value" in plan[below] and "label" not in plan[below]


def test_bases_are_linked_in_even_shares_of_series(spark, monkeypatch):
    def figures(base, area, year, value):
        return [("D", base, area, "0001", _code(year, m), Decimal(value)) for m in (1, 2, 3)]

    rows = figures("2015", "a", 2019, 50) + figures("2015", "a", 2020, 80) + figures("2020", "a", 2020, 100)
    rows += figures("2015", "b", 2019, 50) + figures("2020", "b", 2020, 100)  # no month on both bases
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    linked, left_out = linked_index(spark.createDataFrame(rows, INDEX_HISTORY))
    assert "15), REPARTITION_BY_NUM" in linked._jdf.queryExecution().executedPlan().toString()
    assert {(r["area_code"], r["time_code"][:4], r["base_year"], r["link_factor"], r["index_value"]) for r in linked.collect()} == {
        ("a", "2019", "2015", 1.25, 62.5), ("a", "2020", "2020", 1.0, 100.0), ("b", "2020", "2020", 1.0, 100.0)}
    assert [(r["area_code"], r["base_year"]) for r in left_out.collect()] == [("b", "2015")]
