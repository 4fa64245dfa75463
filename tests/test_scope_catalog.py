"""Scope, window, catalog gaps and category trees on small built tables."""

from __future__ import annotations

import datetime as dt
import warnings

from statsilo.operators import catalog, scope
from statsilo.spec import DIM_MEMBERS, LOAD_BATCHES, SCOPE_CODES

T = dt.datetime(2025, 1, 1)
SCOPE = [("tab", "1", "index"), ("cat01", "0001", "a"), ("area", "00000", "all"), ("area", "40K02", "city")]


def test_scope_filter_matches_exactly(spark):
    # Codes with stray blanks, wrong case or missing values, made up for the test.
    pairs = [("1", "00000"), ("1", "40K01"), ("1", "40K02"), ("1", " 00000"), ("1", "40k02"), ("1", None),
             (" 1", "00000"), ("test", "00000"), (None, "00000")]
    rows = [(1, "D", t, a, "0001", "2025000101", "1", None, T) for t, a in pairs]
    kept = scope.scope_filter(spark.createDataFrame(rows, LOAD_BATCHES), spark.createDataFrame(SCOPE, SCOPE_CODES))
    assert sorted((r["tab_code"], r["area_code"]) for r in kept.collect()) == [("1", "00000"), ("1", "40K02")]
    assert kept.columns == [f.name for f in LOAD_BATCHES.fields]


def test_monthly_members_and_short_windows(spark):
    names = ["2025年5月", "2025年", "2025年度", "2025年4～6月期", None, "2025年6月"]
    codes = ["2025000505", "2025000000", "2025100000", "2025000406", "2025000707", "2025000606"]
    members = spark.createDataFrame([("D", "time", c, n, None, None) for c, n in zip(codes, names)], DIM_MEMBERS)
    kept = sorted(r["code"] for r in scope.monthly_members(members).collect())
    assert kept == ["2025000406", "2025000505", "2025000606"]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        window = scope.latest_months(members, n=60, warn=True).orderBy("rank").collect()
    assert [(r["time_code"], r["rank"]) for r in window] == [("2025000606", 1), ("2025000505", 2), ("2025000406", 3)]
    assert any("fewer than 60" in str(w.message) for w in caught)


def test_category_tree_roots_depths_and_cycles(spark):
    rows = [("D", "cat01", "A", "a", 1, None), ("D", "cat01", "B", "b", 2, "A"), ("D", "cat01", "C", "c", 3, "B"),
            ("D", "cat01", "C", "c", 3, "Z"), ("D", "cat01", "X", "x", 1, "Y"), ("D", "cat01", "Y", "y", 1, "X"),
            ("D", "cat01", "W", "w", 2, "X"), ("D", "cat01", "S", "s", 1, "S"), ("D", "cat01", "O", "o", 2, "missing"),
            ("E", "cat01", "B", "b", 1, "A")]
    got = {(r["dataset_id"], r["code"]): (r["root_code"], r["depth"])
           for r in catalog.category_tree(spark.createDataFrame(rows, DIM_MEMBERS)).collect()}
    assert got == {("D", "A"): ("A", 0), ("D", "B"): ("A", 1), ("D", "C"): ("A", 2), ("D", "X"): (None, None),
                   ("D", "Y"): (None, None), ("D", "W"): (None, None), ("D", "S"): (None, None),
                   ("D", "O"): ("O", 0), ("E", "B"): ("B", 0)}


def test_catalog_month_gaps_span_years(spark):
    codes = ["2024001111", "2025000202", "2025000000", "2025001313"]
    members = spark.createDataFrame([("D", "time", c, c, None, None) for c in codes], DIM_MEMBERS)
    gaps = sorted(r["time_code"] for r in catalog.catalog_month_gaps(members).collect())
    assert gaps == ["2024001212", "2025000101"]


def test_scope_codes_missing_from_a_catalog(spark):
    members = [("D", "tab", "1", "index", None, None), ("D", "cat01", "0001", "a", 1, None),
               ("D", "area", "00000", "all", 1, None), ("D", "area", "40K01", "old city", 1, None),
               ("E", "tab", "1", "index", None, None)]
    got = sorted(tuple(r) for r in catalog.scope_missing_from_catalog(
        spark.createDataFrame(members, DIM_MEMBERS), spark.createDataFrame(SCOPE, SCOPE_CODES)).collect())
    assert got == [("D", "area", "40K02", "city"), ("E", "area", "00000", "all"), ("E", "area", "40K02", "city"),
                   ("E", "cat01", "0001", "a")]
