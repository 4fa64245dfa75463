"""The refresh job: repeatable, resumable, and publishing a readable view."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from statsilo.operators.catalog import catalog_refresh
from statsilo.plans import archive, jobs, layers, refresh, store
from statsilo.plans.store import StoredTable
from statsilo.session import FileSystem
from statsilo.sources import read_table
from statsilo.spec import API_RESPONSES, DIM_MEMBERS, SCOPE_CODES, STORED_CELLS

T = dt.datetime(2026, 12, 31, 12, 0, 0)


@pytest.fixture()
def inputs(spark, medium):
    return read_table(spark, medium, "api_responses"), read_table(spark, medium, "scope_codes")


def test_a_repeated_refresh_changes_nothing(spark, medium, fresh_dir, inputs):
    api, scope = inputs
    table = StoredTable.create(spark, f"{fresh_dir}/stored", read_table(spark, medium, "stored_cells"))
    first = refresh.monthly_refresh(spark, api, table, scope, T)
    once = spark_rows(first.table)[1]
    again = refresh.monthly_refresh(spark, api, table, scope, T)
    assert spark_rows(again.table)[1] == once
    assert first.rows_written == again.rows_written > 0
    report = first.report.collect()
    assert {r["dataset_id"] for r in report} == {r[0] for r in api.select("dataset_id").distinct().collect()}
    assert sum(r["rows_written"] or 0 for r in report) == first.rows_written
    assert all(r["oldest_month"] <= r["newest_month"] for r in report if r["refreshed"])


def test_a_preview_names_exactly_what_the_refresh_changes(spark, medium, fresh_dir, inputs):
    api, scope = inputs
    stored = read_table(spark, medium, "stored_cells")
    table = StoredTable.create(spark, f"{fresh_dir}/stored", stored)
    preview = {tuple(r[:5]): tuple(r[5:]) for r in refresh.refresh_preview(api, stored, scope).collect()}
    after = refresh.monthly_refresh(spark, api, table, scope, T, publish=False).table
    texts = [{tuple(r[:5]): (r["value_raw"], r["unit"]) for r in t.collect()} for t in (stored, after)]
    changed = {k: new for k, new in texts[1].items() if texts[0].get(k) != new}
    assert {k: (p[2], p[4]) for k, p in preview.items()} == changed
    assert {k for k, p in preview.items() if p[0] == "insert"} == changed.keys() - texts[0].keys()
    assert refresh.refresh_preview(api, after, scope).isEmpty()


def test_an_interrupted_refresh_resumes_to_the_same_table(spark, medium, fresh_dir, inputs, monkeypatch):
    api, scope = inputs
    whole = StoredTable.create(spark, f"{fresh_dir}/whole", read_table(spark, medium, "stored_cells"))
    expected = spark_rows(refresh.monthly_refresh(spark, api, whole, scope, T, publish=False).table)[1]
    table = StoredTable.create(spark, f"{fresh_dir}/stopped", read_table(spark, medium, "stored_cells"))
    original = FileSystem.rename
    calls = {"n": 0}

    def stop(self, src, dst):
        if calls["n"] >= 4:
            raise RuntimeError("writer stopped")
        calls["n"] += 1
        return original(self, src, dst)

    monkeypatch.setattr(FileSystem, "rename", stop)
    with pytest.raises(RuntimeError):
        refresh.monthly_refresh(spark, api, table, scope, T, publish=False)
    monkeypatch.setattr(FileSystem, "rename", original)
    resumed = spark_rows(refresh.monthly_refresh(spark, api, table, scope, T, publish=False).table)[1]
    assert resumed == expected, diff(expected, resumed)


def test_publishing_twice_replaces_the_view(spark, small, fresh_dir):
    table = StoredTable.create(spark, f"{fresh_dir}/stored", read_table(spark, small, "stored_cells"))
    first = layers.layer_publish(spark, table.path).collect()
    second = layers.layer_publish(spark, table.path).collect()
    assert first == second
    assert {d.name for d in spark.catalog.listDatabases()} >= set(layers.LAYERS)
    assert spark.table(layers.STAGING_VIEW).count() == first[0]["row_count"]


def test_loading_one_dataset_fails_before_writing_on_a_bad_request(spark, medium, fresh_dir, inputs):
    api, scope = inputs
    table = StoredTable.create(spark, f"{fresh_dir}/stored", read_table(spark, medium, "stored_cells"))
    readiness = {r["dataset_id"]: r["failed"] for r in jobs.dataset_refresh_readiness(spark, medium).collect()}
    broken = [d for d, failed in readiness.items() if failed]
    if not broken:
        pytest.skip("every dataset's latest extract ended ok in this sample")
    before = spark_rows(table.read())[1]
    with pytest.raises(refresh.ExtractError):
        refresh.extract_and_load(spark, api, table, scope, broken[0], T)
    assert spark_rows(table.read())[1] == before


def _answer(number, dataset, endpoint, content, status=0):
    """One saved answer, made up for the test; later numbers were received later."""
    root = "GET_META_INFO" if endpoint == "getMetaInfo" else "GET_STATS_DATA"
    body = json.dumps({root: {"RESULT": {"STATUS": status, "ERROR_MSG": ""}, **content}})
    return number, f"r{number}", dataset, endpoint, None, 1, 200, T + dt.timedelta(minutes=number), body


def _metadata(*months):
    named = [{"@code": m, "@name": f"{m[:4]}年{int(m[6:8])}月"} for m in months] or [{"@code": "2025000000", "@name": "2025年"}]
    return {"METADATA_INF": {"CLASS_INF": {"CLASS_OBJ": [{"@id": "time", "@name": "time", "CLASS": named}]}}}


def _page(*cells):
    """A data page of (area, month, text) cells."""
    values = [{"@tab": "1", "@cat01": "0003", "@area": a, "@time": m, "$": text} for a, m, text in cells]
    return {"STATISTICAL_DATA": {"RESULT_INF": {"TOTAL_NUMBER": len(values)}, "DATA_INF": {"VALUE": values}}}


@pytest.fixture()
def answers(spark):
    old, new = "2025000101", "2025000202"
    rows = [
        _answer(1, "good", "getMetaInfo", _metadata(old)),
        _answer(2, "good", "getStatsData", _page(("A", old, "1"))),
        _answer(3, "good", "getMetaInfo", _metadata(old, new)),
        _answer(4, "good", "getStatsData", _page(("A", old, "2"), ("A", new, "***"), ("A", new, "***"), ("Z", new, "5"))),
        _answer(5, "yearly", "getMetaInfo", _metadata()),
        _answer(6, "broken", "getMetaInfo", _metadata(new)),
        _answer(7, "broken", "getStatsData", {}, status=100),
        _answer(8, "torn", "getMetaInfo", _metadata(new)),
        _answer(9, "torn", "getStatsData", _page(("A", new, "1"), ("A", new, "2"))),
        _answer(10, "alone", "getStatsData", _page(("A", new, "1"))),
    ]
    scope = spark.createDataFrame([("tab", "1", ""), ("cat01", "0003", ""), ("area", "A", "")], SCOPE_CODES)
    return spark.createDataFrame(rows, API_RESPONSES), scope


@pytest.mark.filterwarnings("ignore:dataset .* lists only")
def test_the_report_names_every_dataset_with_its_reason(answers):
    found = {r[0]: tuple(r[1:]) for r in refresh.extract_batch(*answers).report.collect()}
    none = (None,) * 6
    assert found == {
        "good": (True, None, 2, "2025000202", "2025000101", 4, 2, 2),
        "yearly": (False, refresh.NO_MONTHS, *none), "broken": (False, refresh.FAILED_REQUEST, *none),
        "torn": (False, refresh.CONFLICTING_KEY, *none), "alone": (False, refresh.NO_METADATA, *none)}


@pytest.mark.filterwarnings("ignore:dataset .* lists only")
def test_a_refresh_writes_its_batch_down_once(spark, answers, fresh_dir, monkeypatch):
    table = StoredTable.create(spark, f"{fresh_dir}/stored", spark.createDataFrame([], STORED_CELLS))
    copied = []
    monkeypatch.setattr(store, "cut_lineage", lambda rows: copied.append(rows) or rows)
    found = refresh.monthly_refresh(spark, answers[0], table, answers[1], T, min_rows=1, publish=False)
    assert found.rows_written == 2 and not copied
    assert {(r["time_code"], r["value_raw"]) for r in found.table.collect()} == {("2025000101", "2"), ("2025000202", "***")}


def test_each_dataset_is_refreshed_by_its_own_settings(spark, answers):
    api, scope = answers
    own = scope.withColumn("dataset_id", F.lit("good"))

    def outcome(months, fewest):
        settings = spark.createDataFrame([("good", months, fewest)], "dataset_id string, window_months int, min_rows int")
        extracted = refresh.extract_batch(api, own, settings=settings)
        reasons = {r["dataset_id"]: r["reason"] for r in extracted.report.collect()}
        assert {reasons[d] for d in ("yearly", "torn", "alone")} == {refresh.NO_SETTINGS}
        return reasons["good"], sorted(r["time_code"] for r in extracted.batch.collect())

    assert outcome(1, 1) == (None, ["2025000202"])
    assert outcome(2, 2) == (None, ["2025000101", "2025000202"])
    assert outcome(1, 2) == (refresh.TOO_FEW_ROWS, [])


def test_a_catalog_follows_its_newest_metadata_but_never_loses_its_months(spark, answers):
    members = spark.createDataFrame(
        [(d, "time", "2024000101", "2024年1月", None, None) for d in ("good", "yearly", "yearly", "unseen")], DIM_MEMBERS)
    table, refused = catalog_refresh(answers[0], members)
    found = Counter((r["dataset_id"], r["code"]) for r in table.collect())
    assert found == {("good", "2025000101"): 1, ("good", "2025000202"): 1, ("yearly", "2024000101"): 2, ("unseen", "2024000101"): 1,
                     ("broken", "2025000202"): 1, ("torn", "2025000202"): 1}
    assert [r["dataset_id"] for r in refused.collect()] == ["yearly"]


def test_a_release_shows_its_columns_and_earlier_ones_stay(spark, fresh_dir):
    name = "marts.release_of_the_test"
    first = layers.publish_table(spark, spark.range(3), name, f"{fresh_dir}/catalog")
    assert first.columns == ["id"]
    old = layers.shown_release(spark, name)
    second = layers.publish_table(spark, spark.range(4).withColumn("added", F.lit("x")), name, f"{fresh_dir}/catalog")
    assert second.columns == ["id", "added"] and second.count() == 4
    assert spark.table(old).columns == ["id"] and spark.table(old).count() == 3
    with pytest.raises(Exception, match="broken"):
        layers.publish_table(spark, spark.range(1).select(F.raise_error(F.lit("broken")).alias("id")), name, f"{fresh_dir}/catalog")
    assert spark.table(name).count() == 4
    layers.show_release(spark, name, old)
    assert spark.table(name).columns == ["id"] and layers.shown_release(spark, name) == old


def test_replaying_the_archive_in_two_runs_gives_the_same_table(spark, answers, fresh_dir):
    api, scope = answers

    def rebuilt(name, *stops):
        table = StoredTable.create(spark, f"{fresh_dir}/{name}", spark.createDataFrame([], STORED_CELLS))
        reports = [archive.replay_archive(spark, api, scope, table, f"{fresh_dir}/{name}-record", before=b) for b in (*stops, None)]
        return spark_rows(table.read())[1], reports

    whole, (report,) = rebuilt("whole")
    assert {(r["extract_id"], r["dataset_id"], r["reason"]) for r in report.collect()} == {
        ("r1", "good", None), ("r3", "good", None), ("r5", "yearly", refresh.NO_MONTHS), ("r6", "broken", refresh.FAILED_REQUEST),
        ("r8", "torn", refresh.CONFLICTING_KEY)}
    assert {(r[4], r[6]) for r in whole} == {("2025000101", "2"), ("2025000202", "***")}
    halves, (first, second) = rebuilt("halves", T + dt.timedelta(minutes=3))
    assert halves == whole
    assert [r["extract_id"] for r in first.collect()] == ["r1"] and second.count() == 4
    assert rebuilt("again", None)[1][1].count() == 0
