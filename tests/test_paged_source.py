"""The live paged source with a stand-in transport: paging, retries and failures.

The stand-in service and its answers are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from statsilo.sources.paged_source import classify, read_service

_SCRIPTS = {
    # dataset -> list of (endpoint, startPosition) -> answers in order
    "PAGED": {
        ("getMetaInfo", None): [(200, json.dumps({"GET_META_INFO": {"RESULT": {"STATUS": 0}}}))],
        ("getStatsData", None): [(200, json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {
            "RESULT_INF": {"NEXT_KEY": 3}, "DATA_INF": {"VALUE": [{"$": "1"}, {"$": "2"}]}}}}))],
        ("getStatsData", "3"): [(502, "<html>502</html>"), (502, "<html>502</html>"),
                                (200, json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {
                                    "RESULT_INF": {"NEXT_KEY": 4}, "DATA_INF": {"VALUE": {"$": "3"}}}}}))],
        ("getStatsData", "4"): [(200, json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {
            "RESULT_INF": {}, "DATA_INF": {"VALUE": [{"$": "4"}]}}}}))],
    },
    "FATAL": {
        ("getMetaInfo", None): [(200, json.dumps({"GET_STATS_LIST": {"RESULT": {"STATUS": 100, "ERROR_MSG": "bad"}}}))],
    },
    "DOWN": {("getMetaInfo", None): [None]},
}


def scripted_transport(options):
    calls = {}

    def get(endpoint, params):
        key = (params["statsDataId"], endpoint, params.get("startPosition"))
        answers = _SCRIPTS[key[0]][key[1:]]
        reply = answers[min(calls.get(key, 0), len(answers) - 1)]
        calls[key] = calls.get(key, 0) + 1
        if reply is None:
            raise OSError("connection refused")
        return reply

    return get


def test_pages_retries_and_failures(spark):
    rows = read_service(spark, ["PAGED", "FATAL", "DOWN"], {"tab": ["1"], "area": ["00000"]},
                        transport=f"{__name__}:scripted_transport", backoff_scale=0)
    got = rows.groupBy("dataset_id", "endpoint", "start_position").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("http_status").alias("last")).collect()
    summary = sorted((r["dataset_id"], r["endpoint"], r["start_position"] or 0, r["attempts"]) for r in got)
    assert summary == [
        ("DOWN", "getMetaInfo", 0, 5),
        ("FATAL", "getMetaInfo", 0, 1),
        ("PAGED", "getMetaInfo", 0, 1),
        ("PAGED", "getStatsData", 0, 1),
        ("PAGED", "getStatsData", 3, 3),
        ("PAGED", "getStatsData", 4, 1),
    ]


def test_classify_follows_the_service_rules():
    ok = json.dumps({"X": {"RESULT": {"STATUS": 1}}})
    assert [classify(None, None), classify(429, ""), classify(403, "x"), classify(200, "<html>"),
            classify(200, ok), classify(200, json.dumps({"X": {"RESULT": {"STATUS": 299}}})),
            classify(200, json.dumps({"X": {"RESULT": {}}}))] == [
        "retryable", "retryable", "fatal", "fatal", "ok", "retryable", "fatal"]


def sliced_transport(options):
    """A stand-in service (made up for the test): two pages per month slice, a catalog of 30 months."""
    months = [f"202400{m:02d}{m:02d}" for m in range(1, 13)] + [f"202500{m:02d}{m:02d}" for m in range(1, 13)] + [
        f"2026000{m}0{m}" for m in range(1, 7)]

    def get(endpoint, params):
        if endpoint == "getMetaInfo":
            members = [{"@code": c, "@name": f"{c[:4]}年{int(c[6:8])}月"} for c in months]
            return 200, json.dumps({"GET_META_INFO": {"RESULT": {"STATUS": 0}, "METADATA_INF": {"CLASS_INF": {
                "CLASS_OBJ": [{"@id": "time", "CLASS": members}]}}}})
        codes = params["cdTime"].split(",")
        first = "startPosition" not in params
        values = [{"@tab": "1", "@time": c, "$": "1"} for c in (codes if first else codes[:1])]
        info = {"NEXT_KEY": 99, "TOTAL_NUMBER": len(codes) + 1} if first else {}
        return 200, json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {
            "RESULT_INF": info, "DATA_INF": {"VALUE": values}}}})

    return get


def test_an_extract_is_read_in_month_slices(spark):
    from statsilo.operators.responses import observation_unnest
    from statsilo.sources.paged_source import fetch_extract

    rows = fetch_extract(spark, ["BIG"], {"tab": ["1"]}, n=24, months_per_partition=6,
                         transport=f"{__name__}:sliced_transport", backoff_scale=0)
    data = rows.where(F.col("endpoint") == "getStatsData")
    # Four slices of six months, each paged on its own: a first page and its continuation.
    slices = data.groupBy(F.regexp_extract("request_id", r"-BIG-(\d+)-", 1).alias("slice")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("start_position").isNull()).alias("firsts")).collect()
    assert sorted((r["pages"], r["firsts"]) for r in slices) == [(2, 1)] * 4
    assert rows.select("response_id").distinct().count() == rows.count()
    months = {r["wire_time"] for r in observation_unnest(rows).collect()}
    assert len(months) == 24 and min(months) == "2024000707"


def test_slices_read_side_by_side_reconcile(spark):
    from statsilo.operators.chains import page_total_reconciliation
    from statsilo.session import cut_lineage
    from statsilo.sources.paged_source import fetch_extract

    rows = cut_lineage(fetch_extract(spark, ["BIG"], {"tab": ["1"]}, n=24, months_per_partition=6,
                                     transport=f"{__name__}:sliced_transport", backoff_scale=0))
    got = page_total_reconciliation(rows).collect()
    assert [(r["declared"], r["delivered"], r["matches"]) for r in got] == [(7, 7, True)] * 4


def test_retries_wait_one_two_four_eight_seconds_then_give_up():
    from statsilo.sources.paged_source import fetch_with_retries

    waits = []

    def down(endpoint, params):
        raise OSError("connection refused")

    attempts, body = fetch_with_retries(down, "getStatsData", {}, sleep=waits.append)
    assert [a[0] for a in attempts] == [1, 2, 3, 4, 5] and body is None
    assert waits == [1, 2, 4, 8]
    flaky = iter([(502, ""), (502, ""), (200, json.dumps({"X": {"RESULT": {"STATUS": 0}}}))])
    waits.clear()
    attempts, body = fetch_with_retries(lambda e, p: next(flaky), "getStatsData", {}, sleep=waits.append)
    assert len(attempts) == 3 and body is not None and waits == [1, 2]
    waits.clear()
    attempts, body = fetch_with_retries(lambda e, p: (200, json.dumps({"X": {"RESULT": {"STATUS": 100}}})),
                                        "getStatsData", {}, sleep=waits.append)
    assert len(attempts) == 1 and body is None and waits == []


def scoped_transport(options):
    """A stand-in service (made up for the test): one dataset, three months, two areas, one page per slice."""
    months = ["2025000101", "2025000202", "2025000303"]

    def get(endpoint, params):
        if endpoint == "getMetaInfo":
            members = [{"@code": c, "@name": f"2025年{int(c[6:8])}月"} for c in months]
            return 200, json.dumps({"GET_META_INFO": {"RESULT": {"STATUS": 0}, "METADATA_INF": {"CLASS_INF": {
                "CLASS_OBJ": [{"@id": "time", "CLASS": members}]}}}})
        values = [{"@tab": "1", "@cat01": "0001", "@area": a, "@time": c, "$": f"{100 + i}.0"}
                  for i, c in enumerate(params["cdTime"].split(",")) for a in params["cdArea"].split(",")]
        return 200, json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {
            "RESULT_INF": {}, "DATA_INF": {"VALUE": values}}}})

    return get


def test_a_live_refresh_saves_responses_and_loads_them(spark, fresh_dir):
    import datetime as dt

    from statsilo.plans.refresh import refresh_from_service
    from statsilo.plans.store import StoredTable
    from statsilo.spec import SCOPE_CODES, STORED_CELLS

    scope = spark.createDataFrame([("tab", "1", "index"), ("cat01", "0001", "food"), ("area", "00000", "all"),
                                   ("area", "13K01", "city")], SCOPE_CODES)
    table = StoredTable.create(spark, f"{fresh_dir}/stored", spark.createDataFrame([], STORED_CELLS))
    import pytest

    # The stand-in catalog lists three months, fewer than the 60-month window.
    with pytest.warns(UserWarning, match="fewer than 60"):
        result = refresh_from_service(spark, ["LIVE"], scope, table, f"{fresh_dir}/saved", dt.datetime(2026, 1, 1),
                                      min_rows=0, months_per_partition=2,
                                      transport=f"{__name__}:scoped_transport", backoff_scale=0)
    rows = sorted((r["area_code"], r["time_code"], r["value_raw"]) for r in result.table.collect())
    assert len(rows) == 6 and rows[0] == ("00000", "2025000101", "100.0")
    assert spark.read.parquet(f"{fresh_dir}/saved").where("endpoint = 'getStatsData'").count() == 2


def test_a_long_scope_is_split_over_several_requests(spark):
    from statsilo.sources import paged_source

    areas = [f"{i:05d}" for i in range(10_050)]
    options = {"datasets": "D", "months": json.dumps({"D": ["2025000101"]}), "area": ",".join(areas), "cat01": "0001,0002", "codes_per_request": "100"}
    named = [p.scope for p in paged_source.StatsServiceReader(options).partitions()]
    assert [a for s in named for a in s["cdArea"].split(",")] == areas
    assert max(len(s["cdArea"].split(",")) for s in named) == 100 and {s["cdCat01"] for s in named} == {"0001,0002"}
    rows = paged_source.read_service(spark, ["D"], {"area": ["a1", "a2", "a3"], "tab": ["1"]}, months={"D": ["2025000101"]},
                                     transport=f"{__name__}:scoped_transport", backoff_scale=0, codes_per_request=2)
    found = rows.select(F.regexp_extract_all("body", F.lit('"@area": "(a.)"'), 1).alias("areas")).collect()
    assert sorted(r["areas"] for r in found) == [["a1", "a2"], ["a3"]]
