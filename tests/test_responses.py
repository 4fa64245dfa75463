"""Response triage, lone objects and page contents on small built responses.

All bodies below are made up for the tests; they only mimic the shape of the
service's answers.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from statsilo.operators import responses as R
from statsilo.operators import sizing
from statsilo.spec import API_RESPONSES, EXTRACT_REQUESTS, EXTRACT_ROWS

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _responses(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"response_id": i + 1, "request_id": f"r{i}", "dataset_id": "D1", "endpoint": "getStatsData",
                "start_position": None, "attempt": 1, "http_status": 200, "received_at": T0 + dt.timedelta(seconds=i),
                "body": None}
        base.update(r)
        full.append(tuple(base[f.name] for f in API_RESPONSES.fields))
    return spark.createDataFrame(full, API_RESPONSES)


def _body(status, root="GET_STATS_DATA", **extra):
    return json.dumps({root: {"RESULT": {"STATUS": status, "ERROR_MSG": f"status {status}"}, **extra}})


def test_triage_rules(spark):
    cases = [
        ({"http_status": None}, "retryable", None),
        ({"http_status": 429, "body": ""}, "retryable", None),
        ({"http_status": 503, "body": ""}, "retryable", None),
        ({"http_status": 403, "body": "<html>blocked</html>"}, "fatal", None),
        ({"body": "<html>oops</html>"}, "fatal", None),
        ({"body": ""}, "fatal", None),
        ({"body": "[1, 2]"}, "fatal", None),
        ({"body": _body(0)}, "ok", 0),
        ({"body": _body(1)}, "ok", 1),
        ({"body": _body(2)}, "ok", 2),
        ({"body": _body(299)}, "retryable", 299),
        ({"body": _body(202)}, "retryable", 202),
        ({"body": _body(204)}, "fatal", 204),
        ({"body": _body(100, root="GET_STATS_LIST")}, "fatal", 100),
        ({"body": json.dumps({"GET_STATS_DATA": {"RESULT": {}}})}, "fatal", None),
    ]
    df = R.response_triage(_responses(spark, [c[0] for c in cases])).orderBy("response_id").collect()
    assert [(r["outcome"], r["body_status"]) for r in df] == [(c[1], c[2]) for c in cases]


def test_lone_objects_unnest_as_one_row(spark):
    one = {"@tab": "1", "@cat01": "0003", "@area": "00000", "@time": "2025000101", "$": "101.2"}
    two = [dict(one, **{"@area": "01K01", "@unit": ""}), dict(one, **{"@area": "02K01", "$": "***", "@annotation": "x"})]
    pages = [
        {"body": _body(0, STATISTICAL_DATA={"DATA_INF": {"VALUE": one}})},
        {"body": _body(0, STATISTICAL_DATA={"DATA_INF": {"VALUE": two}})},
        {"body": _body(1)},
    ]
    rows = R.observation_unnest(_responses(spark, pages)).orderBy("response_id", "wire_area").collect()
    assert [(r["response_id"], r["wire_area"], r["wire_unit"], r["wire_value"]) for r in rows] == [
        (1, "00000", None, "101.2"), (2, "01K01", "", "101.2"), (2, "02K01", None, "***")]


def test_ok_page_without_values_fails(spark):
    with pytest.raises(PySparkException):
        R.observation_unnest(_responses(spark, [{"body": _body(0)}])).collect()


def test_catalog_with_lone_objects_at_every_level(spark):
    meta = {"METADATA_INF": {"CLASS_INF": {"CLASS_OBJ": {"@id": "time", "@name": "time",
                                                         "CLASS": {"@code": "2025000101", "@name": "2025年1月"}}}}}
    many = {"METADATA_INF": {"CLASS_INF": {"CLASS_OBJ": [
        {"@id": "tab", "CLASS": {"@code": "1", "@name": "index"}},
        {"@id": "cat01", "CLASS": [{"@code": "0001", "@name": "a", "@level": "1"},
                                   {"@code": "0005", "@name": "b", "@level": "2", "@parentCode": "0001"}]}]}}}
    df = _responses(spark, [{"endpoint": "getMetaInfo", "body": _body(0, "GET_META_INFO", **meta)},
                            {"endpoint": "getMetaInfo", "body": _body(0, "GET_META_INFO", **many)}])
    rows = R.dimension_catalog(df).orderBy("response_id", "code").collect()
    assert [(r["dim_id"], r["code"], r["level"], r["parent_code"]) for r in rows] == [
        ("time", "2025000101", None, None), ("cat01", "0001", 1, None), ("cat01", "0005", 2, "0001"), ("tab", "1", None, None)]


def test_copies_count_once_and_retries_resolve(spark):
    rows = [
        {"request_id": "a", "attempt": 1, "http_status": 502, "body": "<html>502</html>"},
        {"request_id": "a", "attempt": 2, "http_status": 502, "body": "<html>502</html>"},
        {"request_id": "a", "attempt": 3, "body": _body(0, STATISTICAL_DATA={"DATA_INF": {"VALUE": []}})},
        {"request_id": "a", "attempt": 3, "body": _body(0, STATISTICAL_DATA={"DATA_INF": {"VALUE": []}})},
        {"request_id": "b", "attempt": 1, "body": _body(100)},
    ] + [{"request_id": "c", "attempt": k, "http_status": None} for k in range(1, 6)] + [
        {"request_id": "d", "attempt": 1, "http_status": 500, "body": ""},
    ]
    got = {r["request_id"]: (r["attempts"], r["result"], r["retry_wait_seconds"])
           for r in R.retry_resolution(_responses(spark, rows)).collect()}
    assert got == {"a": (3, "ok", 3), "b": (1, "fatal", 0), "c": (5, "exhausted", 15), "d": (1, "incomplete", 0)}
    dup = R.duplicate_page_detection(_responses(spark, rows)).collect()
    assert [(r["request_id"], r["copies"], r["kept_response_id"], r["same_body"]) for r in dup] == [("a", 2, 3, True)]


def test_fatal_messages_hide_the_application_id(spark):
    # The application id below is invented for the test.
    secret = "appId=0123456789abcdef"
    rows = [{"http_status": 403, "body": f"<html>denied for {secret}&lang=J</html>"},
            {"body": json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": 100, "ERROR_MSG": f"bad {secret}"}}})}]
    msgs = [r["message"] for r in R.fatal_error_report(_responses(spark, rows)).orderBy("response_id").collect()]
    assert msgs == ["<html>denied for appId=***&lang=J</html>", "bad appId=***"]


def test_landed_cells_are_audited_in_even_shares_without_sorting_bodies(spark, monkeypatch):
    cell = {"@tab": "1", "@cat01": "0001", "@area": "00000", "$": "100"}
    values = [cell | {"@time": t} for t in ("2025000101", "2025000202")]
    page = _body(0, STATISTICAL_DATA={"DATA_INF": {"VALUE": values}})
    saved = _responses(spark, [{"http_status": 503, "request_id": "q"}, {"request_id": "q", "attempt": 2, "body": page}])
    requests = spark.createDataFrame([(1, "q"), (2, "q"), (3, "never saved")], EXTRACT_REQUESTS)
    row = ("D1", "1", "00000", "0001")
    landed = [(1, *row, "2025000101", "100", None), (1, *row, "2025000202", "101", None),
              (2, *row, "2025000101", "100", None), (3, *row, "2025000101", "100", None)] + [(4, *row, "2025000303", "1", None)] * 6
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    found = R.extract_landing_audit(saved, requests, spark.createDataFrame(landed, EXTRACT_ROWS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [response_id" in plan and "20), REPARTITION_BY_NUM" in plan
    assert {(r["extract_id"], r["time_code"], r["kind"], r["delivered"], r["landed"]) for r in found.collect()} == {
        (1, "2025000202", "changed", 1, 1), (2, "2025000202", "lost", 1, 0), (3, "2025000101", "added", 0, 1), (4, "2025000303", "added", 0, 6)}
