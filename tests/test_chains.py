"""Cursor chains over saved pages against a plain Python walk on built responses.

The bodies are made up for the tests and only mimic the service's answers.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from statsilo.operators import chains as C
from statsilo.spec import API_RESPONSES

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _page(n_values, next_key=None, status=0, total=None):
    inf = {"TOTAL_NUMBER": total} if total is not None else {}
    if next_key is not None:
        inf["NEXT_KEY"] = next_key
    values = [{"@tab": "1", "$": str(i)} for i in range(n_values)]
    return json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": status}, "STATISTICAL_DATA": {
        "RESULT_INF": inf, "DATA_INF": {"VALUE": values[0] if n_values == 1 else values}}}})


def _extracts(seed):
    """Several extracts of one dataset, some cut short, as responses and the expected chains."""
    rng = random.Random(seed)
    rows, expected, rid, clock = [], {}, 0, 0
    for e in range(rng.randint(2, 5)):
        pages = rng.randint(1, 9)
        first = None
        reached, values, complete = 0, 0, False
        broken = rng.random() < 0.3
        for p in range(pages):
            rid += 1
            clock += 10
            last = p == pages - 1
            request = f"e{e}p{p}"
            first = first or request
            fail = broken and p == pages - 1 and p > 0
            n = rng.randint(1, 4)
            body = _page(n, None if last else (p + 1) * 100 + 1, total=999 if p == 0 else None)
            status = 503 if fail else 200
            rows.append((rid, request, "D", "getStatsData", None if p == 0 else p * 100 + 1, 1, status,
                         T0 + dt.timedelta(seconds=clock), body if not fail else ""))
            if not fail and reached == p:
                reached += 1
                values += n
                complete = last
        expected[first] = (reached, values, complete)
    return rows, expected


def test_chains_match_a_plain_walk(spark):
    for seed in range(3):
        rows, expected = _extracts(seed)
        got = C.cursor_page_chain(spark.createDataFrame(rows, API_RESPONSES)).collect()
        assert {r["first_request_id"]: (r["pages"], r["n_values"], r["complete"]) for r in got} == expected


def test_reconciliation_compares_declared_totals(spark):
    rows = [(1, "a", "D", "getStatsData", None, 1, 200, T0, _page(2, 3, total=3)),
            (2, "b", "D", "getStatsData", 3, 1, 200, T0 + dt.timedelta(seconds=5), _page(1))]
    got = C.page_total_reconciliation(spark.createDataFrame(rows, API_RESPONSES)).collect()
    assert [(r["declared"], r["delivered"], r["matches"]) for r in got] == [(3, 3, True)]


def test_a_long_chain_is_walked_to_its_end(spark):
    rows = []
    n = 130
    for p in range(n):
        nxt = None if p == n - 1 else p + 2
        rows.append((p + 1, f"p{p}", "D", "getStatsData", None if p == 0 else p + 1, 1, 200,
                     T0 + dt.timedelta(seconds=p), _page(1, nxt)))
    got = C.cursor_page_chain(spark.createDataFrame(rows, API_RESPONSES)).collect()
    assert [(r["pages"], r["n_values"], r["complete"]) for r in got] == [(n, n, True)]


def test_the_next_request_is_found_over_days_and_slices(spark):
    """Made-up requests over several days: each page is followed by the first later request for its cursor."""
    rng = random.Random(11)
    rows = []
    for i in range(300):
        first = T0 + dt.timedelta(hours=rng.randint(0, 150))
        rows.append((f"r{i:03d}", "D", rng.choice([None, "a"]), "getStatsData", "ok", rng.choice([None, 101, 201]),
                     rng.choice([None, 0, 101, 201]), first, first + dt.timedelta(hours=rng.randint(0, 1))))
    schema = ("request_id string, dataset_id string, slice_id string, endpoint string, outcome string, start_position int, "
              "next_key int, first_received_at timestamp, final_received_at timestamp")
    expected = {}
    for page in rows:
        if page[6]:
            later = [(r[7], r[0]) for r in rows if r[2] == page[2] and r[5] == page[6] and r[7] > page[8]]
            expected[page[0]] = min(later)[1] if later else None
    found = C.successors(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(expected) and {r["request_id"]: r["next_request_id"] for r in found} == expected
