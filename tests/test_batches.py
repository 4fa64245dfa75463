"""Batch cleaning, replay and history against a plain Python model on built rows."""

from __future__ import annotations

import datetime as dt
import random

from statsilo.operators import batches as B
from statsilo.spec import LOAD_BATCHES, STORED_CELLS

BASE = dt.datetime(2025, 1, 1)


def _random_rows(seed: int, n_batches: int = 6):
    """Random batches with NULL keys, junk texts and repeats, made up for the test."""
    rng = random.Random(seed)
    rows = []
    for b in range(n_batches):
        start = BASE + dt.timedelta(days=rng.choice([3 * b, 3 * b + 1, 5]))
        for _ in range(rng.randint(5, 25)):
            key = ("D", rng.choice(["1", "2"]), rng.choice(["00000", "01K01", None]),
                   rng.choice(["0001", "0002"]), rng.choice(["2025000101", "2025000202"]))
            text = rng.choice(["1.0", "2.0", "***", None, " 3 "])
            unit = rng.choice([None, "", None])
            fetched = start + dt.timedelta(hours=rng.randint(0, 40))
            rows.append((100 + b, *key, text, unit, fetched))
            if rng.random() < 0.2:
                rows.append(rows[-1])
    return rows


def _model_replay(rows, stored):
    batches = {}
    for r in rows:
        batches.setdefault(r[0], []).append(r)
    order = sorted(batches, key=lambda b: (min(r[8] for r in batches[b]), b))
    table = {s[:5]: (s[6], s[7], s[8]) for s in stored}
    for b in order:
        load = max(r[8] for r in batches[b])
        pairs = {}
        for r in batches[b]:
            if None in r[1:6]:
                continue
            pairs.setdefault(r[1:6], set()).add((r[6], r[7]))
        for key, vals in pairs.items():
            if len(vals) == 1:
                (text, unit), = vals
                table[key] = (text, unit, load)
    return table


def test_replay_matches_the_model(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        stored = [("D", "1", "00000", "0001", "2025000101", None, "old", "u", BASE - dt.timedelta(days=9)),
                  ("D", "9", "00000", "0001", "2025000101", None, "kept", None, BASE - dt.timedelta(days=9))]
        got = B.replay_last_wins(spark.createDataFrame(rows, LOAD_BATCHES), spark.createDataFrame(stored, STORED_CELLS))
        actual = {tuple(r[:5]): (r["value_raw"], r["unit"], r["loaded_at"]) for r in got.collect()}
        assert actual == _model_replay(rows, stored)


def test_replaying_a_prefix_then_the_rest_gives_the_same_table(spark):
    rows = _random_rows(7)
    df = spark.createDataFrame(rows, LOAD_BATCHES)
    empty = spark.createDataFrame([], STORED_CELLS)
    whole = B.replay_last_wins(df, empty)
    # Batch order is by start time, so batches are split by their position in that order.
    starts = sorted({r[0]: min(x[8] for x in rows if x[0] == r[0]) for r in rows}.items(), key=lambda kv: (kv[1], kv[0]))
    early = [b for b, _ in starts[:3]]
    prefix = B.replay_last_wins(df.where(df.batch_id.isin(early)), empty)
    rest = B.replay_last_wins(df.where(~df.batch_id.isin(early)), prefix)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, rest.collect()))


def test_conflicting_keys_and_null_keys_are_quarantined(spark):
    t = BASE
    rows = [(1, "D", "1", "00000", "0001", "2025000101", "1.0", None, t),
            (1, "D", "1", "00000", "0001", "2025000101", "1.0", None, t),
            (1, "D", "1", "00000", "0002", "2025000101", "1.0", None, t),
            (1, "D", "1", "00000", "0002", "2025000101", "1.0", "", t),
            (1, "D", "1", None, "0003", "2025000101", "1.0", None, t)]
    df = spark.createDataFrame(rows, LOAD_BATCHES)
    clean = [(r["category_code"], r["value_raw"]) for r in B.clean_batches(df).collect()]
    assert clean == [("0001", "1.0")]
    reasons = sorted((r["category_code"], r["reason"]) for r in B.key_quarantine(df).collect())
    assert reasons == [("0002", "conflicting_key"), ("0002", "conflicting_key"), ("0003", "null_key")]


def test_history_merges_unchanged_batches_into_one_version(spark):
    k = ("D", "1", "00000", "0001", "2025000101")
    rows = [(1, *k, "1.0", None, BASE), (2, *k, "1.0", None, BASE + dt.timedelta(days=1)),
            (3, *k, "2.0", None, BASE + dt.timedelta(days=2)), (4, *k, "1.0", None, BASE + dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, LOAD_BATCHES)
    hist = sorted((r["value_raw"], r["valid_from"], r["valid_to"]) for r in B.cell_history(df).collect())
    d = lambda n: BASE + dt.timedelta(days=n)
    assert hist == [("1.0", d(0), d(2)), ("1.0", d(3), None), ("2.0", d(2), d(3))]
    revs = [(r["batch_id"], r["old_value_raw"], r["new_value_raw"]) for r in B.value_revisions(df).orderBy("batch_id").collect()]
    assert revs == [(3, "1.0", "2.0"), (4, "2.0", "1.0")]


def test_sequence_numbers_follow_the_order_across_partitions(spark):
    from statsilo.operators.sizing import sequence_numbers

    rows = [(i, BASE + dt.timedelta(minutes=(i * 37) % 1000)) for i in range(1000)]
    df = spark.createDataFrame(rows, "batch_id bigint, batch_start timestamp").repartition(7)
    got = sequence_numbers(df, ["batch_start", "batch_id"]).collect()
    expected = {b: i + 1 for i, (b, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r["batch_id"]: r["seq"] for r in got} == expected


def test_replayed_rows_are_not_shuffled_by_batch(spark):
    rows, stored = spark.createDataFrame([], LOAD_BATCHES), spark.createDataFrame([], STORED_CELLS)
    plan = B.replay_last_wins(rows, stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [batch_id" not in plan and "BroadcastHashJoin [batch_id" in plan
