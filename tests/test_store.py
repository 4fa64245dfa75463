"""The stored table: keyed upserts, deletes, interrupted commits and the writer lock."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statsilo.operators.checks import DataCheckError
from statsilo.plans import layers, store
from statsilo.plans.store import ConcurrentWriteError, LostLockError, StoredTable
from statsilo.session import FileSystem
from statsilo.spec import KEY, STORED_CELLS

T1 = dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 2, 1, 10, tzinfo=dt.timezone.utc)
BATCH = "dataset_id string, tab_code string, area_code string, category_code string, time_code string, " \
        "value decimal(18,6), value_raw string, unit string"


def _batch(spark, rows):
    return spark.createDataFrame(rows, BATCH)


def _table(spark, fresh_dir, rows=()):
    return StoredTable.create(spark, f"{fresh_dir}/stored", spark.createDataFrame(list(rows), STORED_CELLS))


def _cells(prefix, *texts, month="2019000303"):
    """One made-up cell for each text, in areas numbered from 1."""
    return [("other", "3", f"{prefix}{i}", "X9", month, Decimal(t), t, "pt") for i, t in enumerate(texts, 1)]


def test_each_load_overwrites_what_it_brings_and_adds_the_rest(spark, fresh_dir):
    table = _table(spark, fresh_dir)
    assert table.upsert(_batch(spark, _cells("n", "3.25", "4.5", "0")), T1) == 3
    assert table.upsert(_batch(spark, _cells("n", "3.25", "-8") + _cells("s", "61")), T2) == 3
    found = {r["area_code"]: (r["value_raw"], r["loaded_at"]) for r in table.read().collect()}
    first, second = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    assert found == {"n1": ("3.25", second), "n2": ("-8", second), "n3": ("0", first), "s1": ("61", second)}


def test_survivors_keep_their_stamp_and_null_overwrites(spark, fresh_dir):
    old = dt.datetime(2024, 1, 1)
    stored = [("D", "1", "00000", "0001", "2025000101", Decimal("1.0"), "1.0", None, old),
              ("D", "1", "00000", "0002", "2025000101", Decimal("2.0"), "2.0", None, old)]
    table = _table(spark, fresh_dir, stored)
    table.upsert(_batch(spark, [("D", "1", "00000", "0001", "2025000101", None, "***", None)]), T1)
    rows = {r["category_code"]: r for r in table.read().collect()}
    assert rows["0001"]["value"] is None and rows["0001"]["value_raw"] == "***"
    assert rows["0002"]["loaded_at"] == old and rows["0002"]["value"] == Decimal("2.0")


@pytest.mark.parametrize("bad", [
    [("D", "1", None, "0001", "2025000101", None, "1", None)],
    [("D", "1", "00000", "0001", "2025000101", None, "1", None), ("D", "1", "00000", "0001", "2025000101", None, "2", None)],
])
def test_null_or_repeated_keys_are_rejected_before_any_write(spark, fresh_dir, bad):
    table = _table(spark, fresh_dir, [("D", "1", "00000", "0009", "2025000101", None, "x", None, dt.datetime(2024, 1, 1))])
    with pytest.raises(DataCheckError):
        table.upsert(_batch(spark, bad), T1)
    assert table.read().count() == 1


def test_empty_batch_writes_nothing(spark, fresh_dir):
    table = _table(spark, fresh_dir, [("D", "1", "00000", "0009", "2025000101", None, "x", None, dt.datetime(2024, 1, 1))])
    assert table.upsert(_batch(spark, []), T1) == 0
    assert FileSystem(spark, table.path).list_dirs(f"{table.path}/_pending") == []


def test_deleting_every_row_of_a_month_drops_it(spark, fresh_dir):
    old = dt.datetime(2024, 1, 1)
    stored = [("D", "TEST", "00000", "0002", "9999000101", None, "1", None, old),
              ("D", "1", "00000", "0002", "2025000101", None, "1", None, old),
              ("D", None, "00000", "0003", "2025000101", None, "1", None, old)]
    table = _table(spark, fresh_dir, stored)
    assert table.delete_where(F.col("tab_code") == "TEST") == 1
    months = {r[0] for r in table.read().select("time_code").distinct().collect()}
    assert months == {"2025000101"}
    assert table.read().count() == 2
    assert not FileSystem(spark, table.path).exists(f"{table.path}/time_code=9999000101")


def test_an_interrupted_commit_is_finished_by_the_next_writer(spark, fresh_dir, monkeypatch):
    old = dt.datetime(2024, 1, 1)
    months = [f"2025{m:04d}"[:4] + "00" + f"{m:02d}" * 2 for m in range(1, 7)]
    stored = [("D", "1", "00000", c, t, None, "s", None, old) for t in months for c in ("0001", "0002")]
    batch = _batch(spark, [("D", "1", "00000", "0001", t, Decimal("5"), "5", None) for t in months])
    table = _table(spark, fresh_dir, stored)
    original = FileSystem.rename
    calls = {"n": 0}

    def stop_after_three(self, src, dst):
        if calls["n"] >= 3:
            raise RuntimeError("writer stopped")
        calls["n"] += 1
        return original(self, src, dst)

    monkeypatch.setattr(FileSystem, "rename", stop_after_three)
    with pytest.raises(RuntimeError):
        table.upsert(batch, T1)
    monkeypatch.setattr(FileSystem, "rename", original)
    table.upsert(batch, T1)
    got = sorted((r["time_code"], r["category_code"], r["value_raw"]) for r in table.read().collect())
    assert got == sorted([(t, "0001", "5") for t in months] + [(t, "0002", "s") for t in months])


def test_one_writer_at_a_time(spark, fresh_dir):
    table = _table(spark, fresh_dir)
    fs = FileSystem(spark, table.path)
    assert fs.create_new(f"{table.path}/_LOCK", "someone-else 99999999999")
    with pytest.raises(ConcurrentWriteError):
        table.upsert(_batch(spark, _cells("n", "1")), T1)


def test_codes_stay_strings_after_a_partitioned_write(spark, fresh_dir):
    table = _table(spark, fresh_dir, [("0003427113", "1", "00000", "0002", "2025000707", None, "1", None, dt.datetime(2024, 1, 1))])
    row = table.read().first()
    assert (row["dataset_id"], row["area_code"], row["category_code"], row["time_code"]) == (
        "0003427113", "00000", "0002", "2025000707")
    assert dict(table.read().dtypes)["time_code"] == "string"
    assert table.read().columns == [f.name for f in STORED_CELLS.fields]
    assert set(KEY) <= set(table.read().columns)


def test_applying_the_same_batch_again_gives_the_same_rows(spark, fresh_dir):
    table = _table(spark, fresh_dir)
    table.upsert(_batch(spark, _cells("n", "7", "8")), T1)
    once = sorted(map(tuple, table.read().collect()))
    table.upsert(_batch(spark, _cells("n", "7", "8")), T1)
    assert sorted(map(tuple, table.read().collect())) == once


def test_months_with_characters_that_folders_escape(spark, fresh_dir):
    table = _table(spark, fresh_dir)
    months = ["2025/01", "2025:01", "2025 01", "50%", "2025000101"]
    rows = [("D", "1", "A", "C", m, None, "1", None) for m in months]
    batch = spark.createDataFrame(rows, "dataset_id string, tab_code string, area_code string, category_code string, "
                                        "time_code string, value decimal(18,6), value_raw string, unit string")
    assert table.upsert(batch, T1) == 5
    assert sorted(r["time_code"] for r in table.read().where("dataset_id = 'D'").collect()) == sorted(months)
    assert table.upsert(batch, T1) == 5
    assert table.read().where("dataset_id = 'D'").count() == 5
    assert table.delete_month("2025/01") == 1
    assert table.read().where("dataset_id = 'D'").count() == 4


def test_an_empty_month_code_is_rejected_before_anything_changes(spark, fresh_dir):
    table = _table(spark, fresh_dir)
    before = table.read().count()
    batch = spark.createDataFrame([("D", "1", "A", "C", "", None, "1", None)],
                                  "dataset_id string, tab_code string, area_code string, category_code string, "
                                  "time_code string, value decimal(18,6), value_raw string, unit string")
    with pytest.raises(Exception, match="time code is empty"):
        table.upsert(batch, T1)
    assert table.read().count() == before


def test_a_dead_writers_lock_is_taken_over_after_its_lease(spark, fresh_dir):
    table = _table(spark, fresh_dir)
    lock = f"{table.path}/_LOCK"
    assert table.fs.create_new(lock)  # a writer killed before it stamped its lock
    with pytest.raises(ConcurrentWriteError):
        table.delete_where(F.lit(False))
    table.fs._fs.setTimes(table.fs._p(lock), 1_000_000, -1)
    assert table.delete_where(F.lit(False)) == 0
    assert not table.fs.exists(lock)


def test_the_published_view_shows_later_loads(spark, fresh_dir):
    table = _table(spark, fresh_dir, [("D", "1", "A", "C", "2025000101", None, "1", None, dt.datetime(2024, 1, 1))])
    layers.ensure_layers(spark, f"{fresh_dir}/catalog")
    layers.register_raw_table(spark, table.path)
    view = layers.publish_staging_view(spark)
    assert view.count() == 1
    batch = spark.createDataFrame([("D", "1", "A", c, "2025000101", None, "2", None) for c in ("C", "D")],
                                  "dataset_id string, tab_code string, area_code string, category_code string, "
                                  "time_code string, value decimal(18,6), value_raw string, unit string")
    table.upsert(batch, T1)
    assert [r["value_raw"] for r in spark.table(layers.STAGING_VIEW).collect()] == ["2", "2"]


@pytest.mark.parametrize("checked", [True, False])
def test_a_writer_that_lost_its_lock_changes_nothing(spark, fresh_dir, monkeypatch, checked):
    """The lease runs out while the first writer writes its months; a second one loads in the meantime."""
    table = _table(spark, fresh_dir, [("other", "3", "n0", "X9", "2019000303", None, "old", None, T1)])
    write, second = store._write_months, StoredTable(spark, table.path)

    def slow(rows, path):
        write(rows, path)
        monkeypatch.setattr(store, "_write_months", write)
        table.fs._fs.setTimes(table.fs._p(f"{table.path}/_LOCK"), 1_000_000, -1)
        second.upsert(_batch(spark, _cells("n", "2")), T2)

    monkeypatch.setattr(store, "_write_months", slow)
    if not checked:  # the lease ends right after the last look at the lock
        monkeypatch.setattr(store._TableLock, "check", lambda self: None)
    with pytest.raises(LostLockError):
        table.upsert(_batch(spark, _cells("n", "1") + _cells("n", "1", month="2019000404")), T1)
    assert {(r["area_code"], r["value_raw"], r["time_code"]) for r in table.read().collect()} == {
        ("n0", "old", "2019000303"), ("n1", "2", "2019000303")}
    assert table.upsert(_batch(spark, _cells("n", "5")), T2) == 1


def test_month_totals_read_only_what_changed(spark, fresh_dir, monkeypatch):
    table = _table(spark, fresh_dir, [(d, t, "a", "c", m, None, "1", None, T1) for d, t, m in [
        ("D", "1", "2025000101"), ("D", "TEST", "2025000101"), ("D", "1", "2025/02"), ("D", None, "2025000303"), (None, "1", None)]])

    def plain():
        rows = table.read().collect()
        return {table.month_folder(m): (sum(r["time_code"] == m for r in rows), sum(r["time_code"] == m and r["tab_code"] not in (None, "TEST") for r in rows),
                                   sum(r["time_code"] == m and r["tab_code"] is None for r in rows)) for m in {r["time_code"] for r in rows}}

    def kept():
        return {f: (t["n_rows"], t["n_data"], t["tab_code"]) for f, t in table.month_totals().items()}

    assert kept() == plain()
    table.upsert(_batch(spark, _cells("n", "1", "2", month="2025000303")), T1)
    table.delete_month("2025/02")
    read, seen = StoredTable.read, []
    monkeypatch.setattr(StoredTable, "read", lambda self: read(self).where(F.col("time_code") == "2025000303") if not seen.append(1) else None)
    found = kept()
    monkeypatch.setattr(StoredTable, "read", read)
    assert found == plain() and len(seen) == 1
    monkeypatch.setattr(StoredTable, "read", lambda self: pytest.fail("nothing changed"))
    assert kept() == found
