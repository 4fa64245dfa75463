"""Moving old months away and taking loads back can be repeated, and write only what they must."""

from __future__ import annotations

import pytest

from compare import shuffles, spark_rows
from statsilo.operators import batches as B
from statsilo.plans import upkeep
from statsilo.plans.store import StoredTable
from statsilo.sources import read_table
from statsilo.spec import KEY, STORED_CELLS


@pytest.fixture()
def loaded(spark, small, fresh_dir):
    rows, base = read_table(spark, small, "load_batches"), read_table(spark, small, "stored_cells")
    return StoredTable.create(spark, f"{fresh_dir}/stored", B.replay_last_wins(rows, base)), rows, base


def test_every_row_is_kept_in_one_of_two_tables_even_after_a_stop(spark, small, fresh_dir, loaded, monkeypatch):
    table, before = loaded[0], spark_rows(loaded[0].read())[1]
    archive = StoredTable.create(spark, f"{fresh_dir}/archive", spark.createDataFrame([], STORED_CELLS))
    members = read_table(spark, small, "dim_members")
    replace = StoredTable.replace_months
    monkeypatch.setattr(StoredTable, "replace_months", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.window_retention(table, archive, members)
    monkeypatch.setattr(StoredTable, "replace_months", replace)
    moved = upkeep.window_retention(table, archive, members).collect()
    inside, outside = spark_rows(table.read())[1], spark_rows(archive.read())[1]
    assert inside + outside == before and outside and sum(r["moved"] for r in moved) == outside.total()
    assert upkeep.window_retention(table, archive, members).count() == 0


def test_two_periods_give_the_same_table_in_either_order(spark, fresh_dir, loaded):
    table, rows, base = loaded
    periods = [("2025-07-01", "2026-01-01"), ("2026-01-01", "2026-07-01")]
    starts = B.batch_info(rows).where("batch_start >= '2025-07-01' AND batch_start < '2026-07-01'")
    expected = spark_rows(B.replay_last_wins(rows.join(starts, "batch_id", "left_anti"), base))[1]
    other = StoredTable.create(spark, f"{fresh_dir}/other", table.read())
    for t, order in ((table, periods), (other, periods[::-1])):
        reports = [upkeep.load_rollback(t, rows, base, *p, f"{t.path}-taken-back").first() for p in order]
        assert all(r["removed"] + r["restored"] > 0 for r in reports)
        assert spark_rows(t.read())[1] == expected
    assert tuple(upkeep.load_rollback(other, rows, base, *periods[0], f"{other.path}-taken-back").first()) == (0, 0)


def test_old_months_are_found_without_moving_the_table(spark, small, fresh_dir, loaded, monkeypatch):
    archive = StoredTable.create(spark, f"{fresh_dir}/archive", spark.createDataFrame([], STORED_CELLS))
    kept, cut = [], upkeep.cut_lineage
    monkeypatch.setattr(upkeep, "cut_lineage", lambda rows: kept.append(rows) or cut(rows))
    upkeep.window_retention(loaded[0], archive, read_table(spark, small, "dim_members"))
    assert kept[-1].columns == STORED_CELLS.fieldNames() and not shuffles(kept[-1])


def test_the_cells_of_faulty_loads_are_shuffled_once(fresh_dir, loaded, monkeypatch):
    table, rows, base = loaded
    kept, cut = [], upkeep.cut_lineage
    monkeypatch.setattr(upkeep, "cut_lineage", lambda found: kept.append(found) or cut(found))
    upkeep.load_rollback(table, rows, base, "2026-01-01", "2026-07-01", f"{fresh_dir}/taken-back")
    assert [len(shuffles(x)) for x in kept if x.columns == KEY] == [1]
