"""Upkeep of the stored table between loads: moving old months to an archive, taking back faulty loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsilo.operators.batches import batch_info, clean_batches, replay_last_wins
from statsilo.operators.scope import latest_months
from statsilo.plans.store import StoredTable
from statsilo.session import cut_lineage
from statsilo.spec import KEY, STORED_COLUMNS, WINDOW_MONTHS


def _months(rows: DataFrame) -> list[str]:
    """The month codes of some rows: one per folder that is written again."""
    return sorted(r["time_code"] for r in rows.select("time_code").distinct().toLocalIterator())


def window_retention(table: StoredTable, archive: StoredTable, members: DataFrame, n: int = WINDOW_MONTHS) -> DataFrame:
    """Move the rows outside their dataset's ``n`` newest catalog months to ``archive``; returns the rows moved by dataset and month.

    Rows keep all their values. They are archived before they leave the table, so
    a run that stops in between is simply repeated. An archived key that comes
    again replaces its archived row. A dataset whose catalog lists no month keeps
    everything.
    """
    # One row per dataset with its months: small enough to reach every task, so the table's rows stay where they are.
    window = F.broadcast(cut_lineage(latest_months(members, n).groupBy("dataset_id").agg(F.collect_set("time_code").alias("window"))))
    inside = F.coalesce(F.array_contains("window", F.col("time_code")), F.lit(False))
    outside = cut_lineage(table.read().join(window, "dataset_id").where(~inside).select(*STORED_COLUMNS))
    months = _months(outside)
    if months:
        archive.upsert(outside, None, materialize=False)
        kept = table.read().where(F.col("time_code").isin(months)).join(window, "dataset_id", "left").where(F.col("window").isNull() | inside)
        table.replace_months(kept.select(*STORED_COLUMNS), months)
    return outside.groupBy("dataset_id", "time_code").agg(F.count(F.lit(1)).alias("moved"))


def load_rollback(table: StoredTable, batches: DataFrame, base: DataFrame, since, before, record: str) -> DataFrame:
    """Take back every batch that began from ``since`` to before ``before``; returns one row with the cells removed and restored.

    ``base`` is the table as it stood before the first batch, and ``record`` a
    folder that lists the batches taken back so far, so that none of them returns
    when another period is. Cells of the taken
    back batches get what the remaining ones and ``base`` give them; months
    without such a cell aren't written. Doing it again changes nothing.
    """
    times = cut_lineage(batch_info(batches))
    faulty = times.where((F.col("batch_start") >= F.lit(since).cast("timestamp")) & (F.col("batch_start") < F.lit(before).cast("timestamp")))
    spark = table.spark
    gone = spark.read.schema("batch_id long").parquet(record) if table.fs.exists(record) else spark.createDataFrame([], "batch_id long")
    gone = cut_lineage(gone.union(faulty.select("batch_id")).distinct())
    faulty.select("batch_id").write.mode("append").parquet(record)
    cells = cut_lineage(clean_batches(batches.join(F.broadcast(faulty), "batch_id", "left_semi"), by_key=True).select(*KEY).distinct())
    months = _months(cells)
    within = F.col("time_code").isin(months)
    # Only the cells of the faulty batches are computed again; all others stay as they are.
    left = batches.where(within).join(F.broadcast(gone), "batch_id", "left_anti").join(cells, KEY, "left_semi")
    given = replay_last_wins(left, base.where(within).join(cells, KEY, "left_semi"), batch_times=times)
    now = table.read().where(within)
    given = cut_lineage(given.select(*STORED_COLUMNS))
    hit = now.join(cells, KEY, "left_semi")
    changed = hit.select(*STORED_COLUMNS).subtract(given)
    report = cut_lineage(changed.join(given.select(*KEY, F.lit(True).alias("stays")), KEY, "left").agg(
        F.count_if(F.col("stays").isNull()).alias("removed"), F.count_if("stays").alias("restored")))
    if months:
        table.replace_months(now.join(cells, KEY, "left_anti").select(*STORED_COLUMNS).unionByName(given), months)
    return report
