"""Load batches: order, cleaning, replay and the history of each cell.

Batches arrive in an order given by each batch's earliest ``fetched_at``
(ties by ``batch_id``) and load at their latest ``fetched_at``. Cleaning a
batch drops rows with a NULL key, counts exact repeats once and rejects every
row of a key that carries two different (value_raw, unit) pairs.

All per-key work is grouped on the full five-part key, which spreads evenly
even when one dataset or one batch holds a large share of the rows. Per-batch
facts are aggregated map-side first and are one row per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsilo.functions import parse_value
from statsilo.operators.sizing import sequence_numbers
from statsilo.spec import KEY, STORED_COLUMNS


def null_key(columns: list[str] = KEY) -> Column:
    """True where any key column is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def batch_info(batches: DataFrame) -> DataFrame:
    """One row per batch: start (earliest fetch), load time (latest fetch), smallest dataset."""
    return batches.groupBy("batch_id").agg(
        F.min("fetched_at").alias("batch_start"),
        F.max("fetched_at").alias("load_time"),
        F.min("dataset_id").alias("batch_dataset_id"),
    )


def newest_batch_id(batches: DataFrame) -> DataFrame:
    """A one-row table holding the newest batch's id and load time."""
    return (
        batch_info(batches)
        .agg(F.max(F.struct("batch_start", "batch_id", "load_time")).alias("_b"))
        .select(F.col("_b.batch_id").alias("batch_id"), F.col("_b.load_time").alias("load_time"))
    )


def newest_batch(batches: DataFrame) -> DataFrame:
    """All rows of the newest batch (latest start; ties to the greater batch_id).

    The id is looked up first, so the filter on it reaches the scan.
    """
    newest = newest_batch_id(batches).select("batch_id").first()["batch_id"]
    return batches.where(F.col("batch_id") == F.lit(newest))


def newest_batch_per_dataset(batches: DataFrame) -> DataFrame:
    """Rows of each dataset's newest batch among the batches carrying that dataset."""
    info = batch_info(batches)
    pairs = batches.select("dataset_id", "batch_id").distinct().join(info, "batch_id")
    newest = pairs.groupBy("dataset_id").agg(
        F.max(F.struct("batch_start", "batch_id")).alias("_b")
    ).select("dataset_id", F.col("_b.batch_id").alias("batch_id"))
    return batches.join(F.broadcast(newest), ["dataset_id", "batch_id"], "left_semi").select(*batches.columns)


def _pair() -> Column:
    """The (value_raw, unit) pair compared between copies and batches."""
    return F.struct(F.col("value_raw"), F.col("unit"))


def key_groups(batches: DataFrame, by_key: bool = False) -> DataFrame:
    """One row per (batch_id, key) of the non-NULL-key rows.

    Carries the group's row count, whether it holds two or more different
    (value_raw, unit) pairs, and its pair when it does not.

    With ``by_key`` the rows are first hash-partitioned on the five-part key.
    That one exchange then serves both this (batch_id, key) aggregate and any
    later window, aggregate or join over the key, instead of shuffling twice.
    The key comes first in the groups, so one sort serves later steps over it too.
    """
    rows = batches.where(~null_key())
    if by_key:
        rows = rows.repartition(*KEY)
    return (
        rows.groupBy(*KEY, "batch_id")
        .agg(F.min(_pair()).alias("_lo"), F.max(_pair()).alias("_hi"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            "batch_id", *KEY,
            F.col("_lo.value_raw").alias("value_raw"), F.col("_lo.unit").alias("unit"), "n_rows",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        )
    )


def clean_batches(batches: DataFrame, by_key: bool = False) -> DataFrame:
    """Clean keys of every batch: one row per (batch_id, key) with its value_raw and unit.

    NULL-key rows are dropped, exact repeats count once and keys with two or
    more different (value_raw, unit) pairs are dropped with all their rows.
    """
    return key_groups(batches, by_key).where(~F.col("conflicting")).select("batch_id", *KEY, "value_raw", "unit")


def quarantined_counts(batches: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows removed by cleaning per batch: NULL-key rows and all rows of conflicting keys."""
    conflicting = groups.where(F.col("conflicting")).select("batch_id", F.col("n_rows").alias("n"))
    null_rows = batches.where(null_key()).select("batch_id", F.lit(1).cast("bigint").alias("n"))
    return conflicting.unionByName(null_rows).groupBy("batch_id").agg(F.sum("n").alias("quarantined"))


def quarantine_reasons(batches: DataFrame) -> DataFrame:
    """Every row with ``key_reason``: 'null_key', 'conflicting_key' or NULL.

    The conflict test is a window over (batch_id, key), so it needs no join.
    """
    w = Window.partitionBy("batch_id", *KEY)
    conflicting = ~F.min(_pair()).over(w).eqNullSafe(F.max(_pair()).over(w))
    return batches.withColumn(
        "key_reason",
        F.when(null_key(), F.lit("null_key")).when(conflicting, F.lit("conflicting_key")),
    )


def key_quarantine(batches: DataFrame) -> DataFrame:
    """Rows removed by cleaning, with the key rule they break."""
    return (
        quarantine_reasons(batches)
        .where(F.col("key_reason").isNotNull())
        .withColumnRenamed("key_reason", "reason")
    )


def keyed_newest_batch(batches: DataFrame) -> DataFrame:
    """The newest batch with one row per key, for a plain keyed upsert.

    NULL-key rows are removed; among a key's rows the greatest fetched_at wins,
    ties to the greatest value_raw, then unit (NULL lowest).
    """
    rows = newest_batch(batches).where(~null_key())
    best = F.max(F.struct("fetched_at", "value_raw", "unit", "batch_id"))
    return rows.groupBy(*KEY).agg(best.alias("_b")).select(
        F.col("_b.batch_id").alias("batch_id"), *KEY,
        F.col("_b.value_raw").alias("value_raw"), F.col("_b.unit").alias("unit"),
        F.col("_b.fetched_at").alias("fetched_at"),
    )


def ordered_clean(batches: DataFrame, batch_times: DataFrame | None = None) -> DataFrame:
    """Clean keys of every batch with the batch's order and load time attached.

    ``batch_times`` (batch_id, batch_start, load_time) overrides the times
    computed from ``batches``, for callers that hold only part of each batch.
    The batch table has one row per batch and is broadcast, so the
    key-partitioned clean rows are never reshuffled by batch.
    """
    info = batch_info(batches) if batch_times is None else batch_times
    times = info.select("batch_id", "batch_start", "load_time")
    return clean_batches(batches, by_key=True).join(F.broadcast(times), "batch_id")


def _winners(clean: DataFrame) -> DataFrame:
    """The last batch's row of each key, on rows already partitioned by key."""
    last = F.max(F.struct("batch_start", "batch_id", "value_raw", "unit", "load_time"))
    return clean.groupBy(*KEY).agg(last.alias("_w"))


def replay_last_wins(batches: DataFrame, stored: DataFrame, batch_times: DataFrame | None = None) -> DataFrame:
    """The stored table after applying every batch in order; the last load of each key wins.

    The winning batch row of each key is chosen on the key-partitioned clean
    rows, then a full outer join on the key adds the stored rows: keys in some
    batch take the winner, the others keep their stored row.
    """
    winners = _winners(ordered_clean(batches, batch_times))
    merged = stored.select(*STORED_COLUMNS).join(winners, KEY, "full")
    won = F.col("_w").isNotNull()
    return merged.select(
        *KEY,
        F.when(won, parse_value(F.col("_w.value_raw"))).otherwise(F.col("value")).alias("value"),
        F.when(won, F.col("_w.value_raw")).otherwise(F.col("value_raw")).alias("value_raw"),
        F.when(won, F.col("_w.unit")).otherwise(F.col("unit")).alias("unit"),
        F.when(won, F.col("_w.load_time")).otherwise(F.col("loaded_at")).alias("loaded_at"),
    )


def _key_order() -> Window:
    """Each key's rows in batch arrival order."""
    return Window.partitionBy(*KEY).orderBy("batch_start", "batch_id")


def value_revisions(batches: DataFrame) -> DataFrame:
    """Every change of a cell's text between consecutive batches that carried it."""
    w = _key_order()
    clean = ordered_clean(batches)
    with_prev = clean.select(
        *KEY, "batch_id", "value_raw",
        F.lag("value_raw").over(w).alias("old_value_raw"),
        F.lag("batch_id").over(w).alias("_prev_batch"),
    )
    return with_prev.where(
        F.col("_prev_batch").isNotNull() & ~F.col("old_value_raw").eqNullSafe(F.col("value_raw"))
    ).select(*KEY, "batch_id", "old_value_raw", F.col("value_raw").alias("new_value_raw"))


def revisions_outside_window(batches: DataFrame, window: DataFrame) -> DataFrame:
    """Revisions to months outside their dataset's rolling window.

    A refresh re-reads only the window's months, so these changed figures are
    never picked up by it. ``window`` holds (dataset_id, time_code).
    """

    keys = window.select("dataset_id", "time_code")
    return value_revisions(batches).join(keys, ["dataset_id", "time_code"], "left_anti").select(
        *KEY, "batch_id", "old_value_raw", "new_value_raw")


def revision_lag_profile(batches: DataFrame) -> DataFrame:
    """How many months back revisions reach, per dataset.

    For each revision of a monthly cell, the lag is the number of months from
    the revised month to the newest monthly code its batch carried. One row
    per (dataset_id, lag_months): the revisions at that lag and the batches
    that made them. A window shorter than the largest lag misses revisions.
    """
    from statsilo.functions.timecodes import code_to_month_index, is_monthly

    newest = (
        batches.where(is_monthly(F.col("time_code")))
        .groupBy("batch_id").agg(F.max("time_code").alias("newest_month"))
    )
    revisions = value_revisions(batches).where(is_monthly(F.col("time_code")))
    lagged = revisions.join(newest, "batch_id").select(
        "dataset_id", "batch_id",
        (code_to_month_index(F.col("newest_month")) - code_to_month_index(F.col("time_code"))).alias("lag_months"),
    )
    return lagged.groupBy("dataset_id", "lag_months").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_distinct("batch_id").alias("batches"))


def revision_counts_by_month(batches: DataFrame) -> DataFrame:
    """Revisions per reference month and the number of distinct keys revised."""
    return value_revisions(batches).groupBy("time_code").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct(F.struct(*KEY)).alias("revised_keys"),
    )


def cell_history(batches: DataFrame) -> DataFrame:
    """Validity intervals of each cell's (value_raw, unit) across batches."""
    w = _key_order()
    clean = ordered_clean(batches)
    marked = clean.select(
        *KEY, "value_raw", "unit", "batch_start", "batch_id", "load_time",
        F.lag(_pair()).over(w).alias("_prev"),
        F.lag("batch_id").over(w).alias("_prev_batch"),
    )
    versions = marked.where(F.col("_prev_batch").isNull() | ~F.col("_prev").eqNullSafe(_pair()))
    return versions.select(
        *KEY, "value_raw", "unit",
        F.col("load_time").alias("valid_from"),
        F.lead("load_time").over(_key_order()).alias("valid_to"),
    )


def change_kind(prev: Column, has_prev: Column) -> Column:
    """'inserted', 'updated' or 'unchanged' against the previous (value_raw, unit)."""
    return (
        F.when(~has_prev, F.lit("inserted"))
        .when(prev.eqNullSafe(_pair()), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )


def upsert_change_counts(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """How many clean keys of the newest batch are new, changed or merely re-stamped."""
    clean = clean_batches(newest_batch(batches))
    before = stored.select(*KEY, F.struct("value_raw", "unit").alias("_prev"), F.lit(True).alias("_had"))
    kinds = clean.join(before, KEY, "left").select(
        change_kind(F.col("_prev"), F.coalesce(F.col("_had"), F.lit(False))).alias("kind")
    )
    return kinds.agg(
        F.count_if(F.col("kind") == "inserted").alias("inserted"),
        F.count_if(F.col("kind") == "updated").alias("updated"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged"),
        F.count(F.lit(1)).alias("batch_rows"),
    )


def replay_change_counts(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch in arrival order: keys inserted, updated, unchanged, and rows quarantined.

    A key's state before a batch is its previous clean batch (a window on the
    key-partitioned rows) or, for its first batch, the stored row (one join).
    """
    info = batch_info(batches).select("batch_id", "batch_start")
    groups = key_groups(batches, by_key=True)
    order = sequence_numbers(info, ["batch_start", "batch_id"])
    clean = groups.where(~F.col("conflicting")).join(info, "batch_id")
    w = _key_order()
    marked = clean.select(
        *KEY, "batch_id", _pair().alias("_cur"),
        F.lag(_pair()).over(w).alias("_prev"), F.lag("batch_id").over(w).isNotNull().alias("_has_prev"),
    )
    before = stored.select(*KEY, _pair().alias("_stored"), F.lit(True).alias("_was_stored"))
    firsts = marked.where(~F.col("_has_prev")).join(before, KEY, "left").select(
        "batch_id",
        F.when(F.col("_was_stored").isNull(), F.lit("inserted"))
        .when(F.col("_stored").eqNullSafe(F.col("_cur")), F.lit("unchanged"))
        .otherwise(F.lit("updated")).alias("kind"),
    )
    later = marked.where(F.col("_has_prev")).select(
        "batch_id",
        F.when(F.col("_prev").eqNullSafe(F.col("_cur")), F.lit("unchanged")).otherwise(F.lit("updated")).alias("kind"),
    )
    counts = firsts.unionByName(later).groupBy("batch_id").agg(
        F.count_if(F.col("kind") == "inserted").alias("inserted"),
        F.count_if(F.col("kind") == "updated").alias("updated"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged"),
    )
    quarantined = quarantined_counts(batches, groups)
    zero = F.lit(0).cast("bigint")
    return (
        order.join(counts, "batch_id", "left").join(quarantined, "batch_id", "left")
        .select(
            "batch_id", "seq",
            F.coalesce("inserted", zero).alias("inserted"),
            F.coalesce("updated", zero).alias("updated"),
            F.coalesce("unchanged", zero).alias("unchanged"),
            F.coalesce("quarantined", zero).cast("bigint").alias("quarantined"),
        )
    )


def stale_cells(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored cells in months a dataset's newest batch covered but no longer delivered."""
    clean = clean_batches(newest_batch_per_dataset(batches))
    months = clean.select("dataset_id", "time_code").distinct()
    return (
        stored.join(months, ["dataset_id", "time_code"], "left_semi")
        .join(clean.select(*KEY), KEY, "left_anti")
        .select(*STORED_COLUMNS)
    )


def partition_months_touched(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Per month of the newest clean batch: its keys, the stored rows, and what survives."""
    clean = clean_batches(newest_batch(batches)).select(*KEY)
    months = clean.groupBy("time_code").agg(F.count(F.lit(1)).alias("batch_keys"))
    month_rows = stored.join(months.select("time_code"), "time_code", "left_semi")
    matched = month_rows.join(clean.withColumn("_hit", F.lit(True)), KEY, "left")
    stored_counts = matched.groupBy("time_code").agg(
        F.count(F.lit(1)).alias("stored_before"),
        F.count_if(F.col("_hit").isNull()).alias("survivors"),
    )
    zero = F.lit(0).cast("bigint")
    return months.join(stored_counts, "time_code", "left").select(
        "time_code", "batch_keys",
        F.coalesce("stored_before", zero).alias("stored_before"),
        F.coalesce("survivors", zero).alias("survivors"),
        (F.coalesce("survivors", zero) + F.col("batch_keys")).alias("rows_after"),
    )


def load_summary(batches: DataFrame) -> DataFrame:
    """Per batch: months, newest and oldest month, rows read, NULL values, rows written."""
    stats = batches.groupBy("batch_id").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.count_distinct("time_code").alias("months"),
        F.max("time_code").alias("newest_month"),
        F.min("time_code").alias("oldest_month"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(parse_value(F.col("value_raw")).isNull()).alias("null_values"),
    )
    written = clean_batches(batches).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return stats.join(written, "batch_id", "left").select(
        "batch_id", "dataset_id", "months", "newest_month", "oldest_month", "rows_read",
        "null_values", F.coalesce("rows_written", F.lit(0).cast("bigint")).alias("rows_written"),
    )
