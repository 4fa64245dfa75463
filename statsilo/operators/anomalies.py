"""Seasonal anomaly flags for incoming index values, before they are published.

Each series (dataset, area, category of the index tab) learns, per calendar
month, the usual month-on-month log change from the stored table with every
load batch replayed over it (the last load of each cell wins). Each value is
held against all earlier months of its series. A
value delivered by a dataset's newest batch is flagged when its change from
the previous month lies more than ``threshold`` robust standard deviations
from that seasonal norm. Windows are per series, so a task never holds more
than one series' months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsilo.functions.timecodes import code_to_month_index, is_monthly
from statsilo.operators.batches import clean_batches, newest_batch_per_dataset, replay_last_wins
from statsilo.spec import KEY

SERIES = ["dataset_id", "tab_code", "area_code", "category_code"]
INDEX_TAB = "1"


def _index_rows(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("tab_code") == INDEX_TAB) & is_monthly(F.col("time_code")) & F.col("value").isNotNull()
        & (F.col("value") > 0)
    )


def index_anomaly_flags(stored: DataFrame, batches: DataFrame, threshold: float = 4.0,
                        min_history: int = 3) -> DataFrame:
    """Incoming index values whose monthly change breaks the series' seasonal pattern.

    Output: the key, the incoming value, the baseline (median of the three
    previous months), the log change against it, its seasonal mean and the
    robust score; only flagged rows.
    """
    current = _index_rows(replay_last_wins(batches, stored))
    incoming = clean_batches(newest_batch_per_dataset(batches)).select(*KEY, F.lit(True).alias("_new"))
    rows = current.join(incoming, KEY, "left").select(
        *KEY, F.col("value").cast("double").alias("value"),
        F.coalesce(F.col("_new"), F.lit(False)).alias("is_new"),
        code_to_month_index(F.col("time_code")).alias("m"),
    )
    w = Window.partitionBy(*SERIES).orderBy("m")
    p1, p2, p3 = (F.lag("value", k).over(w) for k in (1, 2, 3))
    prev_m = F.lag("m").over(w)
    # The baseline is the median of the three previous values (the previous one
    # alone when fewer exist), so a single junk month does not also flag the
    # month after it.
    median3 = F.greatest(F.least(p1, p2), F.least(F.greatest(p1, p2), p3))
    baseline = F.coalesce(median3, p1)
    changes = rows.select(
        *KEY, "value", "is_new", "m", (F.col("m") % 12 + 1).alias("cal_month"),
        baseline.alias("prev_value"),
        F.when(prev_m == F.col("m") - 1, F.log(F.col("value") / baseline)).alias("change"),
    ).where(F.col("change").isNotNull())
    season = Window.partitionBy(*SERIES, "cal_month").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    past = Window.partitionBy(*SERIES).orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    learned = changes.select(
        "*",
        F.avg("change").over(season).alias("season_mean"),
        F.stddev("change").over(season).alias("season_sd"),
        F.count("change").over(season).alias("season_n"),
        F.percentile_approx(F.abs(F.col("change")), 0.5).over(past).alias("median_abs_change"),
    )
    scale = F.greatest(
        F.coalesce("season_sd", F.lit(0.0)),
        F.coalesce(F.col("median_abs_change") * 1.4826, F.lit(0.0)),
        F.lit(1e-3),
    )
    scored = (
        learned.where(F.col("is_new") & (F.col("season_n") >= min_history))
        .withColumn("score", (F.col("change") - F.col("season_mean")) / scale)
    )
    return scored.where(F.abs(F.col("score")) > threshold).select(
        *KEY, "value", "prev_value", "change", "season_mean", "score",
    )
