"""Approximate profiles and audit samples of the delivered cells.

All estimates are mergeable aggregates computed map-side (HyperLogLog++,
Greenwald-Khanna quantile summaries, partial counts), so a hot dataset or area
never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsilo.functions import parse_value

INDEX_TAB = "1"


def approx_distinct_series(batches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (tab, area, category) series per dataset."""
    series = F.when(
        F.col("tab_code").isNotNull() & F.col("area_code").isNotNull() & F.col("category_code").isNotNull(),
        F.struct("tab_code", "area_code", "category_code"),
    )
    return batches.groupBy("dataset_id").agg(
        F.approx_count_distinct(series, rsd).cast("double").alias("series_estimate")
    )


def approx_index_quantiles(batches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of parsed index values per category."""
    values = batches.where(F.col("tab_code") == INDEX_TAB).select(
        "category_code", parse_value(F.col("value_raw")).cast("double").alias("v")
    ).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy("category_code").agg(q.alias("_q")).select(
        "category_code",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def approx_top_areas(batches: DataFrame, share: float = 0.05) -> DataFrame:
    """Areas carrying at least ``share`` of all rows, with their row counts.

    Area counts are combined map-side, so the count table has one row per
    area; the total is the sum of those counts, a single number.
    """
    counts = batches.groupBy("area_code").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(
        F.col("area_code").isNotNull() & (F.col("n") >= F.lit(share * total))
    ).select("area_code", F.col("n").cast("double").alias("approx_rows"))


def stratified_cell_sample(batches: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of about ``fraction`` of rows, with at least one row per area.

    Every row's draw is a hash of the seed, the row and its number among equal
    rows, so a seed gives the same sample however the table is split into files,
    and repeated rows are drawn independently. Rows below ``fraction`` are taken. An area whose draw took nothing contributes the row
    with its smallest draw, found by a map-side ``min_by`` aggregate.
    """
    # xxhash64 skips NULLs, so their places are hashed too.
    missing = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in batches.columns])
    copies = batches.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).drop("_n")
    drawn = numbered.withColumn("_u", F.xxhash64(F.lit(seed), "_copy", missing, *batches.columns) / F.lit(2.0**64) + F.lit(0.5)).drop("_copy")
    taken = drawn.where(F.col("_u") < fraction)
    # The filters follow the aggregate, so both parts read the rows from one shuffle.
    least = drawn.groupBy("area_code").agg(F.min_by(F.struct(*batches.columns), F.col("_u")).alias("_r"), F.min("_u").alias("_least"))
    fill = least.where((F.col("_least") >= fraction) & F.col("_r.area_code").isNotNull()).select("_r.*")
    return taken.select(*batches.columns).unionByName(fill.select(*batches.columns))
