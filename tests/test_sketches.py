"""Approximate profiles stay within their error bounds; the sample keeps its promises."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from compare import shuffles
from statsilo.functions import parse_value
from statsilo.operators import sketches
from statsilo.sources import read_table


def test_distinct_series_within_five_percent(spark, medium):
    b = read_table(spark, medium, "load_batches")
    exact = {r[0]: r[1] for r in b.where(F.col("tab_code").isNotNull() & F.col("area_code").isNotNull()
                                           & F.col("category_code").isNotNull())
             .groupBy("dataset_id").agg(F.count_distinct("tab_code", "area_code", "category_code")).collect()}
    for r in sketches.approx_distinct_series(b).collect():
        assert abs(r["series_estimate"] - exact.get(r["dataset_id"], 0)) <= 0.05 * max(exact.get(r["dataset_id"], 0), 1)


def test_quartiles_within_one_percent_of_rank(spark, medium):
    b = read_table(spark, medium, "load_batches")
    vals = (b.where(F.col("tab_code") == "1").select("category_code", parse_value(F.col("value_raw")).cast("double").alias("v"))
            .where(F.col("v").isNotNull()))
    by_cat = {}
    for r in vals.collect():
        by_cat.setdefault(r["category_code"], []).append(r["v"])
    for r in sketches.approx_index_quantiles(b).collect():
        xs = sorted(by_cat[r["category_code"]])
        n = len(xs)
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_stratified_sample_bounds(spark, medium):
    b = read_table(spark, medium, "load_batches")
    sample = sketches.stratified_cell_sample(b, 0.01, seed=5)
    again = sketches.stratified_cell_sample(b, 0.01, seed=5)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    sizes = {r[0]: r[1] for r in sample.groupBy("area_code").count().collect()}
    totals = {r[0]: r[1] for r in b.where(F.col("area_code").isNotNull()).groupBy("area_code").count().collect()}
    assert set(totals) <= set(sizes)
    for area, n in totals.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert sizes[area] <= mean + 3.3 * sd + 1


def test_repeated_rows_are_drawn_independently(spark):
    rows = spark.range(20_000).select(F.lit("same").alias("area_code"), F.lit(None).cast("string").alias("unit"))
    taken = sketches.stratified_cell_sample(rows, 0.1, seed=3).count()
    assert abs(taken - 2000) < 3.3 * math.sqrt(20_000 * 0.1 * 0.9)


def test_the_sample_shuffles_whole_rows_once(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "area_code string, cell long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert len([x for x in shuffles(sketches.stratified_cell_sample(rows)) if "cell#" in x]) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
