"""Tables for analysts: the labelled monthly index and what prices do across cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsilo.functions.timecodes import code_to_month_index, is_monthly, period_from_code
from statsilo.operators.sizing import deal_rows
from statsilo.session import cut_lineage
from statsilo.spec import DIM_AREA, DIM_CATEGORY

INDEX_TAB = "1"
NATIONAL = "00000"


def monthly_index(stored: DataFrame, scope: DataFrame) -> DataFrame:
    """Index values of the scope's areas and categories with their labels and rates of change.

    ``mom_pct`` and ``yoy_pct`` compare a month with the one exactly one or
    twelve calendar months before. They are NULL when either value is missing or
    the earlier one is 0; gaps are never bridged.
    """
    def labels(dim: str, code: str, label: str) -> DataFrame:
        return scope.where(F.col("dim_id") == dim).groupBy(F.col("code").alias(code)).agg(F.min("label").alias(label))

    areas, categories = labels(DIM_AREA, "area_code", "area_label"), labels(DIM_CATEGORY, "category_code", "category_label")
    # The labels follow the windows, so that they aren't shuffled with every row.
    rows = (
        stored.where((F.col("tab_code") == INDEX_TAB) & is_monthly(F.col("time_code")))
        .join(areas, "area_code", "left_semi").join(categories, "category_code", "left_semi")
        .withColumn("month", code_to_month_index(F.col("time_code")))
    )
    series = Window.partitionBy("dataset_id", "area_code", "category_code").orderBy("month")

    def change(months: int) -> Column:
        earlier = F.max("value").over(series.rangeBetween(-months, -months)).cast("double")
        return F.lit(100.0) * (F.col("value").cast("double") / F.nullif(earlier, F.lit(0.0)) - 1)

    changes = rows.select(
        "dataset_id", "area_code", "category_code", "time_code", F.col("value").alias("index_value"),
        change(1).alias("mom_pct"), change(12).alias("yoy_pct"))
    return changes.join(areas, "area_code").join(categories, "category_code").select(
        "dataset_id", "area_code", "category_code", "time_code", "area_label", "category_label",
        period_from_code(F.col("time_code")).alias("period"), "index_value", "mom_pct", "yoy_pct")


def regional_inflation(index: DataFrame) -> DataFrame:
    """Per category and month: the national yearly rate and the cities where prices rise fastest and slowest.

    Rates are rounded to 6 decimals before they are compared; equal ones go to
    the smallest area code. A month without any city's rate has no row.
    """
    keys = ["dataset_id", "category_code", "time_code"]
    national = F.col("area_code") == NATIONAL
    rates = index.where(F.col("yoy_pct").isNotNull()).select(*keys, "area_code", F.round("yoy_pct", 6).alias("rate"))
    rates = rates.withColumn("national_yoy_pct", F.max(F.when(national, F.col("rate"))).over(Window.partitionBy(*keys)))
    found = rates.where(~national).groupBy(*keys).agg(
        F.first("national_yoy_pct").alias("national_yoy_pct"), F.count(F.lit(1)).alias("cities"),
        F.min(F.struct((-F.col("rate")).alias("order"), "area_code", "rate")).alias("fastest"),
        F.min(F.struct("rate", "area_code")).alias("slowest"),
        F.count_if(F.col("rate") > F.col("national_yoy_pct")).alias("above"))
    return found.select(
        *keys, "national_yoy_pct", "cities",
        F.col("fastest.area_code").alias("fastest_area"), F.col("fastest.rate").alias("fastest_yoy_pct"),
        F.col("slowest.area_code").alias("slowest_area"), F.col("slowest.rate").alias("slowest_yoy_pct"),
        F.when(F.col("national_yoy_pct").isNotNull(), F.col("above")).alias("cities_above"))


def with_revisions(index: DataFrame, revisions: DataFrame) -> DataFrame:
    """The monthly index with the number of times each figure was revised between loads."""
    keys = ["dataset_id", "area_code", "category_code", "time_code"]
    counts = revisions.where(F.col("tab_code") == INDEX_TAB).groupBy(*keys).agg(F.count(F.lit(1)).alias("revisions"))
    return index.join(counts, keys, "left").withColumn("revisions", F.coalesce("revisions", F.lit(0).cast("long"))).select(*index.columns, "revisions")


def linked_index(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One long series per dataset, area and category on its newest base, and the bases that can't be linked.

    An older base is scaled to the next newer one by the months of the newer
    base's year that both hold: the sum of the newer figures over that of the
    older. Each month shows the newest linked base that holds it. A base without
    such months, or whose figures there add up to 0, is left out with all older
    ones; the second table lists them.
    """
    series = ["dataset_id", "area_code", "category_code"]
    months = history.where(F.col("value").isNotNull() & is_monthly(F.col("time_code")))
    bases = months.select(*series, "base_year").distinct()
    pairs = bases.withColumn("newer", F.lead("base_year").over(Window.partitionBy(*series).orderBy("base_year")))
    # Both bases' figures of a month of the newer base's year meet in one group.
    # The pairs are few: they are looked up, so that the months needn't be sorted for the join.
    older = pairs.where("newer is not null").hint("shuffle_hash")
    as_older = months.join(older, [*series, "base_year"]).where(F.col("time_code").startswith(F.col("newer")))
    as_newer = months.where(F.col("time_code").startswith(F.col("base_year"))).select(
        *series, "time_code", F.col("base_year").alias("newer"), F.col("value").alias("newer_value"))
    ratios = as_older.join(as_newer, [*series, "time_code", "newer"]).groupBy(*series, "base_year").agg(
        F.sum("newer_value").cast("double").alias("above"), F.sum("value").cast("double").alias("below"))
    steps = pairs.join(ratios, [*series, "base_year"], "left").select(
        *series, "base_year", F.when(F.col("newer").isNull(), F.lit(1.0)).otherwise(F.col("above") / F.nullif("below", F.lit(0.0))).alias("step"))
    # A series has few bases: their steps are multiplied from the newest one down.
    newest_first = F.reverse(F.array_sort(F.collect_list(F.struct("base_year", F.coalesce("step", F.lit(float("nan"))).alias("step")))))
    chain = steps.groupBy(*series).agg(newest_first.alias("bases"))

    def factor(base: Column, i: Column) -> Column:
        product = F.aggregate(F.slice("bases", F.lit(1), i + 1), F.lit(1.0), lambda a, b: a * b["step"])
        return F.struct(base["base_year"].alias("base_year"), product.alias("link_factor"))

    factors = cut_lineage(chain.select(*series, F.transform("bases", factor).alias("factors")))
    # Dealt out by series, a month's figures on all bases are in one task with the series' factors.
    dealt = deal_rows(months.select(*series, "time_code", "base_year", "value"), history.count(), *series)
    by_base = factors.select(*series, F.map_from_entries("factors").alias("factors")).hint("shuffle_hash")
    linked = dealt.join(by_base, series).withColumn("link_factor", F.col("factors")[F.col("base_year")]).where(~F.isnan("link_factor"))
    best = linked.groupBy(*series, "time_code").agg(F.max(F.struct("base_year", "link_factor", "value")).alias("best"))
    return best.select(*series, "time_code", "best.base_year", "best.link_factor",
                       (F.col("best.value").cast("double") * F.col("best.link_factor")).alias("index_value")), \
        factors.select(*series, F.inline("factors")).where(F.isnan("link_factor")).select(*series, "base_year")
