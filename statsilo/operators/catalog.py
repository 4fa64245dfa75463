"""Catalog-driven views: the rolling window against the stored table, gaps and trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsilo.functions.envelope import OK
from statsilo.functions.timecodes import code_to_month_index, is_monthly, monthly_code, period_from_code
from statsilo.operators.responses import final_response_ids, outcomes, unnest_catalog, with_root
from statsilo.operators.scope import latest_months, monthly_members, rolling_window
from statsilo.session import cut_lineage
from statsilo.spec import DIM_AREA, DIM_CATEGORY, DIM_COLUMNS, META_ENDPOINT, WINDOW_MONTHS

INDEX_TAB = "1"


def catalog_month_gaps(members: DataFrame) -> DataFrame:
    """Calendar months missing from a catalog between its first and last listed month."""
    months = (
        members.where((F.col("dim_id") == "time") & is_monthly(F.col("code")))
        .select("dataset_id", code_to_month_index(F.col("code")).alias("m"))
        .distinct()
    )
    span = months.groupBy("dataset_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    every = span.select("dataset_id", F.explode(F.sequence("lo", "hi")).alias("m"))
    missing = every.join(months, ["dataset_id", "m"], "left_anti")
    return missing.select("dataset_id", monthly_code(F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("time_code"))


def category_tree(members: DataFrame) -> DataFrame:
    """Each category's top ancestor and depth, by pointer doubling over parent links.

    A code's parent is its smallest non-NULL parent_code, followed only while
    the parent is a category member of the same dataset. Each round joins the
    unfinished walks with all and doubles the distance covered; finished ones
    take no further part. A walk still unfinished after covering more steps than
    the dataset has members has entered a cycle, so its root and depth are NULL.
    """
    cats = members.where(F.col("dim_id") == "cat01")
    codes = cats.select("dataset_id", "code").distinct()
    parents = cats.groupBy("dataset_id", "code").agg(F.min("parent_code").alias("parent"))
    known = codes.select("dataset_id", F.col("code").alias("parent"))
    links = parents.join(known, ["dataset_id", "parent"], "left_semi")
    nodes = codes.join(links, ["dataset_id", "code"], "left").select(
        "dataset_id", "code",
        F.col("parent").alias("jump"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        F.when(F.col("parent").isNull(), F.col("code")).alias("root"),
    )
    nodes = cut_lineage(nodes)
    done, walking = nodes.where(F.col("jump").isNull()), nodes.where(F.col("jump").isNotNull())
    limit = codes.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_codes")).agg(F.max("n_codes")).first()[0] or 0
    covered = 1
    while covered <= limit and not walking.isEmpty():
        ahead = done.unionByName(walking).select(
            "dataset_id", F.col("code").alias("jump"),
            F.col("jump").alias("y_jump"), F.col("dist").alias("y_dist"), F.col("root").alias("y_root"),
        )
        moved = cut_lineage(walking.join(ahead, ["dataset_id", "jump"]).select(
            "dataset_id", "code", F.col("y_jump").alias("jump"), (F.col("dist") + F.col("y_dist")).alias("dist"), F.col("y_root").alias("root"),
        ))
        done = done.unionByName(moved.where(F.col("jump").isNull()))
        walking = moved.where(F.col("jump").isNotNull())
        covered *= 2
    unfinished = walking.withColumn("root", F.lit(None).cast("string")).withColumn("dist", F.lit(None).cast("bigint"))
    return done.unionByName(unfinished).select("dataset_id", "code", F.col("root").alias("root_code"), F.col("dist").cast("int").alias("depth"))


def dated_index_window(stored: DataFrame, members: DataFrame, n: int = WINDOW_MONTHS) -> DataFrame:
    """Dated index values of every area and category over each dataset's newest months."""
    window = latest_months(members, n)
    rows = rolling_window(stored.where(F.col("tab_code") == INDEX_TAB), window)
    return rows.select(
        "dataset_id", "area_code", "category_code", "time_code",
        period_from_code(F.col("time_code")).alias("period"),
        F.col("value").alias("index_value"),
        "value_raw",
    )


def months_beyond_window(stored: DataFrame, members: DataFrame, n: int = WINDOW_MONTHS) -> DataFrame:
    """Stored months outside each dataset's rolling window, with their row counts."""
    window = latest_months(members, n).select("dataset_id", "time_code")
    counts = stored.groupBy("dataset_id", "time_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(window, ["dataset_id", "time_code"], "left_anti")


def _series_grid(stored: DataFrame, members: DataFrame, scope: DataFrame) -> DataFrame:
    """Datasets (stored and catalogued) with every scope area and category.

    The scope's codes are gathered into one array each and exploded per
    dataset; the grid is the expected output itself, one row per dataset and series.
    """
    datasets = stored.select("dataset_id").distinct().join(
        members.select("dataset_id").distinct(), "dataset_id", "left_semi"
    )

    def codes(dim: str) -> Column:
        return scope.where(F.col("dim_id") == dim).agg(F.collect_set("code")).scalar()

    return datasets.select("dataset_id", F.explode(codes(DIM_AREA)).alias("area_code")).select(
        "dataset_id", "area_code", F.explode(codes(DIM_CATEGORY)).alias("category_code"))


def series_completeness(stored: DataFrame, members: DataFrame, scope: DataFrame,
                        n: int = WINDOW_MONTHS) -> DataFrame:
    """For every in-scope series of each dataset: window months expected, present and missing."""
    window = latest_months(members, n)
    expected = window.groupBy("dataset_id").agg(F.count(F.lit(1)).cast("int").alias("months_expected"))
    present = (
        rolling_window(stored.where(F.col("tab_code") == INDEX_TAB), window)
        .select("dataset_id", "area_code", "category_code", "time_code").distinct()
        .groupBy("dataset_id", "area_code", "category_code")
        .agg(F.count(F.lit(1)).cast("int").alias("months_present"))
    )
    grid = _series_grid(stored, members, scope)
    return (
        grid.join(expected, "dataset_id", "left")
        .join(present, ["dataset_id", "area_code", "category_code"], "left")
        .select(
            "dataset_id", "area_code", "category_code",
            F.coalesce("months_expected", F.lit(0)).alias("months_expected"),
            F.coalesce("months_present", F.lit(0)).alias("months_present"),
        )
        .withColumn("months_missing", F.col("months_expected") - F.col("months_present"))
    )


def missing_expected_cells(stored: DataFrame, members: DataFrame, scope: DataFrame,
                           n: int = WINDOW_MONTHS) -> DataFrame:
    """In-scope cells of the window (dataset x area x category x month) the stored table lacks.

    Each dataset's window (at most ``n`` months) is gathered into one array and
    exploded per series, so the expected cells are generated row by row rather
    than by a join that pairs every series with every month.
    """
    window = latest_months(members, n).groupBy("dataset_id").agg(F.collect_list("time_code").alias("_months"))
    cells = _series_grid(stored, members, scope).join(window, "dataset_id").select(
        "dataset_id", "area_code", "category_code", F.explode("_months").alias("time_code"))
    have = stored.where(F.col("tab_code") == INDEX_TAB).select(
        "dataset_id", "area_code", "category_code", "time_code"
    )
    return cells.join(have, ["dataset_id", "area_code", "category_code", "time_code"], "left_anti")


def scope_missing_from_catalog(members: DataFrame, scope: DataFrame) -> DataFrame:
    """Scope codes a dataset's catalog does not list, per dimension.

    A refresh sends the scope with every data request; a scope code the
    catalog lacks (for example after a change of area codes) silently returns
    nothing. One row per catalogued dataset and missing (dim_id, code), with
    the scope's label. The scope's codes are gathered into one array and
    exploded per dataset.
    """
    entries = scope.where(F.col("dim_id").isin(list(DIM_COLUMNS)))
    codes = entries.agg(F.collect_set(F.struct("dim_id", "code", "label"))).scalar()
    expected = members.select("dataset_id").distinct().select("dataset_id", F.inline(codes))
    listed = members.select("dataset_id", "dim_id", "code").distinct()
    return expected.join(listed, ["dataset_id", "dim_id", "code"], "left_anti").select(
        "dataset_id", "dim_id", "code", "label")


def catalog_refresh(responses: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace each dataset's catalog by its newest metadata that ended ok.

    Returns ``(catalog, refused)``. Metadata that lists no month is refused: it
    would empty the dataset's window. A dataset without accepted metadata keeps
    its rows in ``members`` as they are.
    """
    requests = final_response_ids(responses.where(F.col("endpoint") == META_ENDPOINT))
    bodies = responses.where(F.col("endpoint") == META_ENDPOINT).join(requests.select("response_id"), "response_id", "left_semi")
    ok = outcomes(bodies).where(F.col("outcome") == OK).select("response_id")
    newest = cut_lineage(
        requests.join(ok, "response_id", "left_semi").groupBy("dataset_id")
        .agg(F.max(F.struct("first_received_at", "request_id", "response_id"))["response_id"].alias("response_id")))
    listed = cut_lineage(unnest_catalog(with_root(bodies.join(newest.select("response_id"), "response_id", "left_semi")))
                         .select(*members.columns).distinct())
    accepted = monthly_members(listed).select("dataset_id").distinct()
    refused = newest.join(accepted, "dataset_id", "left_anti").withColumn("reason", F.lit("the metadata lists no month"))
    catalog = listed.join(accepted, "dataset_id", "left_semi").unionByName(members.join(accepted, "dataset_id", "left_anti"))
    return catalog.select(*members.columns), refused
