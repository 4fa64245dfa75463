"""Scope and rolling window: which tab, categories, areas and months a load keeps."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsilo.operators.sizing import INLINE_CODES
from statsilo.spec import DIM_COLUMNS, DIM_TIME, WINDOW_MONTHS

# The character that marks a monthly member name (U+6708, "month").
MONTH_SIGN = "月"


def scope_condition(scope: DataFrame) -> Column | None:
    """The scope as one predicate of ``IN`` lists, when the scope is small.

    The scope is a parameter table; at most ``INLINE_CODES`` of its rows are
    fetched in one job. Returns None when it lists more codes than that.
    """
    rows = (
        scope.where(F.col("dim_id").isin(list(DIM_COLUMNS))).select("dim_id", "code").distinct()
        .limit(INLINE_CODES + 1).collect()
    )
    if len(rows) > INLINE_CODES:
        return None
    cond = F.lit(True)
    for dim, column in DIM_COLUMNS.items():
        codes = sorted(r["code"] for r in rows if r["dim_id"] == dim and r["code"] is not None)
        cond = cond & (F.col(column).isin(codes) if codes else F.lit(False))
    return cond


def scope_filter(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Keep rows whose tab, category and area codes are all listed in the scope.

    Matching is exact (no trimming, case matters) and NULL never matches.
    A small scope becomes ``IN`` lists that Parquet evaluates in the scan;
    a large one becomes semi-joins. A scope with a ``dataset_id`` lists each
    dataset's own codes.
    """
    own = [c for c in ("dataset_id",) if c in scope.columns]
    cond = None if own else scope_condition(scope)
    if cond is not None:
        return rows.where(cond)
    out = rows
    for dim, column in DIM_COLUMNS.items():
        codes_df = scope.where(F.col("dim_id") == dim).select(*own, F.col("code").alias(column)).distinct()
        out = out.join(codes_df, [*own, column], "left_semi")
    return out.select(*rows.columns)


def monthly_members(members: DataFrame) -> DataFrame:
    """Time members whose name contains the month sign; repeated rows stay."""
    return members.where(
        (F.col("dim_id") == DIM_TIME) & F.col("name").contains(MONTH_SIGN)
    ).select("dataset_id", "code", "name")


def latest_months(members: DataFrame, n: int = WINDOW_MONTHS, warn: bool = False) -> DataFrame:
    """Each dataset's ``n`` greatest monthly codes in binary string order.

    ``rank`` is 1 for the newest. The window depends on the catalog only. The
    ranking runs per dataset over its distinct monthly codes, a catalog-sized
    set, so no task sees more than one catalog's time dimension.
    """
    codes = monthly_members(members).select("dataset_id", F.col("code").alias("time_code")).distinct()
    ranked = codes.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("dataset_id").orderBy(F.col("time_code").desc())).cast("int"),
    ).where(F.col("rank") <= n)
    if warn:
        warn_short_windows(ranked, n)
    return ranked


def warn_short_windows(window: DataFrame, n: int) -> list[str]:
    """Warn for each dataset whose window holds fewer than ``n`` months."""
    short = (
        window.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("months"))
        .where(F.col("months") < n).orderBy("dataset_id").toLocalIterator()
    )
    named = []
    for row in short:
        named.append(row["dataset_id"])
        warnings.warn(
            f"dataset {row['dataset_id']} lists only {row['months']} monthly codes, fewer than {n}",
            stacklevel=2,
        )
    return named


def rolling_window(rows: DataFrame, window: DataFrame) -> DataFrame:
    """Keep rows whose (dataset_id, time_code) is in the window; NULL never matches."""
    keys = window.select("dataset_id", "time_code")
    return rows.join(keys, ["dataset_id", "time_code"], "left_semi").select(*rows.columns)
