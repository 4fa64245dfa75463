"""Data-quality checks and audits over load batches and the stored table.

Reporting forms return a DataFrame; enforcing forms collect that (tiny)
report and raise ``DataCheckError`` so that a failed check fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsilo.functions import parse_value, trimmed
from statsilo.functions.timecodes import is_monthly, time_code_kind
from statsilo.operators.batches import quarantine_reasons
from statsilo.operators.scope import scope_condition, scope_filter
from statsilo.operators.sizing import deal_rows
from statsilo.spec import BATCH_COLUMNS, DIM_COLUMNS, KEY, MIN_ROWS, TEST_TAB

# Columns of the stored table that must never be NULL.
REQUIRED_COLUMNS = ["dataset_id", "tab_code", "area_code", "category_code", "time_code", "loaded_at"]


class DataCheckError(RuntimeError):
    """A data check failed; the job must stop."""


def exclude_sentinel(stored: DataFrame, test_tab: str = TEST_TAB) -> DataFrame:
    """Rows whose tab is not exactly the test tab; a NULL tab is dropped too."""
    return stored.where(F.col("tab_code") != test_tab)


def row_count_gate(stored: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row: non-test rows of the whole table, the threshold, and whether it passed."""
    return exclude_sentinel(stored).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("n_rows") >= min_rows).alias("passed"),
    )


def enforce_row_count_gate(stored: DataFrame, min_rows: int = MIN_ROWS) -> int:
    """Raise when the table holds fewer than ``min_rows`` non-test rows; returns the count."""
    row = row_count_gate(stored, min_rows).first()
    if not row["passed"]:
        raise DataCheckError(f"row-count gate failed: {row['n_rows']} rows < {min_rows}")
    return row["n_rows"]


def not_null_checks(stored: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL count of each required column in one pass, one row per column."""
    counts = stored.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures").select(
        "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def enforce_not_null(stored: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> None:
    failed = [r for r in not_null_checks(stored, columns).collect() if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['column_name']}={r['failures']}" for r in failed)
        raise DataCheckError(f"not-null checks failed: {detail}")


def enforce_month_totals(totals: dict[str, dict[str, int]], min_rows: int = MIN_ROWS) -> None:
    """The row-count gate and the not-null checks over a whole table, from the totals kept of its months."""
    n_data = sum(t["n_data"] for t in totals.values())
    if n_data < min_rows:
        raise DataCheckError(f"row-count gate failed: {n_data} rows < {min_rows}")
    nulls = {c: sum(t[c] for t in totals.values()) for c in REQUIRED_COLUMNS}
    if any(nulls.values()):
        raise DataCheckError("not-null checks failed: " + ", ".join(f"{c}={n}" for c, n in nulls.items() if n))


def primary_key_check(batches: DataFrame) -> DataFrame:
    """Keys occurring on two or more rows of one batch, with their distinct (value_raw, unit) pairs.

    Single rows are left out first, so that only repeated keys are grouped.
    """
    key = ["batch_id", *KEY]
    rows = batches.select(*key, "value_raw", "unit")
    for c in KEY:
        rows = rows.where(F.col(c).isNotNull())
    rows = deal_rows(rows, batches.count(), *key)
    repeated = rows.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*key))).where(F.col("copies") >= 2)
    return repeated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("value_raw", "unit")).alias("distinct_values"),
    )


def enforce_unique_keys(batch: DataFrame, key: list[str] = KEY) -> None:
    """Raise when a batch has a NULL key column or a key on two rows (one aggregate)."""
    nulls = F.lit(False)
    for c in key:
        nulls = nulls | F.col(c).isNull()
    bad = (
        batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        .where(nulls | (F.col("n") > 1))
        .select(nulls.alias("null_key")).limit(1).collect()
    )
    if bad and bad[0]["null_key"]:
        raise DataCheckError("batch has rows with a NULL key column")
    if bad:
        raise DataCheckError("batch holds a key more than once")


def load_freshness(stored: DataFrame) -> DataFrame:
    """Row count and latest load time of each (dataset_id, tab_code) slice."""
    return stored.groupBy("dataset_id", "tab_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("loaded_at").alias("last_loaded_at")
    )


def batch_quarantine(batches: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows that must not be loaded, each with the first rule it breaks.

    Rules in order: 'null_key', 'conflicting_key', 'out_of_scope', 'bad_time_code'.
    Exact repeats are not quarantined.
    """
    marked = quarantine_reasons(batches)
    cond = scope_condition(scope)
    if cond is not None:
        flagged = marked.withColumn("_in_scope", F.coalesce(cond, F.lit(False)))
    else:
        triples = ["tab_code", "category_code", "area_code"]
        in_scope = scope_filter(batches.select(*triples).distinct(), scope).withColumn("_in_scope", F.lit(True))
        flagged = marked.join(in_scope, triples, "left").withColumn(
            "_in_scope", F.coalesce("_in_scope", F.lit(False))
        )
    reason = (
        F.when(F.col("key_reason").isNotNull(), F.col("key_reason"))
        .when(~F.col("_in_scope"), F.lit("out_of_scope"))
        .when(~is_monthly(F.col("time_code")), F.lit("bad_time_code"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*BATCH_COLUMNS, "reason")


def time_code_audit(batches: DataFrame) -> DataFrame:
    """Every time code of the batches (NULL as one group) with its kind and row count."""
    return batches.groupBy("time_code").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "time_code", time_code_kind(F.col("time_code")).alias("kind"), "n_rows"
    )


def stored_value_audit(stored: DataFrame) -> DataFrame:
    """Stored rows whose number differs from the number their kept text gives."""
    expected = parse_value(F.col("value_raw"))
    return stored.withColumn("expected", expected).where(
        ~F.col("value").eqNullSafe(F.col("expected"))
    ).select(*KEY, "value", "value_raw", "expected")


def dimension_codes(batches: DataFrame) -> DataFrame:
    """Row counts of every non-NULL (dimension, code) the batches carry, in one scan."""
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dim_id"), F.col(col).alias("code")) for dim, col in DIM_COLUMNS.items()
    ])
    return (
        batches.select(F.inline(pairs))
        .where(F.col("code").isNotNull())
        .groupBy("dim_id", "code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def scope_coverage(batches: DataFrame, scope: DataFrame) -> DataFrame:
    """Codes of each dimension in the scope or in the batches, with row counts."""
    scoped = (
        scope.where(F.col("dim_id").isin(list(DIM_COLUMNS)))
        .select("dim_id", "code").distinct().withColumn("in_scope", F.lit(True))
    )
    return dimension_codes(batches).join(scoped, ["dim_id", "code"], "full").select(
        "dim_id", "code",
        F.coalesce("in_scope", F.lit(False)).alias("in_scope"),
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
    )


def code_normalization_audit(batches: DataFrame, scope: DataFrame) -> DataFrame:
    """Codes that miss the scope only by surrounding blanks or letter case."""
    scoped = scope.where(F.col("dim_id").isin(list(DIM_COLUMNS))).select("dim_id", "code").distinct()
    found = dimension_codes(batches)
    exact = found.join(scoped, ["dim_id", "code"], "left_anti")
    normal = scoped.select("dim_id", F.col("code").alias("scope_code"))
    return exact.join(
        normal,
        (exact["dim_id"] == normal["dim_id"]) & (F.upper(trimmed(exact["code"])) == normal["scope_code"]),
    ).select(exact["dim_id"], exact["code"], normal["scope_code"], exact["n_rows"])


def value_symbol_profile(batches: DataFrame) -> DataFrame:
    """Non-numeric cell texts by exact text, with rows and batches."""
    return (
        batches.where(parse_value(F.col("value_raw")).isNull())
        .groupBy("value_raw")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("batch_id").alias("n_batches"))
    )


def unit_profile(batches: DataFrame) -> DataFrame:
    """Unit texts with their row counts and the number of series carrying them."""
    series_cols = ["dataset_id", "tab_code", "area_code", "category_code"]
    complete = F.lit(True)
    for c in series_cols:
        complete = complete & F.col(c).isNotNull()
    series = F.when(complete, F.struct(*series_cols))
    return batches.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(series).alias("n_series")
    )
