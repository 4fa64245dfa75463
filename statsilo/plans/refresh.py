"""The refresh job: from saved responses to an upserted, gated and staged table.

Per dataset, the latest extract is its newest metadata request plus the data
requests first received after it. A dataset refreshes only when every request
of that extract ended ok. Its window is the newest ``N`` monthly codes of that
metadata; its batch is the observations of the extract's pages, restricted to
the scope and the window, parsed, with exact repeats counted once. A NULL key
or a key with two different (value_raw, unit) pairs stops that dataset before
anything is written.

The latest extracts are chosen on slim columns, and only their final responses
are read with their bodies. What each dataset did, and why others were left
out, stays a table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsilo.functions import envelope as env
from statsilo.functions.numbers import parse_value
from statsilo.operators.checks import enforce_month_totals
from statsilo.operators.responses import final_response_ids, outcomes, unnest_catalog, unnest_pages, with_root
from statsilo.operators.scope import latest_months, rolling_window, scope_filter, warn_short_windows
from statsilo.plans.layers import publish_stored
from statsilo.plans.store import StoredTable
from statsilo.session import cut_lineage
from statsilo.spec import DATA_ENDPOINT, KEY, META_ENDPOINT, MIN_ROWS, WINDOW_MONTHS

LOG = logging.getLogger("statsilo.refresh")
# Scope dimensions sent with data requests.
SCOPE_DIMS = ("tab", "cat01", "area")

# Why a dataset isn't refreshed.
NO_METADATA, FAILED_REQUEST, NO_MONTHS, CONFLICTING_KEY = "no_metadata", "failed_request", "no_months", "conflicting_key"
NO_SETTINGS, TOO_FEW_ROWS = "no_settings", "too_few_rows"


class ExtractError(RuntimeError):
    """A dataset's latest extract cannot be loaded."""


@dataclass
class ExtractBatch:
    """The conformed batch of the refreshable datasets, and one report row per dataset."""

    batch: DataFrame
    report: DataFrame


def latest_extracts(responses: DataFrame) -> DataFrame:
    """The requests of each dataset's latest extract with the ids of their final responses; no body is read."""
    requests = final_response_ids(responses)
    newest = (
        requests.where(F.col("endpoint") == META_ENDPOINT).groupBy("dataset_id")
        .agg(F.max(F.struct("first_received_at", "request_id")).alias("meta"))
    )
    later = (F.col("endpoint") == DATA_ENDPOINT) & (F.col("first_received_at") > F.col("meta.first_received_at"))
    return requests.join(newest, "dataset_id").where(later | (F.col("request_id") == F.col("meta.request_id"))).drop("meta")


def extract_batch(responses: DataFrame, scope: DataFrame, n: int = WINDOW_MONTHS, settings: DataFrame | None = None,
                  extracts: DataFrame | None = None) -> ExtractBatch:
    """Build the load batch of every refreshable dataset's latest extract.

    The report has one row per dataset: whether it is refreshed, else the
    reason; its window's months; the observations read, those without a
    number, and the keys to write. A skipped dataset has no figures.

    ``settings`` has one row per dataset: ``dataset_id``, ``window_months`` (in
    place of ``n``) and ``min_rows``, the fewest keys with which it is loaded. A
    dataset without settings is skipped. ``extracts`` names the requests to load
    (as ``latest_extracts`` does) in place of each dataset's latest ones.
    """
    extract = cut_lineage(latest_extracts(responses) if extracts is None else extracts)
    first, last = extract.agg(F.min("response_id"), F.max("response_id")).first()
    # The range of ids reaches the scan, which then skips the files of older extracts.
    recent = responses.where(F.col("response_id").between(F.lit(first), F.lit(last)))

    def finals(requests: DataFrame, endpoint: str) -> DataFrame:
        ids = requests.where(F.col("endpoint") == endpoint).select("response_id")
        return with_root(recent.where(F.col("endpoint") == endpoint).join(ids, "response_id", "left_semi"))

    ended = outcomes(recent.join(extract.select("response_id"), "response_id", "left_semi"))
    failed = cut_lineage(ended.groupBy("dataset_id").agg(F.max(F.col("outcome") != env.OK).alias("failed")))
    complete = extract.join(failed.where(~F.col("failed")), "dataset_id", "left_semi")

    catalog = unnest_catalog(finals(complete, META_ENDPOINT))
    if settings is None:
        months = cut_lineage(latest_months(catalog, n))
        if extracts is None:
            warn_short_windows(months, n)
    else:
        longest = settings.agg(F.max("window_months")).first()[0] or 0
        own = settings.select("dataset_id", "window_months")
        months = cut_lineage(latest_months(catalog, longest).join(own, "dataset_id").where(F.col("rank") <= F.col("window_months")))
    windows = months.groupBy("dataset_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.max("time_code").alias("newest_month"), F.min("time_code").alias("oldest_month"))

    observed = cut_lineage(unnest_pages(finals(complete.join(windows, "dataset_id", "left_semi"), DATA_ENDPOINT)).select(
        "dataset_id",
        F.col("wire_tab").alias("tab_code"),
        F.col("wire_area").alias("area_code"),
        F.col("wire_cat01").alias("category_code"),
        F.col("wire_time").alias("time_code"),
        F.col("wire_value").alias("value_raw"),
        F.col("wire_unit").alias("unit"),
        parse_value(F.col("wire_value")).alias("value"),
    ), columnar=True)
    read = observed.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("value").isNull()).alias("null_values"))
    # One row per key, dealt out by key once: exact repeats count once, and two different texts are a conflict.
    cell = F.struct("value_raw", "unit", "value")
    by_key = rolling_window(scope_filter(observed, scope), months).repartition(*KEY).groupBy(*KEY).agg(
        F.min(cell).alias("cell"), F.max(cell).alias("last"))
    kept = cut_lineage(by_key.select(*KEY, "cell.value", "cell.value_raw", "cell.unit", (~F.col("cell").eqNullSafe(F.col("last"))).alias("conflict")),
                       columnar=True)
    keys = kept.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows_written"), F.max("conflict").alias("conflict"))

    reason = (
        F.when(F.col("failed").isNull(), NO_METADATA)
        .when(F.col("failed"), FAILED_REQUEST)
        .when(F.col("months").isNull(), NO_MONTHS)
        .when(F.col("conflict"), CONFLICTING_KEY)
    )
    tables = [failed, windows, read, keys]
    if settings is not None:
        tables.append(settings.select("dataset_id", "min_rows"))
        too_few = F.coalesce("rows_written", F.lit(0)) < F.col("min_rows")
        reason = F.when(F.col("min_rows").isNull(), NO_SETTINGS).otherwise(F.coalesce(reason, F.when(too_few, TOO_FEW_ROWS)))
    joined = responses.select("dataset_id").where(F.col("dataset_id").isNotNull()).distinct()
    for facts in tables:
        joined = joined.join(facts, "dataset_id", "left")
    refreshed = F.col("reason").isNull()
    figures = [F.when(refreshed, F.coalesce(c, F.lit(0))).alias(c) for c in ("rows_read", "null_values", "rows_written")]
    report = cut_lineage(joined.withColumn("reason", reason).select(
        "dataset_id", refreshed.alias("refreshed"), "reason",
        *[F.when(refreshed, F.col(c)).alias(c) for c in ("months", "newest_month", "oldest_month")], *figures))
    return ExtractBatch(batch=kept.drop("conflict").join(report.where("refreshed"), "dataset_id", "left_semi"), report=report)


@dataclass
class RefreshResult:
    table: DataFrame
    report: DataFrame
    rows_written: int


def monthly_refresh(spark: SparkSession, responses: DataFrame, table: StoredTable, scope: DataFrame,
                    load_time, n: int = WINDOW_MONTHS, min_rows: int = MIN_ROWS,
                    publish: bool = True, settings: DataFrame | None = None) -> RefreshResult:
    """One repeatable refresh of every dataset whose latest extract is complete.

    Datasets with a failed request or a key violation keep their stored rows.
    ``settings`` gives each dataset its own window and threshold (see
    ``extract_batch``), and ``scope`` may list codes by dataset.
    After the upsert the whole table must pass the row-count gate and the
    not-null checks, which read only the months that changed, and the staging
    view is published over it.
    """
    extracted = extract_batch(responses, scope, n, settings)
    written = table.upsert(extracted.batch, load_time, materialize=False)
    enforce_month_totals(table.month_totals(), min_rows)
    if publish:
        publish_stored(spark, table.path)
    for row in extracted.report.orderBy("dataset_id").toLocalIterator():
        LOG.info("dataset %s %s: %s months (%s to %s), %s rows read, %s NULL values, %s rows written",
                 row["dataset_id"], row["reason"] or "refreshed", row["months"], row["oldest_month"], row["newest_month"],
                 row["rows_read"], row["null_values"], row["rows_written"])
    return RefreshResult(table=table.read(), report=extracted.report, rows_written=written)


def refresh_preview(responses: DataFrame, stored: DataFrame, scope: DataFrame, n: int = WINDOW_MONTHS) -> DataFrame:
    """The keys the next refresh would insert or change, with old and new texts; nothing is written.

    After that refresh there is none left.
    """
    old = stored.select(*KEY, F.lit(True).alias("stored"), F.col("value_raw").alias("old_value_raw"), F.col("unit").alias("old_unit"))
    same = F.col("value_raw").eqNullSafe(F.col("old_value_raw")) & F.col("unit").eqNullSafe(F.col("old_unit"))
    return extract_batch(responses, scope, n).batch.join(old, KEY, "left").where(F.col("stored").isNull() | ~same).select(
        *KEY, F.when(F.col("stored"), "change").otherwise("insert").alias("action"),
        "old_value_raw", F.col("value_raw").alias("new_value_raw"), "old_unit", F.col("unit").alias("new_unit"))


def extract_and_load(spark: SparkSession, responses: DataFrame, table: StoredTable, scope: DataFrame,
                     dataset_id: str, load_time, n: int = WINDOW_MONTHS) -> DataFrame:
    """Load one dataset's latest extract; fail before writing on any bad request or key.

    Returns one row: the dataset and the number of distinct batch rows written
    (0 for an empty batch, which writes nothing).
    """
    extracted = extract_batch(responses.where(F.col("dataset_id") == dataset_id), scope, n)
    found = extracted.report.first()
    if found is None or not found["refreshed"]:
        raise ExtractError(f"dataset {dataset_id} cannot be loaded: {found['reason'] if found else NO_METADATA}")
    written = table.upsert(extracted.batch, load_time, materialize=False)
    return spark.createDataFrame([(dataset_id, written)], "dataset_id string, rows_written bigint")


def refresh_from_service(spark: SparkSession, datasets: list[str], scope: DataFrame, table: StoredTable,
                         saved_folder: str, load_time, n: int = WINDOW_MONTHS, min_rows: int = MIN_ROWS,
                         months_per_partition: int = 12, **service_options) -> RefreshResult:
    """Fetch the datasets' newest extracts from the live service and refresh the table.

    The responses are written once under ``saved_folder`` (a new folder) and
    the refresh reads that copy, so every action of the job sees the same
    answers and the load can be replayed from them later.
    """
    from statsilo.sources.paged_source import SCHEMA, fetch_extract

    codes: dict[str, list[str]] = {}
    for r in scope.where(F.col("dim_id").isin(list(SCOPE_DIMS))).select("dim_id", "code").distinct().toLocalIterator():
        codes.setdefault(r["dim_id"], []).append(r["code"])
    responses = fetch_extract(spark, datasets, {d: sorted(c) for d, c in codes.items()}, n=n,
                              months_per_partition=months_per_partition, **service_options)
    responses.write.mode("errorifexists").parquet(saved_folder)
    saved = spark.read.schema(SCHEMA).parquet(saved_folder)
    return monthly_refresh(spark, saved, table, scope, load_time, n=n, min_rows=min_rows)
