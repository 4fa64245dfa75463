"""Ready-made jobs over a folder of input tables: ``job(spark, folder) -> DataFrame``.

Each job reads the tables it needs with their declared schemas and composes
the operators of this package. Jobs that write (upserts, deletes, publishing)
work on a copy of the stored table in a fresh folder under the session's
``spark.checkpoint.dir`` and return the table as read back afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsilo.operators import anomalies, batches, catalog, chains, checks, conform, marts, responses, scope, sketches
from statsilo.plans import archive, layers, refresh, upkeep
from statsilo.plans.index_table import IndexTable
from statsilo.plans.store import StoredTable
from statsilo.session import cut_lineage, new_work_dir
from statsilo.sources.tables import read_table, table_path
from statsilo.spec import CONFORMED_COLUMNS, KEY, STORED_CELLS, STORED_COLUMNS, TEST_TAB


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder, read with its declared schema."""
    return read_table(spark, folder, name)


def copy_stored_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """A writable copy of the folder's stored table, partitioned by month."""
    return StoredTable.create(spark, f"{new_work_dir(spark, name)}/stored", _t(spark, folder, "stored_cells"))


def newest_load_time(batch_rows: DataFrame):
    """The load time of the newest batch: its latest fetched_at."""
    return batches.newest_batch_id(batch_rows).first()["load_time"]


def latest_receipt(responses_df: DataFrame):
    """The time of the latest saved response, used as the default refresh load time."""
    return responses_df.agg(F.max("received_at")).first()[0]


# -- responses and pages -----------------------------------------------------

def response_triage(spark, folder):
    """Every saved response labelled ok, retryable or fatal, with its body status and message."""
    return responses.response_triage(_t(spark, folder, "api_responses"))


def retry_resolution(spark, folder):
    """Each request's final result (ok, fatal, exhausted, incomplete) and its planned backoff."""
    return responses.retry_resolution(_t(spark, folder, "api_responses"))


def fatal_error_report(spark, folder):
    """Fatal responses with a short message, application ids removed, to see why a load stopped."""
    return responses.fatal_error_report(_t(spark, folder, "api_responses"))


def duplicate_page_detection(spark, folder):
    """Responses saved more than once for the same request and attempt."""
    return responses.duplicate_page_detection(_t(spark, folder, "api_responses"))


def dimension_catalog(spark, folder):
    """Dimension members flattened from the ok metadata responses."""
    return responses.dimension_catalog(_t(spark, folder, "api_responses"))


def observation_unnest(spark, folder):
    """One row per wire observation of every ok data page."""
    return responses.observation_unnest(_t(spark, folder, "api_responses"))


def union_pages(spark, folder):
    """All observations of all ok pages as one bag, renamed to load columns."""
    return responses.union_pages(_t(spark, folder, "api_responses"))


def conform_observations(spark, folder):
    """Wire observations renamed to the load schema with the parsed value."""
    return conform.conform_observations(responses.observation_unnest(_t(spark, folder, "api_responses")))


def extract_landing_audit(spark, folder):
    """Cells that landed otherwise than their extract's saved responses delivered them."""
    return responses.extract_landing_audit(*(_t(spark, folder, t) for t in ("api_responses", "extract_requests", "extract_rows")))


def cursor_page_chain(spark, folder):
    """How far each extract's cursor chain got: ok pages, observations, completeness."""
    return chains.cursor_page_chain(_t(spark, folder, "api_responses"))


def page_total_reconciliation(spark, folder):
    """Complete chains checked against the total the service declared."""
    return chains.page_total_reconciliation(_t(spark, folder, "api_responses"))


def dataset_refresh_readiness(spark, folder):
    """Whether each dataset's latest extract can be refreshed, and why not."""
    return chains.dataset_refresh_readiness(_t(spark, folder, "api_responses"))


def saved_response_ingest(spark, folder):
    """Final usable page per request; failed requests go to a side table."""
    pages, failed = responses.saved_response_ingest(_t(spark, folder, "api_responses"))
    failed.write.mode("errorifexists").parquet(f"{new_work_dir(spark, 'saved_response_ingest')}/failed_requests")
    return pages


# -- scope, window and conforming ---------------------------------------------

def scope_filter(spark, folder):
    """Load-batch rows whose tab, category and area are all in the scope."""
    return scope.scope_filter(_t(spark, folder, "load_batches"), _t(spark, folder, "scope_codes"))


def monthly_members(spark, folder):
    """Time members whose name marks them as monthly."""
    return scope.monthly_members(_t(spark, folder, "dim_members"))


def latest_months(spark, folder):
    """Each dataset's 60 newest monthly codes from its catalog, newest first; warns on short catalogs."""
    return scope.latest_months(_t(spark, folder, "dim_members"), warn=True)


def rolling_window(spark, folder):
    """Load-batch rows of the months each dataset's window chose."""
    window = scope.latest_months(_t(spark, folder, "dim_members"))
    return scope.rolling_window(_t(spark, folder, "load_batches"), window)


def coerce_numeric(spark, folder):
    """Every load-batch row with its cell text parsed to a decimal (junk becomes NULL)."""
    return conform.coerce_numeric(_t(spark, folder, "load_batches"))


def period_from_code(spark, folder):
    """Each stored month code with the first day of its month; a bad code fails the job."""
    from statsilo.functions import period_from_code as period

    codes = _t(spark, folder, "stored_cells").select("time_code").distinct()
    return codes.select("time_code", period(F.col("time_code")).alias("period"))


def staged_observations(spark, folder):
    """The stored table projected 1:1 into the staging shape with a month-start date."""
    return conform.staged_observations(_t(spark, folder, "stored_cells"))


def dated_index_window(spark, folder):
    """Dated index values of every area and category over each dataset's newest 60 months."""
    return catalog.dated_index_window(_t(spark, folder, "stored_cells"), _t(spark, folder, "dim_members"))


def stamp_loaded_at(spark, folder):
    """The newest clean batch's keys stamped with its single load time."""
    rows = _t(spark, folder, "load_batches")
    clean = batches.clean_batches(batches.newest_batch(rows))
    return conform.stamp_loaded_at(clean, newest_load_time(rows)).select(*KEY, "loaded_at")


# -- checks and audits ----------------------------------------------------------

def exclude_sentinel(spark, folder):
    """Stored rows without the test rows, as the row-count gate counts them."""
    return checks.exclude_sentinel(_t(spark, folder, "stored_cells"))


def row_count_gate(spark, folder):
    """The row-count gate's report: non-test rows, the threshold and whether it passed."""
    return checks.row_count_gate(_t(spark, folder, "stored_cells"))


def not_null_checks(spark, folder):
    """The report of NULLs in required columns; a failure fails the job."""
    stored = _t(spark, folder, "stored_cells")
    checks.enforce_not_null(stored)
    return checks.not_null_checks(stored)


def primary_key_check(spark, folder):
    """Keys occurring on two or more rows of one batch, with their distinct texts."""
    return checks.primary_key_check(_t(spark, folder, "load_batches"))


def load_summary(spark, folder):
    """Per batch: months, newest and oldest month, rows read, NULL values and rows to write."""
    return batches.load_summary(_t(spark, folder, "load_batches"))


def load_freshness(spark, folder):
    """Row count and latest load time of each (dataset, tab) slice of the stored table."""
    return checks.load_freshness(_t(spark, folder, "stored_cells"))


def batch_quarantine(spark, folder):
    """Quarantined rows with their reason, also written to their own table."""
    out = checks.batch_quarantine(_t(spark, folder, "load_batches"), _t(spark, folder, "scope_codes"))
    path = f"{new_work_dir(spark, 'batch_quarantine')}/quarantine"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def time_code_audit(spark, folder):
    """Every time code of the batches classified as month, year, invalid or missing."""
    return checks.time_code_audit(_t(spark, folder, "load_batches"))


def stored_value_audit(spark, folder):
    """Stored rows whose number disagrees with the number their kept text gives."""
    return checks.stored_value_audit(_t(spark, folder, "stored_cells"))


def code_normalization_audit(spark, folder):
    """Codes that miss the scope only by surrounding blanks or letter case."""
    return checks.code_normalization_audit(_t(spark, folder, "load_batches"), _t(spark, folder, "scope_codes"))


def scope_coverage(spark, folder):
    """Codes of each dimension in the scope or the batches, with their row counts."""
    return checks.scope_coverage(_t(spark, folder, "load_batches"), _t(spark, folder, "scope_codes"))


def value_symbol_profile(spark, folder):
    """Non-numeric cell texts by exact text, with rows and batches."""
    return checks.value_symbol_profile(_t(spark, folder, "load_batches"))


def unit_profile(spark, folder):
    """Unit texts with their row counts and the number of series carrying them."""
    return checks.unit_profile(_t(spark, folder, "load_batches"))


# -- catalog and window views ---------------------------------------------------

def series_completeness(spark, folder):
    """For each in-scope series of each dataset: window months expected, present, missing."""
    return catalog.series_completeness(
        _t(spark, folder, "stored_cells"), _t(spark, folder, "dim_members"), _t(spark, folder, "scope_codes"))


def missing_expected_cells(spark, folder):
    """In-scope cells of each dataset's window that the stored table lacks."""
    return catalog.missing_expected_cells(
        _t(spark, folder, "stored_cells"), _t(spark, folder, "dim_members"), _t(spark, folder, "scope_codes"))


def months_beyond_window(spark, folder):
    """Stored months outside each dataset's window (the load never deletes)."""
    return catalog.months_beyond_window(_t(spark, folder, "stored_cells"), _t(spark, folder, "dim_members"))


def catalog_month_gaps(spark, folder):
    """Calendar months missing from a catalog between its first and last month."""
    return catalog.catalog_month_gaps(_t(spark, folder, "dim_members"))


def scope_missing_from_catalog(spark, folder):
    """Scope codes each dataset's catalog does not list (a scoped refresh would get nothing for them)."""
    return catalog.scope_missing_from_catalog(_t(spark, folder, "dim_members"), _t(spark, folder, "scope_codes"))


def category_tree(spark, folder):
    """Each category's top ancestor and depth; NULL where the parent links form a cycle."""
    return catalog.category_tree(_t(spark, folder, "dim_members"))


# -- batch history ----------------------------------------------------------------

def value_revisions(spark, folder):
    """Every change of a cell's text between consecutive batches that carried it."""
    return batches.value_revisions(_t(spark, folder, "load_batches"))


def revisions_outside_window(spark, folder):
    """Value revisions to months outside the dataset's newest 60 catalog months."""
    window = scope.latest_months(_t(spark, folder, "dim_members"))
    return batches.revisions_outside_window(_t(spark, folder, "load_batches"), window)


def revision_lag_profile(spark, folder):
    """How many months back revisions reach, per dataset: a guide for the window length."""
    return batches.revision_lag_profile(_t(spark, folder, "load_batches"))


def revision_counts_by_month(spark, folder):
    """Revisions per reference month, to show how far back figures keep changing."""
    return batches.revision_counts_by_month(_t(spark, folder, "load_batches"))


def cell_history(spark, folder):
    """Each cell's value history across batches as validity intervals."""
    return batches.cell_history(_t(spark, folder, "load_batches"))


def stale_cells(spark, folder):
    """Stored cells in months a dataset's newest batch covered but no longer delivered."""
    return batches.stale_cells(_t(spark, folder, "load_batches"), _t(spark, folder, "stored_cells"))


def batch_replay_last_wins(spark, folder):
    """The stored table after every batch is applied in order; the last load wins."""
    return batches.replay_last_wins(_t(spark, folder, "load_batches"), _t(spark, folder, "stored_cells"))


def replay_change_counts(spark, folder):
    """Per batch in arrival order: keys inserted, changed, merely re-stamped, and quarantined rows."""
    return batches.replay_change_counts(_t(spark, folder, "load_batches"), _t(spark, folder, "stored_cells"))


def upsert_change_counts(spark, folder):
    """How many keys the newest batch inserts, changes or merely re-stamps."""
    return batches.upsert_change_counts(_t(spark, folder, "load_batches"), _t(spark, folder, "stored_cells"))


def partition_months_touched(spark, folder):
    """Per month the newest batch touches: its keys, stored rows and survivors."""
    return batches.partition_months_touched(_t(spark, folder, "load_batches"), _t(spark, folder, "stored_cells"))


def merge_survivors(spark, folder):
    """Stored rows the newest batch (one row per key) leaves untouched."""
    batch = batches.keyed_newest_batch(_t(spark, folder, "load_batches"))
    stored = _t(spark, folder, "stored_cells")
    return stored.join(batch.select(*KEY), KEY, "left_anti").select(*STORED_COLUMNS)


# -- approximate profiles -----------------------------------------------------------

def approx_distinct_series(spark, folder):
    """Estimated distinct series each dataset delivered (HyperLogLog)."""
    return sketches.approx_distinct_series(_t(spark, folder, "load_batches"))


def approx_index_quantiles(spark, folder):
    """Approximate quartiles of index values per category."""
    return sketches.approx_index_quantiles(_t(spark, folder, "load_batches"))


def approx_top_areas(spark, folder):
    """Areas carrying at least 5 % of all batch rows, with their row counts."""
    return sketches.approx_top_areas(_t(spark, folder, "load_batches"))


def stratified_cell_sample(spark, folder):
    """About 1 % of batch rows, independently drawn, at least one from every area."""
    return sketches.stratified_cell_sample(_t(spark, folder, "load_batches"))


def index_anomaly_flags(spark, folder):
    """Newest values whose monthly change breaks their series' seasonal pattern."""
    return anomalies.index_anomaly_flags(_t(spark, folder, "stored_cells"), _t(spark, folder, "load_batches"))


# -- jobs that write the stored table ---------------------------------------------

def raw_table_scan(spark, folder):
    """The stored table read by its logical name."""
    layers.ensure_layers(spark, layers.default_catalog_location(spark))
    layers.register_raw_table(spark, table_path(folder, "stored_cells"))
    return spark.table(layers.RAW_TABLE).select(*STORED_COLUMNS)


def keyed_upsert(spark, folder):
    """The newest batch (one row per key) upserted at its load time."""
    rows = _t(spark, folder, "load_batches")
    batch = batches.keyed_newest_batch(rows).withColumn("value", conform.parse_value_column())
    table = copy_stored_table(spark, folder, "keyed_upsert")
    table.upsert(batch.select(*KEY, "value", "value_raw", "unit"), newest_load_time(rows))
    return table.read()


def clean_batch_upsert(spark, folder):
    """The newest batch cleaned, its rejects quarantined, then upserted."""
    rows = _t(spark, folder, "load_batches")
    newest = batches.newest_batch(rows)
    work = new_work_dir(spark, "clean_batch_upsert")
    batches.key_quarantine(newest).write.mode("errorifexists").parquet(f"{work}/quarantine")
    clean = batches.clean_batches(newest).withColumn("value", conform.parse_value_column())
    table = StoredTable.create(spark, f"{work}/stored", _t(spark, folder, "stored_cells"))
    table.upsert(clean.select(*KEY, "value", "value_raw", "unit"), newest_load_time(rows))
    return table.read()


def empty_batch(spark, folder):
    """Loading an empty batch writes nothing and reports zero rows."""
    rows = _t(spark, folder, "load_batches").where(F.col("batch_id") == -1)
    batch = conform.load_batch_shape(rows)
    if batch.columns != CONFORMED_COLUMNS:
        raise AssertionError("an empty batch must keep the load columns")
    table = copy_stored_table(spark, folder, "empty_batch")
    staged = rows.withColumn("value", conform.parse_value_column()).select(*KEY, "value", "value_raw", "unit")
    written = table.upsert(staged, F.current_timestamp())
    stored_rows = table.read().count()
    return spark.createDataFrame([(written, stored_rows)], "rows_written bigint, stored_rows bigint")


def delete_where(spark, folder, predicate=None):
    """The stored table after deleting the rows matching ``predicate`` (default: test rows)."""
    table = copy_stored_table(spark, folder, "delete_where")
    table.delete_where(predicate if predicate is not None else F.col("tab_code") == F.lit(TEST_TAB))
    return table.read()


def month_delete(spark, folder, month: str | None = None):
    """The stored table after deleting one month (default: the smallest)."""
    table = copy_stored_table(spark, folder, "month_delete")
    if month is None:
        month = table.read().agg(F.min("time_code")).first()[0]
    table.delete_month(month)
    return table.read()


def point_lookup(spark, folder, **values):
    """Stored values whose key columns equal the given values (default: the test cell)."""
    values = values or {"tab_code": TEST_TAB, "area_code": "00000", "time_code": "9999000101"}
    out = _t(spark, folder, "stored_cells")
    for column, value in values.items():
        out = out.where(F.col(column) == F.lit(value))
    return out.select(*KEY, "value")


def layer_publish(spark, folder):
    """The staging view published over the stored table, with its row count."""
    return layers.layer_publish(spark, table_path(folder, "stored_cells"))


def staging_refresh(spark, folder):
    """The staging view over the stored table, after its not-null tests passed."""
    return layers.staging_refresh(spark, table_path(folder, "stored_cells"))


def category_pivot_view(spark, folder):
    """The main categories' index values side by side, one row per area and month, as a view."""
    return layers.publish_category_view(spark, table_path(folder, "stored_cells"))


def index_mart_publish(spark, folder):
    """The labelled monthly index with its monthly and yearly change, published as a table."""
    index = marts.monthly_index(batch_replay_last_wins(spark, folder), _t(spark, folder, "scope_codes"))
    return layers.publish_table(spark, index, layers.INDEX_TABLE)


def index_mart_incremental(spark, folder):
    """The published index as of the batch before the newest, then brought up to date with the newest one."""
    rows, scope_codes = _t(spark, folder, "load_batches"), _t(spark, folder, "scope_codes")
    newest = batches.newest_batch_id(rows).first()
    earlier = rows.where(F.col("batch_id") != newest["batch_id"])
    work = new_work_dir(spark, "index_mart_incremental")
    table = StoredTable.create(spark, f"{work}/stored", batches.replay_last_wins(earlier, _t(spark, folder, "stored_cells")))
    index = IndexTable.publish(spark, f"{work}/index", table.read(), scope_codes)
    batch = batches.clean_batches(rows.where(F.col("batch_id") == newest["batch_id"]))
    batch = cut_lineage(batch.withColumn("value", conform.parse_value_column()).select(*KEY, "value", "value_raw", "unit"))
    table.upsert(batch, newest["load_time"], materialize=False)
    rewritten = index.update(batch, table.read(), scope_codes)
    spark.createDataFrame([(m,) for m in rewritten], "time_code string").write.parquet(f"{work}/rewritten_months")
    return index.read()


def mart_release(spark, folder):
    """The monthly index released twice under one name: first as it is, then with each figure's number of revisions."""
    index = marts.monthly_index(batch_replay_last_wins(spark, folder), _t(spark, folder, "scope_codes"))
    first = layers.publish_table(spark, index, layers.INDEX_RELEASE)
    return layers.publish_table(spark, marts.with_revisions(first, value_revisions(spark, folder)), layers.INDEX_RELEASE)


def index_base_link(spark, folder):
    """Each series' figures on successive base years joined into one on the newest base, published as a table."""
    linked, left_out = marts.linked_index(_t(spark, folder, "index_history"))
    left_out.write.mode("errorifexists").parquet(f"{new_work_dir(spark, 'index_base_link')}/left_out")
    return layers.publish_table(spark, linked, layers.LINKED_INDEX_TABLE)


def regional_inflation_mart(spark, folder):
    """National price rise and the fastest and slowest cities, per category and month, published as a table."""
    index = marts.monthly_index(batch_replay_last_wins(spark, folder), _t(spark, folder, "scope_codes"))
    return layers.publish_table(spark, marts.regional_inflation(index), layers.INFLATION_TABLE)


def catalog_refresh(spark, folder, refused_path: str | None = None):
    """Each dataset's catalog replaced by its newest saved metadata; refused metadata goes to a side table."""
    table, refused = catalog.catalog_refresh(_t(spark, folder, "api_responses"), _t(spark, folder, "dim_members"))
    refused.write.mode("errorifexists").parquet(refused_path or f"{new_work_dir(spark, 'catalog_refresh')}/refused")
    return table


def refresh_preview(spark, folder):
    """What the next refresh would insert or change, key by key, without writing."""
    return refresh.refresh_preview(*(_t(spark, folder, t) for t in ("api_responses", "stored_cells", "scope_codes")))


def refresh_run_report(spark, folder):
    """Per dataset: whether a refresh loads it, else why not, with its months and row counts."""
    return refresh.extract_batch(_t(spark, folder, "api_responses"), _t(spark, folder, "scope_codes")).report


def window_retention(spark, folder):
    """The stored table after all batches, kept at each dataset's 60 newest months; other rows move to an archive table."""
    work = new_work_dir(spark, "window_retention")
    table = StoredTable.create(spark, f"{work}/stored", batch_replay_last_wins(spark, folder))
    older = StoredTable.create(spark, f"{work}/archive", spark.createDataFrame([], STORED_CELLS))
    upkeep.window_retention(table, older, _t(spark, folder, "dim_members")).write.parquet(f"{work}/moved")
    return table.read()


def load_rollback(spark, folder, since="2026-01-01", before="2026-07-01"):
    """The stored table after all batches, with those that began in a faulty period taken back."""
    work = new_work_dir(spark, "load_rollback")
    table = StoredTable.create(spark, f"{work}/stored", batch_replay_last_wins(spark, folder))
    report = upkeep.load_rollback(table, _t(spark, folder, "load_batches"), _t(spark, folder, "stored_cells"), since, before, f"{work}/taken_back")
    report.write.parquet(f"{work}/report")
    return table.read()


def archive_rebuild(spark, folder):
    """The stored table rebuilt from nothing by replaying every saved extract; skipped ones are in the run's record."""
    work = new_work_dir(spark, "archive_rebuild")
    table = StoredTable.create(spark, f"{work}/stored", spark.createDataFrame([], STORED_CELLS))
    archive.replay_archive(spark, _t(spark, folder, "api_responses"), _t(spark, folder, "scope_codes"), table, f"{work}/extracts")
    return table.read()


def monthly_refresh(spark, folder):
    """One refresh of every dataset from the saved responses, at the latest receipt time."""
    api = _t(spark, folder, "api_responses")
    table = copy_stored_table(spark, folder, "monthly_refresh")
    result = refresh.monthly_refresh(spark, api, table, _t(spark, folder, "scope_codes"), latest_receipt(api))
    return result.table


def extract_and_load(spark, folder, dataset_id: str | None = None):
    """Load one dataset from its latest extract.

    By default the dataset is the smallest id whose latest extract ended ok in
    every request; a named dataset with a failed request fails the job.
    """
    api = _t(spark, folder, "api_responses")
    if dataset_id is None:
        ready = chains.latest_extract(chains.request_table(api, with_pages=False)).groupBy("dataset_id").agg(
            F.min((F.col("outcome") == "ok").cast("int")).alias("all_ok"))
        dataset_id = ready.where(F.col("all_ok") == 1).agg(F.min("dataset_id")).first()[0]
        if dataset_id is None:
            raise refresh.ExtractError("no dataset has a complete latest extract")
    table = copy_stored_table(spark, folder, "extract_and_load")
    return refresh.extract_and_load(
        spark, api, table, _t(spark, folder, "scope_codes"), dataset_id, latest_receipt(api))
