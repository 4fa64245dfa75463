"""Saved service responses: triage, copies, retries and the contents of pages.

One row of the response table is one attempt of one request. The body is
parsed once per row, map-side; only slim per-attempt facts (outcome, status,
cursor, element count) travel through shuffles, never whole bodies, except
where a query returns observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsilo.functions import envelope as env
from statsilo.operators.sizing import deal_rows
from statsilo.spec import DATA_ENDPOINT, KEY, MAX_ATTEMPTS, META_ENDPOINT


def response_triage(responses: DataFrame) -> DataFrame:
    """Label every response ok, retryable or fatal, with its body status and message."""
    root = env.parse_root(F.col("body"))
    status = env.body_status(root)
    return responses.select(
        "response_id", "request_id", "attempt",
        env.outcome(F.col("http_status"), F.col("body"), status).alias("outcome"),
        status.alias("body_status"),
        env.error_message(root).alias("error_msg"),
    )


def with_triage(responses: DataFrame) -> DataFrame:
    """All response columns plus ``outcome``, ``body_status`` and ``error_msg``."""
    root = env.parse_root(F.col("body"))
    status = env.body_status(root)
    return responses.withColumns({
        "outcome": env.outcome(F.col("http_status"), F.col("body"), status),
        "body_status": status,
        "error_msg": env.error_message(root),
    })


def kept_copies(responses: DataFrame) -> DataFrame:
    """One row per (request_id, attempt): the copy with the smallest response_id.

    Copies are found on the id columns alone (a map-side aggregate), and the
    response ids to drop are removed with an anti-join. Copies are rare, so the
    drop list is normally broadcast after its size check and the rows with
    their bodies are never shuffled; a long list falls back to a shuffle join.
    """
    ids = responses.select("request_id", "attempt", "response_id")
    repeated = (
        ids.groupBy("request_id", "attempt")
        .agg(F.min("response_id").alias("keep"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    dropped = (
        ids.join(repeated, ["request_id", "attempt"])
        .where(F.col("response_id") != F.col("keep"))
        .select("response_id")
    )
    return responses.join(dropped, "response_id", "left_anti").select(*responses.columns)


def duplicate_page_detection(responses: DataFrame) -> DataFrame:
    """Responses saved more than once under the same request_id and attempt.

    Bodies are compared by digest, so none of them travels through the shuffle.
    """
    pair = F.struct("http_status", "digest")
    return (
        responses.select("response_id", "request_id", "attempt", "http_status", F.sha2("body", 256).alias("digest"))
        .groupBy("request_id", "attempt")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("response_id").alias("kept_response_id"),
            F.min(pair).alias("_lo"),
            F.max(pair).alias("_hi"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "request_id", "attempt", "copies", "kept_response_id",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_body"),
        )
    )


def _slice_id(responses: DataFrame) -> Column:
    """Which of several page sequences read side by side a response belongs to; NULL where responses don't say."""
    found = F.col("slice_id") if "slice_id" in responses.columns else F.lit(None).cast("string")
    return found.alias("slice_id")


def page_facts(responses: DataFrame, with_pages: bool = True) -> DataFrame:
    """Per kept response: triage plus the page's cursor, declared total and element count.

    The element count reads the raw ``VALUE`` text: an array gives its length,
    a lone object counts 1, no ``VALUE`` counts 0. Without ``with_pages`` only
    the triage is parsed and the page columns are NULL.
    """
    if not with_pages:
        root = env.parse_root(F.col("body"), env.STATUS_SCHEMA)
        status = env.body_status(root)
        none = F.lit(None).cast("bigint")
        return kept_copies(responses).select(
            "response_id", "request_id", "dataset_id", "endpoint", "start_position",
            "attempt", "http_status", "received_at", _slice_id(responses),
            env.outcome(F.col("http_status"), F.col("body"), status, env.STATUS_SCHEMA).alias("outcome"),
            status.alias("body_status"),
            env.error_message(root).alias("error_msg"),
            none.alias("n_values"), none.alias("next_key"), none.alias("total_number"),
        )
    root = env.parse_root(F.col("body"))
    status = env.body_status(root)
    value = env.value_text(root)
    n_values = (
        F.when(value.isNull(), F.lit(0))
        .when(F.ltrim(value).startswith("{"), F.lit(1))
        .otherwise(F.coalesce(F.json_array_length(value), F.lit(0)))
        .cast("bigint")
    )
    return kept_copies(responses).select(
        "response_id", "request_id", "dataset_id", "endpoint", "start_position",
        "attempt", "http_status", "received_at", _slice_id(responses),
        env.outcome(F.col("http_status"), F.col("body"), status).alias("outcome"),
        status.alias("body_status"),
        env.error_message(root).alias("error_msg"),
        F.when(F.col("endpoint") == DATA_ENDPOINT, n_values).otherwise(F.lit(0).cast("bigint")).alias("n_values"),
        env.next_key(root).alias("next_key"),
        env.total_number(root).alias("total_number"),
    )


def final_responses(facts: DataFrame) -> DataFrame:
    """One row per request: its highest attempt (after copies are dropped).

    Also carries the request's first receipt time and its descriptive columns.
    """
    final = F.max(F.struct(
        F.col("attempt"), F.col("response_id"), F.col("outcome"), F.col("body_status"),
        F.col("error_msg"), F.col("n_values"), F.col("next_key"), F.col("total_number"),
        F.col("received_at"),
    ))
    return (
        facts.groupBy("request_id")
        .agg(
            F.min("dataset_id").alias("dataset_id"),
            F.min("endpoint").alias("endpoint"),
            F.min("start_position").alias("start_position"),
            F.min("slice_id").alias("slice_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            final.alias("_f"),
        )
        .select(
            "request_id", "dataset_id", "endpoint", "start_position", "slice_id",
            "first_received_at", "last_received_at",
            F.col("_f.attempt").alias("attempts"),
            F.col("_f.response_id").alias("response_id"),
            F.col("_f.outcome").alias("outcome"),
            F.col("_f.body_status").alias("body_status"),
            F.col("_f.error_msg").alias("error_msg"),
            F.col("_f.n_values").alias("n_values"),
            F.col("_f.next_key").alias("next_key"),
            F.col("_f.total_number").alias("total_number"),
            F.col("_f.received_at").alias("final_received_at"),
        )
    )


def retry_resolution(responses: DataFrame) -> DataFrame:
    """Each request's final result: ok, fatal, exhausted or incomplete.

    ``retry_wait_seconds`` sums the planned backoff of 1, 2, 4 and 8 seconds
    before attempts 2 to 5, that is ``2^(attempts-1) - 1``.
    """
    final = final_responses(page_facts(responses, with_pages=False))
    capped = F.least(F.col("attempts"), F.lit(MAX_ATTEMPTS))
    result = (
        F.when(F.col("outcome") == env.OK, F.lit("ok"))
        .when(F.col("outcome") == env.FATAL, F.lit("fatal"))
        .when(F.col("attempts") >= MAX_ATTEMPTS, F.lit("exhausted"))
        .otherwise(F.lit("incomplete"))
    )
    return final.select(
        "request_id", "dataset_id", "endpoint",
        F.col("attempts").cast("int").alias("attempts"),
        result.alias("result"),
        (F.pow(F.lit(2), capped - 1) - 1).cast("int").alias("retry_wait_seconds"),
    )


def fatal_error_report(responses: DataFrame) -> DataFrame:
    """Fatal responses with a short message from which ``appId`` values are removed."""
    triaged = with_triage(kept_copies(responses))
    message = (
        F.when(F.col("body").isNull(), F.lit(None).cast("string"))
        .when(F.col("error_msg").isNotNull(), F.col("error_msg"))
        .otherwise(F.substring(F.col("body"), 1, 200))
    )
    return triaged.where(F.col("outcome") == env.FATAL).select(
        "response_id", "request_id", "dataset_id", "endpoint", "http_status", "body_status",
        env.redact_app_id(message).alias("message"),
    )


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Kept copies of one endpoint whose outcome is ok, with their parsed root."""
    rows = kept_copies(responses.where(F.col("endpoint") == endpoint))
    root = env.parse_root(F.col("body"))
    status = env.body_status(root)
    return (
        rows.select("response_id", "request_id", "dataset_id", "attempt", "received_at",
                    env.outcome(F.col("http_status"), F.col("body"), status).alias("outcome"),
                    status.alias("body_status"), root.alias("root"))
        .where(F.col("outcome") == env.OK)
    )


def with_root(rows: DataFrame) -> DataFrame:
    """Response rows with their parsed ``root`` and ``body_status`` added."""
    root = env.parse_root(F.col("body"))
    return rows.select("response_id", "request_id", "dataset_id", "attempt", "received_at",
                       env.body_status(root).alias("body_status"), root.alias("root"))


def unnest_pages(pages: DataFrame, *carried: str) -> DataFrame:
    """One row per wire observation of ok data pages (``root`` already parsed), with the page's ``carried`` columns.

    Body status 1 without ``VALUE`` gives no rows; status 0 or 2 without it
    raises an error.
    """
    obs = env.observations(F.col("root"))
    checked = F.when(
        obs.isNull() & ~F.coalesce(F.col("body_status") == 1, F.lit(False)),
        F.raise_error(F.concat(F.lit("page without VALUE in response "), F.col("response_id").cast("string"))),
    ).otherwise(obs)
    return (
        pages.select("response_id", "dataset_id", *carried, F.inline(checked))
        .select(
            "response_id", "dataset_id", *carried,
            F.col("`@tab`").alias("wire_tab"),
            F.col("`@cat01`").alias("wire_cat01"),
            F.col("`@area`").alias("wire_area"),
            F.col("`@time`").alias("wire_time"),
            F.col("`@unit`").alias("wire_unit"),
            F.col("`$`").alias("wire_value"),
        )
    )


def observation_unnest(responses: DataFrame) -> DataFrame:
    """Wire observations of every ok data page; a lone object counts as one row."""
    return unnest_pages(ok_responses(responses, DATA_ENDPOINT))


def union_pages(responses: DataFrame) -> DataFrame:
    """The bag of all observations of all ok pages, renamed to load columns."""
    return observation_unnest(responses).select(
        "dataset_id",
        F.col("wire_tab").alias("tab_code"),
        F.col("wire_area").alias("area_code"),
        F.col("wire_cat01").alias("category_code"),
        F.col("wire_time").alias("time_code"),
        F.col("wire_value").alias("value_raw"),
        F.col("wire_unit").alias("unit"),
    )


def unnest_catalog(meta: DataFrame) -> DataFrame:
    """Dimension members of ok metadata responses (``root`` already parsed)."""
    dims = meta.select("response_id", "dataset_id", F.inline(env.class_objects(F.col("root"))))
    members = dims.select(
        "response_id", "dataset_id", F.col("`@id`").alias("dim_id"),
        F.inline(env.class_members(F.col("CLASS"))),
    )
    return members.select(
        "response_id", "dataset_id", "dim_id",
        F.col("`@code`").alias("code"),
        F.col("`@name`").alias("name"),
        F.col("`@level`").try_cast("int").alias("level"),
        F.col("`@parentCode`").alias("parent_code"),
    )


def dimension_catalog(responses: DataFrame) -> DataFrame:
    """Flatten ok metadata responses into dimension members."""
    return unnest_catalog(ok_responses(responses, META_ENDPOINT))


def saved_response_ingest(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per request, the final usable page; and the failed requests with a message.

    Returns ``(pages, failed)``. Messages have ``appId`` values removed.
    """
    final = final_responses(page_facts(responses))
    pages = final.where(F.col("outcome") == env.OK).select(
        "request_id", "dataset_id", "endpoint", "start_position", "response_id",
        F.col("attempts").cast("int").alias("attempts"), "body_status", "n_values", "next_key",
    )
    failed = final.where(F.col("outcome") != env.OK).select(
        "request_id", "dataset_id", "endpoint", "start_position", "response_id",
        F.col("attempts").cast("int").alias("attempts"), "outcome",
        env.redact_app_id(F.col("error_msg")).alias("message"),
    )
    return pages, failed


def final_response_ids(responses: DataFrame) -> DataFrame:
    """One row per request: its first receipt and the id of its final response, found without reading bodies."""
    slim = responses.select("response_id", "request_id", "dataset_id", "endpoint", "attempt", "received_at")
    return kept_copies(slim).groupBy("request_id").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.min("endpoint").alias("endpoint"),
        F.min("received_at").alias("first_received_at"),
        F.max(F.struct("attempt", "response_id"))["response_id"].alias("response_id"),
    )


def _outcome() -> Column:
    """A response's outcome; page contents aren't parsed."""
    status = env.body_status(env.parse_root(F.col("body"), env.STATUS_SCHEMA))
    return env.outcome(F.col("http_status"), F.col("body"), status, env.STATUS_SCHEMA)


def outcomes(rows: DataFrame) -> DataFrame:
    """``response_id``, ``dataset_id`` and ``outcome`` of response rows."""
    return rows.select("response_id", "dataset_id", _outcome().alias("outcome"))


def extract_landing_audit(responses: DataFrame, extract_requests: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Cells whose landed texts differ from what their extract's saved responses delivered.

    Both sides are counted by (value_raw, unit) within each extract and key, so
    repeats matter and order doesn't; NULL equals NULL. A request that failed or
    was never saved delivers nothing.
    """
    key = ["extract_id", *KEY]
    data = responses.where(F.col("endpoint") == DATA_ENDPOINT)
    # Only ids are grouped and joined; the bodies stream past them and are never sorted.
    sent = final_response_ids(data).join(extract_requests, "request_id").groupBy("response_id").agg(F.collect_list("extract_id").alias("extract_ids"))
    pages = data.join(sent.hint("shuffle_hash"), "response_id")
    root = env.parse_root(F.col("body"))
    good = pages.where(_outcome() == env.OK).select("response_id", "dataset_id", "extract_ids", env.body_status(root).alias("body_status"), root.alias("root"))
    observed = unnest_pages(good, "extract_ids").select(
        F.explode("extract_ids").alias("extract_id"), "dataset_id", F.col("wire_tab").alias("tab_code"), F.col("wire_area").alias("area_code"),
        F.col("wire_cat01").alias("category_code"), F.col("wire_time").alias("time_code"),
        F.col("wire_value").alias("value_raw"), F.col("wire_unit").alias("unit"), F.lit(1).alias("d"), F.lit(0).alias("l"))
    landed = extract_rows.select(*key, "value_raw", "unit", F.lit(0).alias("d"), F.lit(1).alias("l"))
    # About as many rows were delivered as landed.
    both = deal_rows(observed.unionByName(landed), 2 * extract_rows.count(), *key)
    texts = both.groupBy(*key, "value_raw", "unit").agg(F.sum("d").alias("d"), F.sum("l").alias("l"))
    cells = texts.groupBy(*key).agg(F.sum("d").alias("delivered"), F.sum("l").alias("landed"), F.max(F.col("d") != F.col("l")).alias("differs"))
    kind = F.when(F.col("landed") == 0, "lost").when(F.col("delivered") == 0, "added").otherwise("changed")
    return cells.where("differs").select(*key, kind.alias("kind"), "delivered", "landed")
