"""Page chains and extracts: following the cursor through saved responses.

A chain starts at each data request without a start position. From an ok page
whose ``NEXT_KEY`` is ``k``, the next page is the data request of the same
dataset with start position ``k`` first received after that page. Where
responses carry a ``slice_id``, a chain stays within its slice.

Finding successors is an as-of lookup: requests and pages of one
(dataset, start position) are sorted by time and each page takes the first
request that follows it, so no pairs are enumerated. Each day is sorted by itself;
a page without a follower that day takes the first request of a later one, so
datasets fetched often don't gather in one task. Walking the chains uses
pointer doubling: every round joins the request table with itself once and
halves the remaining length, so a chain of ``L`` pages needs about
``log2(L)`` rounds. Each round's result is checkpointed to keep lineage short.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsilo.functions import envelope as env
from statsilo.operators.responses import final_responses, page_facts
from statsilo.session import cut_lineage
from statsilo.spec import DATA_ENDPOINT, META_ENDPOINT

CHAIN_COLUMNS = ["first_request_id", "dataset_id", "pages", "n_values", "complete"]


def request_table(responses: DataFrame, with_pages: bool = True) -> DataFrame:
    """One row per request with its final response facts, materialised once.

    Bodies are parsed a single time here; every later step reads this slim
    table from the checkpoint folder. ``with_pages=False`` parses the triage
    only, for callers that need outcomes but not cursors or counts.
    """
    return cut_lineage(final_responses(page_facts(responses, with_pages)))


def successors(requests: DataFrame) -> DataFrame:
    """For each ok data page with a nonzero cursor, the request that continues it."""
    data = requests.where(F.col("endpoint") == DATA_ENDPOINT)
    pages = data.where(
        (F.col("outcome") == env.OK) & F.col("next_key").isNotNull() & (F.col("next_key") != 0)
    ).select(
        "dataset_id", "slice_id", F.col("next_key").alias("position"),
        F.col("final_received_at").alias("at"), F.lit(1).alias("kind"),
        F.col("request_id").alias("page_id"), F.lit(None).cast("string").alias("candidate"),
    )
    candidates = data.where(F.col("start_position").isNotNull()).select(
        "dataset_id", "slice_id", F.col("start_position").alias("position"),
        F.col("first_received_at").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("page_id"), F.col("request_id").alias("candidate"),
    )
    place = ["dataset_id", "slice_id", "position"]
    events = pages.unionByName(candidates).withColumn("day", F.to_date("at"))

    def last_seen(column: str, within: list[str], *order: Column) -> Column:
        w = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(w)

    # From the latest to the earliest, the last candidate seen is the next one in time. Pages
    # sort before candidates of the same instant, so that "next" is strictly later.
    same_day = last_seen("candidate", [*place, "day"], F.desc("at"), F.desc("kind"), F.desc("candidate"))
    found = events.withColumn("same_day", same_day).where(F.col("kind") == 1)
    first = F.min(F.when(F.col("kind") == 0, F.struct(F.col("at").isNull(), "at", "candidate")))["candidate"]
    days = events.groupBy(*place, "day").agg(first.alias("first")).withColumn("later_day", last_seen("first", place, F.desc("day")))
    days = days.select(*[F.col(c).alias(f"_{c}") for c in (*place, "day")], "later_day").where(F.col("later_day").isNotNull())
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*place, "day")])
    return found.join(days, same, "left").select(
        F.col("page_id").alias("request_id"), F.coalesce("same_day", "later_day").alias("next_request_id"))


def walk_chains(requests: DataFrame) -> DataFrame:
    """Chain summaries: pages reached, observations, and whether the chain ended cleanly."""
    data = requests.where(F.col("endpoint") == DATA_ENDPOINT)
    ok = data.where(F.col("outcome") == env.OK).select(
        "request_id", "n_values",
        (F.col("next_key").isNotNull() & (F.col("next_key") != 0)).alias("has_next"),
    )
    nxt = successors(requests)
    # A successor only continues the chain when its own final response is ok.
    ok_ids = ok.select(F.col("request_id").alias("next_request_id"))
    nxt_ok = nxt.join(ok_ids, "next_request_id", "left_semi")
    nodes = (
        ok.join(nxt_ok, "request_id", "left")
        .select(
            "request_id",
            F.col("next_request_id").alias("jump"),
            F.lit(1).cast("bigint").alias("cnt"),
            F.col("n_values").cast("bigint").alias("vals"),
            F.col("has_next").alias("end_has_next"),
        )
    )
    nodes = cut_lineage(nodes)
    done = nodes.where(F.col("jump").isNull())
    walking = nodes.where(F.col("jump").isNotNull())
    while not walking.isEmpty():
        ahead = done.unionByName(walking).select(
            F.col("request_id").alias("jump"), F.col("jump").alias("y_jump"),
            F.col("cnt").alias("y_cnt"), F.col("vals").alias("y_vals"),
            F.col("end_has_next").alias("y_end"),
        )
        moved = cut_lineage(walking.join(ahead, "jump").select(
            "request_id", F.col("y_jump").alias("jump"), (F.col("cnt") + F.col("y_cnt")).alias("cnt"),
            (F.col("vals") + F.col("y_vals")).alias("vals"), F.col("y_end").alias("end_has_next"),
        ))
        done = done.unionByName(moved.where(F.col("jump").isNull()))
        walking = moved.where(F.col("jump").isNotNull())
    nodes = done
    starts = data.where(F.col("start_position").isNull()).select(
        F.col("request_id").alias("first_request_id"), "dataset_id", "first_received_at",
    )
    return starts.join(nodes, starts["first_request_id"] == nodes["request_id"], "left").select(
        "first_request_id", "dataset_id", "first_received_at",
        F.coalesce(F.col("cnt"), F.lit(0)).cast("int").alias("pages"),
        F.coalesce(F.col("vals"), F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce(~F.col("end_has_next"), F.lit(False)).alias("complete"),
    )


def cursor_page_chain(responses: DataFrame) -> DataFrame:
    """One row per chain: first request, dataset, ok pages reached, observations, complete."""
    return walk_chains(request_table(responses)).select(*CHAIN_COLUMNS)


def page_total_reconciliation(responses: DataFrame) -> DataFrame:
    """Complete chains compared with the total the service declared on their first page."""
    requests = request_table(responses)
    chains = walk_chains(requests).where(F.col("complete"))
    declared = requests.select(F.col("request_id").alias("first_request_id"),
                               F.col("total_number").alias("declared"))
    return chains.join(declared, "first_request_id", "left").select(
        "first_request_id", "dataset_id",
        F.col("declared").cast("bigint").alias("declared"),
        F.col("n_values").alias("delivered"),
        F.coalesce(F.col("declared") == F.col("n_values"), F.lit(False)).alias("matches"),
    )


def latest_extract(requests: DataFrame) -> DataFrame:
    """Requests of each dataset's latest extract.

    The extract is the metadata request with the latest first receipt plus the
    data requests first received after it. When that metadata request did not
    end ok, the extract is the metadata request alone. Adds ``meta_request_id``.
    """
    meta = (
        requests.where(F.col("endpoint") == META_ENDPOINT)
        .groupBy("dataset_id")
        .agg(F.max(F.struct("first_received_at", "request_id", "outcome")).alias("_m"))
        .select(
            "dataset_id",
            F.col("_m.request_id").alias("meta_request_id"),
            F.col("_m.first_received_at").alias("meta_received_at"),
            (F.col("_m.outcome") == env.OK).alias("meta_ok"),
        )
    )
    joined = requests.join(meta, "dataset_id")
    in_extract = (F.col("request_id") == F.col("meta_request_id")) | (
        F.col("meta_ok")
        & (F.col("endpoint") == DATA_ENDPOINT)
        & (F.col("first_received_at") > F.col("meta_received_at"))
    )
    return joined.where(in_extract)


def dataset_refresh_readiness(responses: DataFrame) -> DataFrame:
    """Whether each dataset's latest extract can be refreshed, and why not."""
    requests = request_table(responses)
    extract = latest_extract(requests)
    chains = walk_chains(requests)
    chain_ok = (
        chains.join(extract.select(F.col("request_id").alias("first_request_id")), "first_request_id", "left_semi")
        .groupBy("dataset_id").agg(F.max(F.col("complete").cast("int")).alias("_c"))
    )
    summary = extract.groupBy("dataset_id").agg(
        F.count(F.lit(1)).cast("int").alias("requests"),
        F.sum((F.col("outcome") != env.OK).cast("int")).cast("int").alias("failed"),
    )
    return summary.join(chain_ok, "dataset_id", "left").select(
        "dataset_id", "requests", "failed",
        F.coalesce(F.col("_c") == 1, F.lit(False)).alias("chain_complete"),
        ((F.col("failed") == 0) & F.coalesce(F.col("_c") == 1, F.lit(False))).alias("ready"),
    )
