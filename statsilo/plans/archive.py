"""Rebuilding the stored table from every extract that was ever saved.

An extract is one metadata request of a dataset and the data requests that
followed it, up to the dataset's next metadata request. Each extract counts by
the rules of a refresh, and the newest one that brings a key gives its row. All
extracts are so replayed in one pass over the responses instead of one load
after the other. A record of the extracts already replayed lets a later run
take only the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsilo.operators.responses import final_response_ids
from statsilo.plans.refresh import extract_batch
from statsilo.plans.store import StoredTable
from statsilo.session import FileSystem, cut_lineage
from statsilo.spec import KEY, META_ENDPOINT, WINDOW_MONTHS


def requests_by_extract(responses: DataFrame) -> DataFrame:
    """Every request with the metadata request it belongs to (``extract``: its time and id; NULL before the first one).

    A data request belongs to its dataset's latest metadata request before it, by
    first receipt and then id. That one is looked up among the requests of the
    same day, else among the last ones of earlier days, so a dataset with many
    requests spreads over its days.
    """
    stamp = F.struct(F.col("first_received_at").alias("at"), F.col("request_id").alias("id"))
    metadata = F.when(F.col("endpoint") == META_ENDPOINT, F.col("stamp"))
    requests = final_response_ids(responses).withColumn("stamp", stamp).withColumn("day", F.to_date("first_received_at"))
    so_far = Window.partitionBy("dataset_id", "day").orderBy("stamp").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("dataset_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = requests.groupBy("dataset_id", "day").agg(F.max(metadata).alias("last"))
    days = days.select("dataset_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = requests.withColumn("same_day", F.last(metadata, ignorenulls=True).over(so_far)).join(days, ["dataset_id", "day"])
    return found.withColumn("extract", F.coalesce("same_day", "before")).drop("stamp", "day", "same_day", "before")


def replay_archive(spark: SparkSession, responses: DataFrame, scope: DataFrame, table: StoredTable, record: str,
                   before=None, n: int = WINDOW_MONTHS) -> DataFrame:
    """Load every saved extract that ``record`` doesn't list yet; returns what this run did with each.

    Later extracts overwrite earlier ones, also with missing values, and nothing
    is deleted. A row's ``loaded_at`` is the last receipt of its extract. An
    extract with a failed request, without monthly codes or with a key of two
    different texts changes nothing and is listed with its reason.

    ``record`` is a folder that this function adds to, one row per extract. With
    ``before`` only extracts whose metadata was received earlier are replayed. A
    run that stops half-way leaves no record and is simply repeated. Extracts
    must be saved in the order in which they are replayed.
    """
    requests = requests_by_extract(responses).where("extract is not null")
    if before is not None:
        requests = requests.where(F.col("extract.at") < F.lit(before))
    if FileSystem(spark, record).exists(record):
        requests = requests.join(spark.read.parquet(record).select(F.col("extract_id").alias("_done")), F.col("extract.id") == F.col("_done"), "left_anti")
    requests = cut_lineage(requests)

    # A refresh works by dataset; here each extract takes a dataset's place.
    own = requests.select("request_id", F.col("extract.id").alias("extract_id"))
    rows = responses.join(own, "request_id").withColumn("dataset_id", F.col("extract_id")).drop("extract_id")
    facts = requests.groupBy(F.col("extract.id").alias("extract_id")).agg(F.min("dataset_id").alias("source"), F.min("extract.at").alias("extracted_at"))
    received = rows.groupBy(F.col("dataset_id").alias("extract_id")).agg(F.max("received_at").alias("loaded_at"))
    facts = cut_lineage(facts.join(received, "extract_id"))
    if "dataset_id" in scope.columns:
        scope = scope.join(facts.select(F.col("source").alias("dataset_id"), "extract_id"), "dataset_id").drop("dataset_id").withColumnRenamed("extract_id", "dataset_id")
    found = extract_batch(rows, scope, n, extracts=requests.withColumn("dataset_id", F.col("extract.id")).drop("extract"))

    cells = found.batch.withColumnRenamed("dataset_id", "extract_id").join(facts, "extract_id").withColumnRenamed("source", "dataset_id")
    newest = F.max_by(F.struct("value", "value_raw", "unit", "loaded_at"), F.struct("extracted_at", "extract_id"))
    table.upsert(cells.groupBy(*KEY).agg(newest.alias("last")).select(*KEY, "last.*"), None)
    report = found.report.withColumnRenamed("dataset_id", "extract_id").withColumnRenamed("refreshed", "loaded").join(facts, "extract_id")
    report = cut_lineage(report.select(F.col("source").alias("dataset_id"), "extract_id", "extracted_at", "loaded", "reason", "months",
                                       "newest_month", "oldest_month", "rows_read", "null_values", "rows_written"))
    report.write.mode("append").parquet(record)
    return report
