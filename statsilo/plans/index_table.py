"""The monthly index as a published table that follows each load.

The table is partitioned by month. A changed figure changes its own month and
the rates of the months one and twelve later, so after a load only those months
are computed again, and only the ones that differ from what is published are
written. An update that stopped half-way is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsilo.functions.timecodes import code_to_month_index, is_monthly, monthly_code
from statsilo.operators.marts import monthly_index
from statsilo.plans.layers import INDEX_BY_MONTH_TABLE, default_catalog_location, ensure_layers, release_table
from statsilo.session import cut_lineage

# The months whose rates a figure enters, counted from its own.
AFFECTS = (0, 1, 12)


def months_around(rows: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """The distinct monthly codes of ``rows``, each moved by every number of months in ``offsets``."""
    months = rows.where(is_monthly(F.col("time_code"))).select(code_to_month_index(F.col("time_code")).alias("month")).distinct()
    moved = months.select("month", F.explode(F.array(*map(F.lit, offsets))).alias("by")).select((F.col("month") + F.col("by")).alias("month"))
    return moved.distinct().select(monthly_code(F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("time_code"))


def _codes(months: DataFrame) -> list[str]:
    """Month codes as a list for partition filters: one per calendar month."""
    return sorted(r["time_code"] for r in months.collect())


class IndexTable:
    """The published monthly index, stored by month under ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str], name: str = INDEX_BY_MONTH_TABLE):
        self.spark, self.path, self.columns, self.name = spark, path, list(columns), name

    @classmethod
    def publish(cls, spark: SparkSession, path: str, stored: DataFrame, scope: DataFrame, name: str = INDEX_BY_MONTH_TABLE,
                catalog_location: str | None = None) -> IndexTable:
        """Build the whole index from the stored table in the new folder ``path`` and publish it as ``name``."""
        index = monthly_index(stored, scope)
        index.hint("rebalance", "time_code").write.mode("errorifexists").partitionBy("time_code").parquet(path)
        ensure_layers(spark, catalog_location or default_catalog_location(spark))
        return cls(spark, path, index.columns, release_table(spark, name, index.schema, path))

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)

    def update(self, batch: DataFrame, stored: DataFrame, scope: DataFrame) -> list[str]:
        """Follow the load of ``batch`` into ``stored``; returns the months rewritten.

        Only the datasets and time codes of ``batch`` are used: months are compared
        by the rows of its datasets, and those that differ are built anew for all.
        Running it again with the same batch finds no difference and writes nothing.
        """
        affected = cut_lineage(months_around(batch, AFFECTS))
        loaded = F.broadcast(cut_lineage(batch.select("dataset_id").distinct()))

        def fresh(rows: DataFrame, months: DataFrame) -> DataFrame:
            needed = _codes(months_around(months, [-m for m in AFFECTS]))
            return monthly_index(rows.where(F.col("time_code").isin(needed)), scope).where(F.col("time_code").isin(_codes(months)))

        published = self.read().where(F.col("time_code").isin(_codes(affected))).join(loaded, "dataset_id", "left_semi")
        own = fresh(stored.join(loaded, "dataset_id", "left_semi"), affected)
        changed = _codes(own.subtract(published).select("time_code").distinct())
        if changed:
            (fresh(stored, affected.where(F.col("time_code").isin(changed))).hint("rebalance", "time_code")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("time_code").parquet(self.path))
            self.spark.catalog.refreshTable(self.name)
        return changed
