"""Short code lists for filters, even shares of rows for tasks, and distributed sequence numbers.

Small tables are joined plainly: adaptive execution measures a side before it
broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Largest list of codes inlined into a filter (an IN list pushed to the scan).
INLINE_CODES = 10_000
# Rows that one task sorts or groups after ``deal_rows``.
ROWS_PER_TASK = 500_000


def deal_rows(df: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """Deal ``df``, of about ``n_rows`` rows, out by ``columns``; more rows give more tasks, not larger ones.

    Coded rows compress so well that parts of equal file or shuffle size hold
    millions of them. Grouping by ``columns`` afterwards moves no row again and
    builds no groups on the reading side, where nearly every key is still single.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-n_rows // ROWS_PER_TASK)), *columns)


def sequence_numbers(df: DataFrame, order: list, name: str = "seq") -> DataFrame:
    """Add 1-based positions in ``order`` without moving all rows into one task.

    The rows are range-partitioned by the order, each partition is numbered
    locally, and a tiny table of per-partition counts supplies the offsets.
    """
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
