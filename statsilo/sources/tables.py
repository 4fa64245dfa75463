"""Reading the input tables of a folder with their declared schemas.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a table
folder. The explicit schema keeps codes as strings and lets Parquet prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statsilo.spec import STORED_CELLS, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` by its logical name."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored raw table (plain or partitioned by ``time_code``).

    The declared schema also types the partition column, so ``time_code``
    stays a string even when it is a directory name such as ``time_code=2025000707``.
    """
    df = spark.read.schema(STORED_CELLS).parquet(path)
    return df.select(*STORED_CELLS.fieldNames())
