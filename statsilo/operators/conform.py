"""Conforming observations to the load schema and projecting the staged shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsilo.functions import parse_value, period_from_code
from statsilo.spec import CONFORMED_COLUMNS, KEY, VALUE_TYPE

# Staged column order: the key, the month-start date, then the measure.
STAGED_COLUMNS = [
    "dataset_id", "tab_code", "area_code", "category_code", "time_code",
    "period", "index_value", "value_raw", "unit", "loaded_at",
]


def parse_value_column(text: str = "value_raw") -> Column:
    """The parsed decimal of a text column."""
    return parse_value(F.col(text))


def coerce_numeric(rows: DataFrame, text: str = "value_raw", out: str = "value") -> DataFrame:
    """Add the parsed decimal of each cell text; the text itself is kept."""
    return rows.withColumn(out, parse_value(F.col(text)))


def conform_observations(wire: DataFrame) -> DataFrame:
    """Rename wire observations to the load schema and parse the number.

    A missing ``@unit`` is NULL and an empty one stays ``''``; the explicit
    JSON schema of the wire rows supplies that difference. Empty input keeps
    the eight columns.
    """
    return wire.select(
        "dataset_id",
        F.col("wire_tab").alias("tab_code"),
        F.col("wire_area").alias("area_code"),
        F.col("wire_cat01").alias("category_code"),
        F.col("wire_time").alias("time_code"),
        parse_value(F.col("wire_value")).alias("value"),
        F.col("wire_value").alias("value_raw"),
        F.col("wire_unit").alias("unit"),
    )


def load_batch_shape(rows: DataFrame) -> DataFrame:
    """The seven columns of a load batch, from rows carrying the four codes and a cell text."""
    return coerce_numeric(rows).select(*CONFORMED_COLUMNS)


def staged_observations(stored: DataFrame) -> DataFrame:
    """1:1 projection of the stored table with a month-start ``period``.

    Test rows and NULL values are kept; a time code that is not a month fails
    the job when the rows are computed.
    """
    return stored.select(
        *KEY,
        period_from_code(F.col("time_code")).alias("period"),
        F.col("value").cast(VALUE_TYPE).alias("index_value"),
        "value_raw",
        "unit",
        "loaded_at",
    )


def stamp_loaded_at(rows: DataFrame, load_time) -> DataFrame:
    """Stamp every row of one load with the load's single time."""
    return rows.withColumn("loaded_at", as_timestamp(load_time))


def as_timestamp(value) -> Column:
    """A load time given as a Column, a datetime or an ISO string."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(value).cast("timestamp")
