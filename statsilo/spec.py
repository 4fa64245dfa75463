"""Column names, schemas and defaults of the coded-observation data model.

Every table is read with one of these explicit schemas so that codes such as
``0003`` or ``2025000707`` always stay strings, and every operator agrees on
the names of the key and value columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The decimal type of a parsed cell: 12 integer digits and 6 decimals.
VALUE_TYPE = T.DecimalType(18, 6)

# The key of a stored cell; one row per key in the stored table.
KEY = ["dataset_id", "tab_code", "area_code", "category_code", "time_code"]

# Sentinel tab marking test rows, left out by the row-count gate only.
TEST_TAB = "TEST"
# Default number of newest monthly time codes that form the rolling window.
WINDOW_MONTHS = 60
# Default minimum of non-test rows the stored table must hold after a load.
MIN_ROWS = 20_000
# A request gets at most this many attempts.
MAX_ATTEMPTS = 5

# Regular expression a trimmed cell text must match to be read as a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Dimension ids used by the scope table and the catalog.
DIM_TAB, DIM_CATEGORY, DIM_AREA, DIM_TIME = "tab", "cat01", "area", "time"
# Which observation column carries the codes of each dimension.
DIM_COLUMNS = {DIM_TAB: "tab_code", DIM_CATEGORY: "category_code", DIM_AREA: "area_code"}

# Endpoints of the statistics service.
META_ENDPOINT = "getMetaInfo"
DATA_ENDPOINT = "getStatsData"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()

API_RESPONSES = _schema(
    ("response_id", L), ("request_id", S), ("dataset_id", S), ("endpoint", S),
    ("start_position", L), ("attempt", I), ("http_status", I),
    ("received_at", TS), ("body", S),
)
DIM_MEMBERS = _schema(
    ("dataset_id", S), ("dim_id", S), ("code", S), ("name", S),
    ("level", I), ("parent_code", S),
)
LOAD_BATCHES = _schema(
    ("batch_id", L), ("dataset_id", S), ("tab_code", S), ("area_code", S),
    ("category_code", S), ("time_code", S), ("value_raw", S), ("unit", S),
    ("fetched_at", TS),
)
STORED_CELLS = _schema(
    ("dataset_id", S), ("tab_code", S), ("area_code", S), ("category_code", S),
    ("time_code", S), ("value", VALUE_TYPE), ("value_raw", S), ("unit", S),
    ("loaded_at", TS),
)
SCOPE_CODES = _schema(("dim_id", S), ("code", S), ("label", S))

INDEX_HISTORY = _schema(
    ("dataset_id", S), ("base_year", S), ("area_code", S), ("category_code", S), ("time_code", S), ("value", VALUE_TYPE),
)
EXTRACT_REQUESTS = _schema(("extract_id", L), ("request_id", S))
EXTRACT_ROWS = _schema(
    ("extract_id", L), ("dataset_id", S), ("tab_code", S), ("area_code", S), ("category_code", S), ("time_code", S),
    ("value_raw", S), ("unit", S),
)

TABLE_SCHEMAS = {
    "api_responses": API_RESPONSES,
    "dim_members": DIM_MEMBERS,
    "load_batches": LOAD_BATCHES,
    "stored_cells": STORED_CELLS,
    "scope_codes": SCOPE_CODES,
    "index_history": INDEX_HISTORY,
    "extract_requests": EXTRACT_REQUESTS,
    "extract_rows": EXTRACT_ROWS,
}

# Column order of the stored table and of a conformed load batch.
STORED_COLUMNS = [f.name for f in STORED_CELLS.fields]
BATCH_COLUMNS = [f.name for f in LOAD_BATCHES.fields]
CONFORMED_COLUMNS = ["tab_code", "area_code", "category_code", "time_code", "value", "value_raw", "unit"]
