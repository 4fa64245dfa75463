"""Publishing: the four catalog layers, the raw table and the staging view.

The raw table is registered over the stored table's folder with its declared
schema, so partition directories keep ``time_code`` a string. The staging view
is plain SQL over it and stays lazy: reading it reflects the latest load.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statsilo.operators.checks import enforce_not_null
from statsilo.plans.store import publish_as
from statsilo.session import checkpoint_root, new_work_dir
from statsilo.spec import STORED_CELLS

LAYERS = ["raw", "staging", "intermediate", "marts"]
RAW_TABLE = "raw.stored_cells"
STAGING_VIEW = "staging.stg_observations"
CATEGORY_VIEW = "intermediate.index_by_category"
INDEX_TABLE = "marts.monthly_index"
INDEX_BY_MONTH_TABLE = "marts.monthly_index_by_month"
INDEX_RELEASE = "marts.index_release"
LINKED_INDEX_TABLE = "marts.linked_index"
INFLATION_TABLE = "marts.regional_inflation"
# The ten main categories of the index.
CATEGORIES = ("0003", "0041", "0052", "0063", "0079", "0101", "0114", "0120", "0127", "0149")

# The staged shape: the key, the month-start period, the value as index_value.
# A time code whose year is not numeric or whose month is outside 01-12 fails.
STAGED_OBSERVATIONS_SQL = """
SELECT dataset_id, tab_code, area_code, category_code, time_code,
       CASE
         WHEN time_code IS NULL THEN CAST(NULL AS DATE)
         WHEN substr(time_code, 1, 4) RLIKE '^[0-9]{{4}}$'
              AND substr(time_code, 7, 2) RLIKE '^(0[1-9]|1[0-2])$'
           THEN make_date(CAST(substr(time_code, 1, 4) AS INT), CAST(substr(time_code, 7, 2) AS INT), 1)
         ELSE CAST(raise_error(concat('time code is not a month: ', time_code)) AS DATE)
       END AS period,
       value AS index_value, value_raw, unit, loaded_at
FROM {source}
"""


def default_catalog_location(spark: SparkSession) -> str:
    """Where layer databases created by this library keep their files."""
    return f"{checkpoint_root(spark)}/statsilo/catalog"


def ensure_layers(spark: SparkSession, location: str | None = None) -> None:
    """Create the four layer databases when missing (under ``location`` if given)."""
    existing = {d.name for d in spark.catalog.listDatabases()}
    for layer in LAYERS:
        if layer in existing:
            continue
        where = f" LOCATION '{location.rstrip('/')}/{layer}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}{where}")


def register_raw_table(spark: SparkSession, path: str, name: str = RAW_TABLE) -> None:
    """Point the raw table's catalog entry at a stored table folder.

    The entry is external: dropping it never touches the files.
    """
    point_table(spark, name, STORED_CELLS, path)
    publish_as(path, name)


def point_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Create an external table or move an existing one of the same columns to ``path``; readers find one or the other."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def release_table(spark: SparkSession, name: str, schema: StructType, path: str) -> str:
    """Show the finished Parquet folder ``path`` under the stable ``name`` and return the release's own name.

    Every release is an external table of its own, with its own columns, and
    the stable name is a view of one of them. Switching it is one step of the
    catalog: readers see the earlier release or this one, never a gap or a mix.
    """
    release = f"{name}_{uuid.uuid4().hex[:12]}"
    point_table(spark, release, schema, path)
    show_release(spark, name, release)
    return release


def show_release(spark: SparkSession, name: str, release: str) -> None:
    """Make the stable ``name`` show ``release``; an earlier one can be shown again."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_{uuid.uuid4().hex[:12]}")  # published before there were releases
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {release}")


def shown_release(spark: SparkSession, name: str) -> str | None:
    """The release that the stable ``name`` shows; None if nothing was published under it."""
    if not spark.catalog.tableExists(name):
        return None
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return facts["View Text"].removeprefix("SELECT * FROM ")


def publish_table(spark: SparkSession, rows: DataFrame, name: str, catalog_location: str | None = None) -> DataFrame:
    """Publish ``rows`` under ``name`` (``layer.table``) and return them as read back.

    They are written to a folder of their own first, so a failed publication
    leaves the earlier one in place. Earlier releases stay readable.
    """
    ensure_layers(spark, catalog_location or default_catalog_location(spark))
    path = f"{new_work_dir(spark, name)}/rows"
    rows.write.parquet(path)
    release_table(spark, name, rows.schema, path)
    return spark.table(name)


def publish_category_view(spark: SparkSession, stored_path: str, categories: Sequence[str] = CATEGORIES,
                          catalog_location: str | None = None) -> DataFrame:
    """Publish the view that lays the index values of ``categories`` side by side, one row per area and month.

    Column ``c0003`` holds category ``0003``; it is NULL where the cell is
    missing. The view reads the stored table, so later loads show at once.
    """
    if not all(re.fullmatch("[0-9A-Za-z]+", c) for c in categories):
        raise ValueError("category codes must consist of letters and digits")
    publish_stored(spark, stored_path, catalog_location)
    columns = ", ".join(f"max(index_value) FILTER (WHERE category_code = '{c}') AS c{c}" for c in categories)
    listed = ", ".join(f"'{c}'" for c in categories)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {CATEGORY_VIEW} AS
        SELECT dataset_id, area_code, time_code, period, {columns}
        FROM {STAGING_VIEW}
        WHERE tab_code = '1' AND category_code IN ({listed})
        GROUP BY dataset_id, area_code, time_code, period""")
    return spark.table(CATEGORY_VIEW)


def publish_staging_view(spark: SparkSession, source: str = RAW_TABLE, view: str = STAGING_VIEW) -> DataFrame:
    """Create or replace the staging view and return it."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {STAGED_OBSERVATIONS_SQL.format(source=source)}")
    return spark.table(view)


def publish_stored(spark: SparkSession, stored_path: str, catalog_location: str | None = None) -> DataFrame:
    """Create missing layers, register the raw table and publish the staging view over it; returns the view."""
    ensure_layers(spark, catalog_location or default_catalog_location(spark))
    register_raw_table(spark, stored_path)
    return publish_staging_view(spark)


def layer_publish(spark: SparkSession, stored_path: str, catalog_location: str | None = None) -> DataFrame:
    """Publish the staging view; one row per published object with the number of rows it returns."""
    n_rows = publish_stored(spark, stored_path, catalog_location).count()
    return spark.createDataFrame(
        [("staging", STAGING_VIEW.split(".", 1)[1], "view", n_rows)],
        "layer string, object_name string, kind string, row_count bigint",
    )


def staging_refresh(spark: SparkSession, stored_path: str, catalog_location: str | None = None) -> DataFrame:
    """Publish the staging view over the stored table, then run its not-null tests.

    Any failed test raises; on success the view is returned.
    """
    view = publish_stored(spark, stored_path, catalog_location)
    enforce_not_null(spark.table(RAW_TABLE))
    return view
