"""statsilo: loading and preparing coded statistical time series on Spark.

Saved responses of a statistics service become typed observations; load
batches are cleaned, checked and merged by key into a month-partitioned
stored table; the table is gated, tested and published as a staging view.
Every step is a DataFrame transformation, so Catalyst plans and distributes it.

The most used entry points::

    from statsilo import StoredTable, monthly_refresh, read_table, jobs
"""

from statsilo.plans import jobs
from statsilo.plans.refresh import extract_and_load, monthly_refresh, refresh_from_service
from statsilo.plans.store import StoredTable
from statsilo.sources.tables import read_stored, read_table

__version__ = "0.1.0"

__all__ = [
    "StoredTable",
    "extract_and_load",
    "jobs",
    "monthly_refresh",
    "read_stored",
    "read_table",
    "refresh_from_service",
]
