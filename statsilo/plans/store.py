"""The stored raw table: Parquet partitioned by ``time_code``, merged by key.

Parquet has no key index, ``MERGE`` or ``DELETE``, so a load rewrites only
the month partitions it touches:

1. read the touched months (a partition filter, so nothing else is listed),
2. keep the stored rows whose key the batch does not carry (an anti-join),
3. add the batch rows stamped with the load time,
4. write the merged months to ``_pending/<load>/`` with a manifest,
5. take the load's turn: create the next file of ``_loads``, which only one writer can,
6. swap each month directory in by rename, then mark the load committed.

Step 4 keeps the merged months replayable: if a writer stops during step 6,
the next writer first finishes that load from its manifest, so no month is lost
or doubled and the result equals one uninterrupted load. A lock file with a
lease allows one writer at a time. A writer whose lease ran out may still be
running: it finds its turn taken in step 5 and fails before anything changed,
since the turn follows the last load that it saw when it read the table.

Month directories are only replaced inside a folder this library created as a
table (it carries a marker file), and emptied months are dropped so they are
absent on the next read. ``month_totals`` counts rows and NULLs by month and
later reads only the months that loads have changed since.
"""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsilo.operators.checks import REQUIRED_COLUMNS, enforce_unique_keys
from statsilo.operators.conform import as_timestamp
from statsilo.session import FileSystem, cut_lineage
from statsilo.sources.tables import read_stored
from statsilo.spec import KEY, STORED_COLUMNS, TEST_TAB

LOG = logging.getLogger("statsilo.store")
MARKER = "_STATSILO_TABLE"
LOCK = "_LOCK"
PENDING = "_pending"
LOADS = "_loads"
TOTALS = "_TOTALS"
# A lock that wasn't renewed for this many seconds belongs to a writer that died.
LOCK_LEASE_SECONDS = 120
# Most rows per written file within a month partition.
ROWS_PER_FILE = 2_000_000

# Catalog tables registered over stored tables in this process, by table folder.
_published: dict[str, set[str]] = {}


def publish_as(path: str, name: str) -> None:
    """Remember a catalog table over ``path``, so that every later commit refreshes it."""
    _published.setdefault(path.rstrip("/"), set()).add(name)


def _write_months(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by month.

    Adaptive execution deals them out by month and splits a large month over
    several tasks by its real size. An empty month code would share its folder
    with NULL, so it fails before anything becomes visible. Within a month rows are
    sorted by area and category, so that a lookup skips most row groups of a large file.
    """
    month = F.when(F.col("time_code") == "", F.raise_error(F.lit("a time code is empty")).cast("string")).otherwise(F.col("time_code"))
    out = rows.select(*STORED_COLUMNS).withColumn("time_code", month).hint("rebalance", "time_code")
    out = out.sortWithinPartitions("time_code", "area_code", "category_code")
    out.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("time_code").parquet(path)


class ConcurrentWriteError(RuntimeError):
    """Another writer holds the table's lock."""


class LostLockError(ConcurrentWriteError):
    """This writer's lock ran out and another one took over; the load wasn't made."""


class StoredTable:
    """A stored raw table at ``path``, written only through this class."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = FileSystem(spark, self.path)
        if not self.fs.exists(f"{self.path}/{MARKER}"):
            raise ValueError(f"{self.path} is not a stored table created by this library")

    @classmethod
    def create(cls, spark: SparkSession, path: str, rows: DataFrame) -> StoredTable:
        """Write ``rows`` as a new table at ``path``, which must not exist yet."""
        path = path.rstrip("/")
        fs = FileSystem(spark, path)
        if fs.exists(path):
            raise FileExistsError(path)
        _write_months(rows, path)
        fs.create_new(f"{path}/{MARKER}", "stored table\n")
        return cls(spark, path)

    def read(self) -> DataFrame:
        """A fresh read of the table, with the declared schema."""
        return read_stored(self.spark, self.path)

    # -- writing -----------------------------------------------------------

    def upsert(self, batch: DataFrame, load_time, materialize: bool = True) -> int:
        """Insert new keys and overwrite matching ones; returns the batch row count.

        ``batch`` carries the key, ``value``, ``value_raw`` and ``unit``; it is
        materialised once in the checkpoint folder so checks, month listing and
        the merge all see the same rows (callers that already did so pass
        ``materialize=False``). A NULL
        key column or a key on two rows is rejected before anything is written.
        An empty batch writes nothing and returns 0. Every written row gets
        ``loaded_at = load_time``, even when nothing else changed; without a
        ``load_time`` the batch brings its own ``loaded_at``.
        """
        stamped = (batch if load_time is None else batch.withColumn("loaded_at", as_timestamp(load_time))).select(*STORED_COLUMNS)
        if materialize:
            stamped = cut_lineage(stamped)
        enforce_unique_keys(stamped)
        per_month = self._month_counts(stamped)
        if not per_month:
            return 0
        months, n_rows = sorted(per_month), sum(per_month.values())
        with self._lock() as lock:
            turn = self._recover(lock)
            current = self.read().where(F.col("time_code").isin(months))
            survivors = current.join(stamped.select(*KEY), KEY, "left_anti")
            merged = survivors.unionByName(stamped)
            self._stage_and_commit(merged, months, turn, lock)
        return n_rows

    def delete_where(self, predicate: Column) -> int:
        """Delete rows where ``predicate`` is true (false or NULL rows stay).

        Only months holding a matching row are rewritten; a month left empty is
        dropped. Returns the number of deleted rows.
        """
        hit = F.coalesce(predicate, F.lit(False))
        with self._lock() as lock:
            turn = self._recover(lock)
            per_month = self._month_counts(self.read().where(hit))
            if not per_month:
                return 0
            months, n_deleted = sorted(per_month), sum(per_month.values())
            kept = self.read().where(F.col("time_code").isin(months)).where(~hit)
            self._stage_and_commit(kept, months, turn, lock)
        return n_deleted

    def replace_months(self, rows: DataFrame, months: list[str]) -> None:
        """Replace the given months with ``rows`` (which must lie in them); emptied months are dropped."""
        with self._lock() as lock:
            turn = self._recover(lock)
            self._stage_and_commit(rows.where(F.col("time_code").isin(months)), sorted(months), turn, lock)

    def delete_month(self, month: str) -> int:
        """Delete every row of one month; the month is gone on the next read."""
        return self.delete_where(F.col("time_code") == F.lit(month))

    def month_totals(self) -> dict[str, dict[str, int]]:
        """Rows (``n_rows``), rows other than test rows (``n_data``) and NULLs of each required column, by month folder.

        The totals are kept beside the table. Only months that were loaded,
        changed or dropped since the last call are read.
        """
        with self._lock() as lock:
            turn = self._recover(lock)
            known = self._known_totals(turn)
            folders = {d for d in self.fs.list_names(self.path) if d.startswith("time_code=")}
            fresh = [self._month(f) for f in sorted(folders - known.keys())]
            if fresh:
                counts = [F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS]
                wanted = F.col("time_code").isin([m for m in fresh if m is not None])
                if None in fresh:
                    wanted |= F.col("time_code").isNull()
                rows = self.read().where(wanted).groupBy(F.col("time_code").alias("month")).agg(
                    F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("tab_code") != TEST_TAB).alias("n_data"), *counts)
                known |= {self.month_folder(r["month"]): {c: r[c] for c in r.asDict() if c != "month"} for r in rows.toLocalIterator()}
            totals = {f: known[f] for f in sorted(folders & known.keys())}
            self.fs.write_text(f"{self.path}/{TOTALS}", json.dumps({"turn": turn, "months": totals}))
        return totals

    # -- internals -----------------------------------------------------------

    def _month_counts(self, rows: DataFrame) -> dict[str, int]:
        """Rows per touched month, one entry per folder that the load replaces."""
        counts = rows.groupBy("time_code").agg(F.count(F.lit(1)).alias("n"))
        return {r["time_code"]: r["n"] for r in counts.toLocalIterator()}

    def month_folder(self, month: str) -> str:
        """The folder name Spark gives a month; characters such as ``/`` and ``:`` are escaped in it."""
        utils = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        return utils.getPartitionPathString("time_code", month)

    def _month(self, folder: str) -> str | None:
        """The month of a folder name; None for that of rows without one."""
        utils = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        name = folder.removeprefix("time_code=")
        return None if name == utils.DEFAULT_PARTITION_NAME() else utils.unescapePathName(name)

    def _known_totals(self, turn: int) -> dict[str, dict[str, int]]:
        """The totals kept beside the table, without the months that loads have touched since."""
        if not self.fs.exists(f"{self.path}/{TOTALS}"):
            return {}
        try:
            kept = json.loads(self.fs.read_text(f"{self.path}/{TOTALS}"))
        except ValueError:  # a writer stopped while it wrote them
            return {}
        touched = {f for n in range(kept["turn"], turn) for f in (self._load(n) or (None, {"folders": []}))[1]["folders"]}
        return {f: t for f, t in kept["months"].items() if f not in touched}

    def _load(self, turn: int) -> tuple[str, dict] | None:
        """The folder and manifest of the load that took a turn; None if its writer stopped before it was named."""
        load_id = self.fs.read_text(f"{self.path}/{LOADS}/{turn:010d}").strip()
        pending = f"{self.path}/{PENDING}/{load_id}"
        return (pending, json.loads(self.fs.read_text(f"{pending}/_MANIFEST"))) if load_id else None

    def _stage_and_commit(self, rows: DataFrame, months: list[str], turn: int, lock: _TableLock) -> None:
        load_id = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        pending = f"{self.path}/{PENDING}/{load_id}"
        _write_months(rows, f"{pending}/data")
        staged = sorted(d for d in self.fs.list_dirs(f"{pending}/data") if d.startswith("time_code="))
        manifest = {"folders": sorted(map(self.month_folder, months)), "with_rows": staged}
        if not set(staged) <= set(manifest["folders"]):
            raise ValueError("a load wrote months outside those it replaces")
        self.fs.write_text(f"{pending}/_MANIFEST", json.dumps(manifest))
        lock.check()
        if not self.fs.create_new(f"{self.path}/{LOADS}/{turn:010d}", load_id):
            raise LostLockError(f"another writer loaded {self.path} meanwhile")
        self._apply(pending, manifest, lock)

    def _apply(self, pending: str, manifest: dict, lock: _TableLock) -> None:
        """Swap staged month directories into the table; safe to repeat.

        A month with staged rows replaces the table's month unless it was
        already moved; a month left without rows is dropped from the table.
        """
        with_rows = set(manifest["with_rows"])
        for folder in manifest["folders"]:
            lock.check()
            staged = f"{pending}/data/{folder}"
            target = f"{self.path}/{folder}"
            if folder in with_rows:
                if not self.fs.exists(staged):
                    continue
                if self.fs.exists(target):
                    self.fs.delete(target)
                if not self.fs.rename(staged, target):
                    raise OSError(f"could not move {staged} to {target}")
            elif self.fs.exists(target):
                self.fs.delete(target)
        self.fs.create_new(f"{pending}/_COMMITTED")
        for name in _published.get(self.path, ()):
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)

    def _recover(self, lock: _TableLock) -> int:
        """Finish the last load if its writer stopped half-way; returns the next load's turn."""
        taken = self.fs.list_names(f"{self.path}/{LOADS}")
        if not taken:
            return 0
        last = int(max(taken))
        load = self._load(last)
        if load and not self.fs.exists(f"{load[0]}/_COMMITTED"):
            self._apply(*load, lock)
        return last + 1

    def _lock(self) -> _TableLock:
        return _TableLock(self.fs, f"{self.path}/{LOCK}")


class _TableLock:
    """An exclusive lock file, renewed while it is held.

    Its modification time is the lease, so a lock counts as held from the
    moment it exists. One that wasn't renewed in time is moved aside, which only
    one contender can do.
    """

    def __init__(self, fs: FileSystem, path: str):
        self.fs, self.path = fs, path
        self.owner = uuid.uuid4().hex
        self.released = threading.Event()

    def held(self) -> bool:
        """Whether the lock is still this writer's."""
        return self.fs.exists(self.path) and self.fs.read_text(self.path).strip() == self.owner

    def check(self) -> None:
        if not self.held():
            raise LostLockError(f"another writer took over the lock: {self.path}")

    def _renew(self) -> None:
        while not self.released.wait(LOCK_LEASE_SECONDS / 4):
            try:
                if self.held():
                    self.fs.touch(self.path)
            except Py4JJavaError:  # the storage may answer again before the lease ends
                LOG.warning("could not renew the lock %s", self.path)

    def _take_over(self) -> bool:
        """Move a lock aside whose lease ran out; False when it is alive or someone else was faster."""
        age = self.fs.age_seconds(self.path)
        if age is None or age < LOCK_LEASE_SECONDS:
            return False
        aside = f"{self.path}-{self.owner}"
        if not self.fs.rename(self.path, aside):
            return False
        if self.fs.age_seconds(aside) < LOCK_LEASE_SECONDS:  # a faster contender's new lock
            self.fs.rename(aside, self.path)
            return False
        return True

    def __enter__(self) -> _TableLock:
        if not self.fs.create_new(self.path, self.owner) and not (self._take_over() and self.fs.create_new(self.path, self.owner)):
            raise ConcurrentWriteError(f"table is locked by another writer: {self.path}")
        threading.Thread(target=self._renew, daemon=True).start()
        return self

    def __exit__(self, *exc) -> None:
        self.released.set()
        if self.held():
            self.fs.delete(self.path, recursive=False)
