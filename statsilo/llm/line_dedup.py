"""Removal of lines that many documents share.

A line's key is a 128-bit hash of the line without surrounding ASCII white
space and with A-Z in lower case. Keys live in a store of *levelled sorted
runs*: every batch of documents adds one run, sorted by key, with the number
of documents and the largest document id per key. When a level holds
``fanout`` runs they are merged into one run of the next level, so a store of
``n`` batches has about ``fanout * log(n)`` runs. Batches arrive with the
largest document ids first. Each is cleaned on arrival by a merge anti-join with
the runs, which drops the lines that enough larger documents hold, and then adds
its own run. A last anti-join settles the lines that became frequent later.
"""

from __future__ import annotations

import json
from functools import reduce

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsilo.llm.common import add_columns, saved
from statsilo.session import FileSystem, new_work_dir

# Shorter keys (in characters) are never counted or removed.
MIN_CHARS = 20
# Documents that must hold a line before it counts as shared.
MIN_DOCS = 3
# Runs of one level that are merged into the next level.
FANOUT = 4
RUN_SCHEMA = "key binary, n_docs long, owner long"


def split_lines(text: str | None) -> list[bytes]:
    """The lines of a text as UTF-8; a missing or empty text is one empty line."""
    return (text or "").encode("utf-8").split(b"\n")


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The key of one line, or None when it is too short to be counted."""
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row ``(doc_id, key)`` per document and distinct countable line.

    Documents without a ``doc_id`` have no owner to compare and are left out.
    """
    def keys(texts):
        return [[k for k in {line_key(line, min_chars) for line in split_lines(t)} if k] for t in texts],

    rows = add_columns(docs.where(F.col("doc_id").isNotNull()), ["text"], "keys array<binary>", keys, ["doc_id"])
    return rows.select("doc_id", F.explode("keys").alias("key"))


class LineRuns:
    """The levelled runs in a folder of their own; an existing folder is continued."""

    def __init__(self, spark: SparkSession, path: str, fanout: int = FANOUT):
        self.spark, self.path, self.fanout = spark, path.rstrip("/"), fanout
        self.fs = FileSystem(spark, self.path)
        self.manifest = f"{self.path}/levels.json"
        found = self.fs.exists(self.manifest)
        state = json.loads(self.fs.read_text(self.manifest)) if found else {"next": 0, "levels": []}
        self.next, self.levels = state["next"], state["levels"]

    def _write(self, entries: DataFrame, level: int) -> None:
        name = f"run-{self.next:06d}"
        entries.sortWithinPartitions("key").write.parquet(f"{self.path}/{name}")
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        self.next += 1

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(*(f"{self.path}/{n}" for n in names))

    @staticmethod
    def _merged(entries: DataFrame) -> DataFrame:
        return entries.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner"))

    def add(self, lines: DataFrame) -> None:
        """Add one batch of ``(doc_id, key)`` rows; each document comes in one batch."""
        once = lines.select("key", "doc_id").distinct()
        self._write(once.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("owner")), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            merged = self._merged(self._read(self.levels[level]))
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1
        self.fs.write_text(self.manifest, json.dumps({"next": self.next, "levels": self.levels}))

    def shared(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """The keys found in at least ``min_docs`` documents, with their owner."""
        names = [n for level in self.levels for n in level]
        if not names:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        runs = self._read(names)
        return (runs if len(names) == 1 else self._merged(runs)).where(F.col("n_docs") >= min_docs)

    def surviving(self, lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """The ``(doc_id, key)`` rows that no larger document owns: a merge anti-join with the runs."""
        runs = self.shared(min_docs).select(F.col("key").alias("run_key"), "owner").hint("merge")
        owned_elsewhere = (F.col("key") == F.col("run_key")) & (F.col("doc_id") != F.col("owner"))
        return lines.join(runs, owned_elsewhere, "left_anti")


def batches_from_the_top(lines: DataFrame, batches: int) -> list[DataFrame]:
    """``lines`` in parts of about equal size, each with smaller values of ``doc_id`` than the one before."""
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    cuts = lines.agg(F.percentile_approx("doc_id", shares).alias("cuts")).first()["cuts"] if shares else None
    cuts = sorted(set(cuts or ()), reverse=True)
    doc_id = F.col("doc_id")
    return [lines.where((doc_id > low if low is not None else F.lit(True)) & (doc_id <= high if high is not None else F.lit(True)))
            for high, low in zip([None, *cuts], [*cuts, None], strict=True)]


def drop_shared_lines(docs: DataFrame, batches: int = 4, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    The documents enter the store in ``batches`` parts, by ``doc_id`` from the largest down. A line found in
    ``min_docs`` documents or more stays only in the one with the largest
    ``doc_id``, there with all its repetitions. A missing text counts as one
    empty line and becomes an empty text; rows that repeat a ``doc_id`` are one
    document; rows without one keep all their lines. An empty table gives an
    empty table. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    lines = saved(document_lines(docs, min_chars), "lines")
    store, left = LineRuns(spark, new_work_dir(spark, "line-runs")), []
    for batch in batches_from_the_top(lines, batches):
        # The runs hold larger documents only, so with this one a line found in one fewer is shared.
        left.append(saved(store.surviving(batch, min_docs - 1), "arrived") if left else batch)
        store.add(batch)
    alive = store.surviving(reduce(DataFrame.union, left), min_docs)
    alive = alive.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias("_alive"))

    def rebuilt(ids, texts, alive_keys):
        out, n_lines, n_dropped = [], [], []
        for doc_id, text, keys in zip(ids, texts, alive_keys, strict=True):
            lines, keys = split_lines(text), set(keys or ())
            left = lines if doc_id is None else [x for x in lines if (k := line_key(x, min_chars)) is None or k in keys]
            out.append(b"\n".join(left).decode("utf-8"))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
        return out, n_lines, n_dropped

    joined = docs.join(alive, docs["doc_id"] == alive["_doc"], "left")
    out = add_columns(joined, ["doc_id", "text", "_alive"], "text string, n_lines long, n_dropped long", rebuilt,
                      [c for c in docs.columns])
    return out.select(*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns))
