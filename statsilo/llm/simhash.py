"""Near-duplicate documents by SimHash fingerprints within a few bits.

Candidates come from the pigeonhole rule: cut 64 bits into ``radius + 2``
blocks, and two fingerprints within ``radius`` bits agree in at least two whole
blocks. Fingerprints that share two blocks form a bucket. Inside a bucket the
comparison is bit-sliced: bit ``b`` of 64 neighbouring fingerprints lies in one
machine word of plane ``b``, so a row of word operations advances 64 distances
at once in carry-save counters, and words whose distances have all passed the
radius are abandoned. Each bucket reports only the links that connect it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsilo.llm.common import add_columns, saved
from statsilo.llm.components import component_roots

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Buckets with more fingerprints are compared as pairs of tiles, each pair in a task of its own.
TILE = 16_384
# Fingerprints that a task gathers before it compares their buckets.
GATHER = 200_000
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit integer; a text without words has 0.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A bit is set if more than half of the shingles' hashes have it;
    repeated shingles count each time. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - shingle_words] + 1).tolist()]
    ends = [*gaps[shingle_words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)), np.uint64, len(starts))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """The fingerprints stored vertically: 64 rows, each with one bit of every fingerprint."""
    words = len(fingerprints) // 64 + 2
    planes = np.zeros((64, words * 8), np.uint8)
    for b in range(64):
        packed = np.packbits((fingerprints >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little")
        planes[b, : len(packed)] = packed
    return planes.view("<u8")


def within_radius(planes: np.ndarray, words: np.ndarray, lag: int, valid: np.ndarray, radius: int) -> np.ndarray:
    """For each word, the bits whose fingerprint is within ``radius`` of the one ``lag`` places later.

    The counters start so that they overflow just beyond the radius.
    """
    skip, shift = divmod(lag, 64)
    over = ~valid
    n_bits = max(1, radius.bit_length())
    start = 2**n_bits - 1 - radius
    counters = [np.full(len(words), FULL if start >> i & 1 else 0, np.uint64) for i in range(n_bits)]
    near = np.zeros(len(words), np.uint64)
    live = np.arange(len(words))
    for b in range(64):
        plane = planes[b]
        later = plane[words + skip]
        if shift:
            later = later >> np.uint64(shift) | plane[words + skip + 1] << np.uint64(64 - shift)
        carry = plane[words] ^ later
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if b % 8 == 7:
            alive = over != FULL
            if not alive.all():
                words, over, live = words[alive], over[alive], live[alive]
                counters = [c[alive] for c in counters]
                if not len(words):
                    return near
    near[live] = ~over
    return near


def bucket_links(bucket: np.ndarray, fingerprints: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """``(row, first row of its component)`` for all rows linked inside their bucket.

    ``bucket`` numbers the buckets and is sorted. A bucket is left as soon as
    all its rows are connected, which spares dense groups the quadratic work.
    """
    n = len(fingerprints)
    ends = np.searchsorted(bucket, bucket, side="right")
    firsts = np.searchsorted(bucket, bucket, side="left")
    n_words = n // 64 + 1
    rest = np.zeros(n_words * 64, np.int64)
    rest[:n] = ends - np.arange(n) - 1
    if not rest.any():
        return []
    planes = bit_planes(fingerprints)
    planes = np.pad(planes, ((0, 0), (0, 1)))
    rest = rest.reshape(n_words, 64)
    longest = rest.max(axis=1)
    parts = dict.fromkeys(firsts[np.flatnonzero(np.diff(firsts, append=-1))].tolist(), 0)
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lag = 1
    while len(words := np.flatnonzero(longest >= lag)):
        valid = np.packbits(rest[words] >= lag, axis=1, bitorder="little").view("<u8").ravel()
        near = within_radius(planes, words, lag, valid, radius)
        if near.any():
            at = np.flatnonzero(near)
            bits = np.unpackbits(near[at].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(bits)
            for i in (words[at[word]] * 64 + bit).tolist():
                a, b = find(i), find(i + lag)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    first = int(firsts[i])
                    parts[first] += 1
                    if parts[first] == ends[i] - first - 1:  # all rows of the bucket are connected
                        flat = rest.reshape(-1)
                        flat[first : ends[i]] = 0
                        touched = slice(first // 64, int(ends[i]) // 64 + 1)
                        longest[touched] = rest[touched].max(axis=1)
        lag += 1
    return [(i, root) for i in range(n) if (root := find(i)) != i]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of batches sorted by bucket; a bucket may reach over several batches."""
    names = ["band", "bits", "tiles", "fp", "node"]
    held: list[list[np.ndarray]] = []
    n_held = 0

    def compared(columns: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.stack(columns[:3])
        bucket = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))]) if keys.shape[1] else np.zeros(0, np.int64)
        links = np.array(bucket_links(bucket, columns[3].view(np.uint64), radius), np.int64).reshape(-1, 2)
        node = columns[4]
        return pa.RecordBatch.from_arrays([pa.array(node[links[:, 0]]), pa.array(node[links[:, 1]])], names=["a", "b"])

    for batch in batches:
        held.append([batch.column(n).to_numpy(zero_copy_only=False) for n in names])
        n_held += batch.num_rows
        if n_held < GATHER:
            continue
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        last = np.stack(columns[:3])
        cut = int(np.argmax((last == last[:, -1:]).all(axis=0)))  # the last bucket may go on
        if cut:
            yield compared([c[:cut] for c in columns])
        held, n_held = [[c[cut:] for c in columns]], n_held - cut
    if n_held:
        yield compared([np.concatenate(c) for c in zip(*held, strict=True)])


def near_links(nodes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes`` within ``radius`` bits of each other.

    ``nodes`` has distinct fingerprints ``fp`` (long) with an id ``node`` (long).
    The result isn't every close pair, but it has the same connected components.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).cast("long").alias("band"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(signed)])
    rows = nodes.select("fp", "node", F.explode(keys).alias("key")).select("key.band", "key.bits", "fp", "node")
    large = rows.groupBy("band", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile)
    large = large.select(F.col("band").alias("_band"), F.col("bits").alias("_bits"), F.ceil(F.col("n") / tile).alias("n_tiles"))
    rows = rows.join(large, (F.col("band") == F.col("_band")) & (F.col("bits") == F.col("_bits")), "left")
    own = F.pmod(F.xxhash64("fp"), F.col("n_tiles"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_tiles") - 1),
                        lambda t: F.least(t, own) * F.col("n_tiles") + F.greatest(t, own))
    rows = rows.withColumn("tiles", F.explode(F.when(F.col("n_tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)))
    dealt = rows.select("band", "bits", "tiles", "fp", "node").repartition("band", "bits", "tiles")
    return dealt.sortWithinPartitions("band", "bits", "tiles", "fp").mapInArrow(lambda b: _links(b, radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one
    included. Equal texts always share a group, also empty and missing ones.
    Rows that repeat a ``doc_id`` each get a row. A row without ``doc_id`` gets
    the group of its fingerprint but never names or connects one; its
    ``component_id`` is NULL if no identified document has that fingerprint.
    """
    marks = add_columns(docs, ["text"], "fp long", lambda texts: (
        [f - (1 << 64) if (f := fingerprint(t, shingle_words)) >> 63 else f for t in texts],), ["doc_id"])
    marks = saved(marks, "fingerprints")
    nodes = saved(marks.where(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").cast("long").alias("node")), "nodes")
    roots = component_roots(near_links(nodes, radius))
    groups = nodes.join(roots.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        F.col("fp").alias("_fp"), F.coalesce("root", "node").alias("component_id"))
    return marks.join(groups, F.col("fp") == F.col("_fp"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without ``doc_id`` all stay, since no group can name them, and so do
    rows that repeat the kept ``doc_id``.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
