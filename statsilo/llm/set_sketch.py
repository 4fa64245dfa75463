"""Near-duplicate documents by the overlap of their word shingles, found with SetSketches.

A SetSketch (Ertl, 2021) has registers that each hold the smallest of the
set's hash values under one hash function, rounded to an exponential scale and
truncated to 16 bits. Sketches merge by taking maxima, and two sets agree in a
register about as often as their elements do. The search has three steps:

1. Bands of registers bring together sets that agree in all of one band.
2. Within a band's bucket, the registers of two sets give the likelihood of each
   similarity jointly with their known sizes. Pairs for which the wanted
   similarity is practically impossible are refuted; the others connect loose groups.
3. Within a loose group, all links are decided on the full sets.

Steps 2 and 3 walk through a group breadth first: whatever is linked to a set
leaves the rest that later sets are compared with. A group of thousands of near
copies so takes a few passes instead of all its pairs, and no pair is written out
but the links that connect the group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsilo.llm.common import mixed, saved, slices, word_hashes
from statsilo.llm.components import component_roots

SHINGLE_WORDS = 3
# Least similarity in hundredths of the union.
SIMILARITY = 85
REGISTERS, BAND = 128, 4
# Rate of the exponential hash values, and base of the registers' scale.
RATE, BASE = 20.0, 1.001
# A pair is refuted if the wanted similarity is this much less likely than the best one (natural logarithm).
# A true link is lost in about one of ten million bands.
REFUTED = 14.0
# Largest groups that one task compares: sets by their sketches, and shingles of full sets.
SKETCH_TILE, SHINGLE_TILE = 16_384, 8_000_000

SKETCHED = "doc_id long, n_shingles long, high long, low long, sketch binary"
LINK = "a long, b long"


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text of fewer words is one shingle, one without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().dictionary_encode()
    hashes, real = word_hashes(words.dictionary), pc.binary_length(words.dictionary).to_numpy() > 0
    numbers = words.indices.to_numpy()
    kept = real[numbers]
    word = hashes[numbers[kept]]
    bounds = np.concatenate([[0], np.cumsum(kept)])[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def joined(word: np.ndarray, length: int) -> np.ndarray:
        shingle = np.zeros(max(len(word) - length + 1, 0), np.uint64)
        for k in range(length):
            shingle = mixed(shingle + word[k : k + len(shingle)] + np.uint64(k + 1))
        return shingle

    # Shingles that reach over the end of a text are left out below.
    whole = joined(word, shingle_words)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = end - start
        own = np.sort(whole[start : end - shingle_words + 1] if n >= shingle_words else joined(word[start:end], n) if n else word[:0])
        sets.append(own[np.append(True, own[1:] != own[:-1])] if n else own)
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes; those of an empty set are 0."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    factors = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(REGISTERS, np.uint64(0xFFFFFFFFFFFFFFFF))
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * factors).min(axis=0), out=least)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65_535).astype(np.uint16)


def log_likelihoods(more: np.ndarray, less: np.ndarray, share: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """The log-likelihood of each similarity for two sets, given their sizes and in how many registers each is ahead.

    ``share`` is the first set's part of both sizes together. A similarity that
    the sizes rule out has minus infinity.
    """
    ahead = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
    first, second = ahead(share - (1 - share) * similarity), ahead(1 - share - share * similarity)
    equal = np.maximum(1 - first - second, 1e-12)
    total = more * np.log(np.maximum(first, 1e-12)) + less * np.log(np.maximum(second, 1e-12)) + (REGISTERS - more - less) * np.log(equal)
    return np.where(similarity <= np.minimum(share / (1 - share), (1 - share) / share) + 1e-9, total, -np.inf)


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members, the first member of its connected part.

    ``near`` tells which of some members are linked to a given one. It is asked
    only about members that no link has reached yet.
    """
    part = np.full(n, -1)
    rest = np.arange(n)
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        part[first] = first
        reached = [first]
        while reached and len(rest):
            linked = near(reached.pop(), rest)
            part[rest[linked]] = first
            reached += rest[linked].tolist()
            rest = rest[~linked]
    return part


def _links(table: pa.Table, part: np.ndarray) -> pa.Table:
    node = table.column("node").to_numpy()
    linked = np.flatnonzero(part != np.arange(len(part)))
    return pa.table({"a": pa.array(node[part[linked]]), "b": pa.array(node[linked])})


def similar_sketches(table: pa.Table, similarity: int = SIMILARITY) -> pa.Table:
    """Links that connect the sets of a bucket whose sketches don't refute ``similarity``."""
    registers = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    size = table.column("n_shingles").to_numpy()
    wanted = similarity / 100
    grid = np.append(np.linspace(0, 1, 41), wanted)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        linked = 100 * np.minimum(size[others], size[i]) >= similarity * np.maximum(size[others], size[i])
        kept = others[linked]
        more, less = (registers[kept] < registers[i]).sum(axis=1), (registers[kept] > registers[i]).sum(axis=1)
        likely = log_likelihoods(more[:, None], less[:, None], (size[i] / (size[i] + size[kept]))[:, None], grid)
        best = likely.argmax(axis=1)
        linked[linked] = (grid[best] >= wanted) | (likely.max(axis=1) - likely[:, -1] <= REFUTED)
        return linked

    return _links(table, spread(len(size), near))


def similar_sets(table: pa.Table, similarity: int = SIMILARITY) -> pa.Table:
    """Links that connect the full sets with at least ``similarity`` hundredths of their union in common."""
    column = table.column("shingles").combine_chunks()
    shingles, bounds = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy().astype(np.int64)
    size = np.diff(bounds)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        linked = 100 * np.minimum(size[others], size[i]) >= similarity * np.maximum(size[others], size[i])
        own = shingles[bounds[i] : bounds[i + 1]]
        for k in np.flatnonzero(linked):
            other = shingles[bounds[others[k]] : bounds[others[k] + 1]]
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            common = int((own[at] == other).sum())
            linked[k] = 100 * common >= similarity * (len(own) + len(other) - common)
        return linked

    return _links(table, spread(len(size), near))


def _grouped_links(rows: DataFrame, key: str, size: Column, most: int, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The links that ``compare`` finds within the rows of each ``key``.

    A group whose ``size`` sums up to more than ``most`` is dealt out in tiles,
    and each pair of tiles is compared in a task of its own.
    """
    large = rows.groupBy(key).agg(F.sum(size).alias("total")).where(F.col("total") > most)
    large = large.select(key, F.ceil(F.col("total") * 2 / most).alias("n_tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("n_tiles"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_tiles") - 1),
                        lambda t: F.least(t, own) * F.col("n_tiles") + F.greatest(t, own))
    dealt = rows.join(large, key, "left").withColumn(
        "tiles", F.explode(F.when(F.col("n_tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)))
    return dealt.groupBy(key, "tiles").applyInArrow(compare, LINK)


def near_duplicate_sets(docs: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if the intersection of their shingle sets has at least
    ``similarity`` hundredths of the union's size. ``component_id`` is the smallest
    ``doc_id`` that links lead to, the own one included, and ``kept`` marks the
    document with that id. A missing text or one without words has no shingles
    and no links.

    Rows that repeat a ``doc_id`` are texts of one document, whose links add up. A row
    without ``doc_id`` gets the component of an equal set but never names or
    connects one; it is kept if no identified document has its set.
    """

    def summarise(batches):
        for batch in batches:
            for part in slices(batch, 1):
                sets = shingle_sets(part.column(1), shingle_words)
                digests = np.array([(s.sum(dtype=np.uint64), (s * s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                     pa.array([sketch(s).tobytes() for s in sets], pa.binary())], names=["doc_id", "n_shingles", "high", "low", "sketch"])

    def list_sets(batches):
        for batch in batches:
            for part in slices(batch, 2):
                sets = shingle_sets(part.column(2), shingle_words)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 names=["node", "root", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    marks = saved(texts.mapInArrow(summarise, SKETCHED), "set-sketches")
    same = ["high", "low", "n_shingles"]
    sets = marks.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
    sets = saved(sets, "distinct-sets")

    width = BAND * 2
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda b: F.xxhash64(b, F.substring("sketch", b * width + 1, F.lit(width))))
    banded = sets.select("node", F.explode(bands).alias("bucket"))
    # Buckets with the same members, such as those of an isolated pair, are compared once.
    members = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    shared = members.where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket")
    loose = banded.join(shared, "bucket").join(sets.select("node", "n_shingles", "sketch"), "node")
    loose_links = _grouped_links(loose, "bucket", F.lit(1), SKETCH_TILE, lambda t: similar_sketches(t, similarity))
    roots = component_roots(loose_links)

    grouped = saved(roots.union(roots.select("root", "root").distinct()), "loose-groups")
    full = texts.join(grouped, F.col("doc_id") == F.col("node")).select("node", "root", "text").mapInArrow(list_sets, "node long, root long, shingles array<long>")
    links = _grouped_links(saved(full, "full-sets"), "root", F.size("shingles"), SHINGLE_TILE, lambda t: similar_sets(t, similarity))
    # Texts that share a doc_id are one document: each of its sets links to its first one.
    repeated = marks.where("n_shingles > 0").join(sets.withColumnRenamed("node", "b"), same).where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    several = marks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and doc_id is not null").select(F.col("doc_id").alias("a"))
    found = component_roots(links.union(repeated.join(several, "a", "left_semi"))).withColumnRenamed("node", "_node")

    components = sets.join(found, F.col("node") == F.col("_node"), "left").select(*same, F.coalesce("root", "node").alias("component_id"))
    own = marks.select("doc_id", *same).join(components, same, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return own.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
