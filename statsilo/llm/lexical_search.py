"""Ranked lexical search of all documents for a set of queries, with exact scores.

Documents are indexed in blocks: for each query term, the documents of the block
that hold it and how often. Every block is then searched term at a time, rarest
term first. A document gets an accumulator when a term first finds it; as soon
as the terms still to come can't lift a new document to the score that the
``top``-th best has already, no more accumulators are made, and the remaining terms only
update those that exist. Each task keeps its best documents per query, so that
score rises from block to block, and the best of all tasks are the result.
Queries are taken in blocks of ``BLOCK_CHARS`` characters, so many queries cost
more passes over the documents, not more memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsilo.llm.common import distinct_words, saved, slices

TOP = 20
BLOCK_CHARS = 1_000_000
# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z changes case.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
# Parts in which a query's documents are ranked before the best of all parts are.
RANK_PARTS = 32

INDEX = "doc_id array<long>, n_terms array<long>, term array<int>, document array<int>, occurrences array<int>"


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order; a missing text has none."""
    return [t.decode("utf-8") for t in (text or "").encode("utf-8").translate(TERM_BYTES).split()]


def query_blocks(queries: DataFrame, block_chars: int) -> Iterator[dict[str, Counter]]:
    """The terms of each query with their repeats, in blocks of about ``block_chars`` characters."""
    block: dict[str, Counter] = {}
    size = 0
    for item_id, text in queries.select("item_id", "text").where("item_id is not null").toLocalIterator():
        block.setdefault(item_id, Counter()).update(terms_of(text))
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _index(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per block of documents: their ids and lengths, and the places of the vocabulary's terms, sorted by term."""
    known = pa.array(vocabulary, pa.string())
    for batch in batches:
        for part in slices(batch, 1):
            texts = pa.array([(t or "").encode("utf-8").translate(TERM_BYTES) for t in part.column(1).to_pylist()], pa.binary()).cast(pa.string())
            words, numbers, bounds = distinct_words(texts)
            term = pc.fill_null(pc.index_in(pa.array(words, pa.string()), value_set=known), -1).to_numpy(zero_copy_only=False)
            real = np.concatenate([[0], np.cumsum(np.array([w != "" for w in words], bool)[numbers])])
            document = np.repeat(np.arange(len(texts)), np.diff(bounds))
            pairs = term[numbers].astype(np.int64) * len(texts) + document
            found, times = np.unique(pairs[pairs >= 0], return_counts=True)
            held, at = np.divmod(found, len(texts))
            columns = [part.column(0).to_numpy(zero_copy_only=False), real[bounds[1:]] - real[bounds[:-1]], held, at, times]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c], pa.list_(t)) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()), strict=True)],
                names=["doc_id", "n_terms", "term", "document", "occurrences"])


def search_block(weighted: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray]], n_documents: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block with their full scores, all that may be among the ``top`` best with ``least`` or more.

    ``weighted`` has ``(term, factor)``, rarest first; ``postings`` the documents
    of each term and what one occurrence in the query adds to their scores.
    """
    lists = [(postings[t][0], postings[t][1] * factor) for t, factor in weighted if t in postings]
    rest = np.cumsum([int(added.max()) for _, added in reversed(lists)])[::-1].tolist()
    scores = np.zeros(n_documents, np.int64)
    known = np.zeros(n_documents, bool)
    creating = True
    for (documents, added), bound in zip(lists, rest, strict=True):
        if creating:
            partial = scores[known]
            if len(partial) >= top:
                least = max(least, int(np.partition(partial, -top)[-top]))
            creating = bound >= least  # a new document may still tie
        if not creating:
            survives = known[documents]
            documents, added = documents[survives], added[survives]
        scores[documents] += added
        known[documents] = True
    found = np.flatnonzero(known & (scores >= max(least, 1)))
    return found, scores[found]


def _search(batches: Iterator[pa.RecordBatch], queries: dict, weights: list[tuple[int, int]], n_documents: int, n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` best documents of this task's blocks for each query."""
    order = {q: sorted(((t, n * weights[t][1]) for t, n in terms), key=lambda x: (weights[x[0]][0], x[0])) for q, terms in queries.items()}
    best: dict[str, list[tuple[int, int]]] = {q: [] for q in queries}
    for batch in batches:
        for row in range(batch.num_rows):
            ids, lengths, term, document, times = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
            norm = np.array([75 + 25 * n * n_documents // n_terms for n in lengths.tolist()], np.int64)
            saturated = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * norm[document])
            present, starts = np.unique(term, return_index=True)
            parts = zip(present.tolist(), np.split(document, starts[1:]), np.split(saturated, starts[1:]), strict=True) if len(present) else ()
            postings = {t: (d, s) for t, d, s in parts}
            for query, weighted in order.items():
                held = best[query]
                least = -held[-1][0] if len(held) == top else 0
                found, scores = search_block(weighted, postings, len(ids), top, least)
                if len(found):
                    best[query] = nsmallest(top, [*held, *zip((-scores).tolist(), ids[found].tolist(), strict=True)])
    rows = [(q, i, -s) for q, held in best.items() for s, i in held]
    item, doc, score = zip(*rows, strict=True) if rows else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], names=["item_id", "doc_id", "score"])


def _ranked(scores: DataFrame, top: int) -> DataFrame:
    """The ``top`` best rows of each query with their rank, chosen within parts of the rows first."""
    order = [F.desc("score"), "doc_id"]
    part = scores.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS)))
    first = part.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = first.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for each query.

    With N documents that have terms, L terms in all of them, n in a document
    and df documents that hold a term, each term of the query, repeats included,
    adds ``w * (10**9 * tf div (1000 * tf + 12 * m))`` to a document that holds it
    tf times, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 75 + 25nN div L``.
    Documents with equal scores rank by ``doc_id``; those with a score of 0 are left out.

    Rows of ``docs`` without ``doc_id`` are left out altogether; rows that repeat
    one are documents of their own. Queries without ``item_id`` are ignored, and
    texts that share one are one query. A missing text has no terms. An empty
    table on either side gives no rows.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    asked = queries.where("item_id is not null").groupBy("item_id").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    item_type = queries.schema["item_id"].dataType.simpleString()
    results = []
    for block in query_blocks(asked, block_chars):
        vocabulary = sorted(set().union(*block.values()))
        index = saved(texts.mapInArrow(lambda b, v=vocabulary: _index(b, v), INDEX), "term-index")
        sizes = index.select(F.size(F.filter("n_terms", lambda n: n > 0)).cast("long").alias("n"),
                             F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, n: a + n).alias("l"))
        n_documents, n_terms = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()
        if not n_documents:
            continue
        held = index.select(F.explode("term").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        df = dict(held.toLocalIterator())  # one row for each term of the block's queries at most
        weights = [(df.get(t, 0), math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df.get(t, 0) + 1)))) for t in range(len(vocabulary))]
        place = {t: i for i, t in enumerate(vocabulary)}
        numbered = {q: [(place[t], n) for t, n in terms.items()] for q, terms in block.items()}
        best = index.mapInArrow(lambda b, q=numbered, w=weights, n=n_documents, m=n_terms: _search(b, q, w, n, m, top),
                                f"item_id {item_type}, doc_id long, score long")
        results.append(_ranked(best, top))
    return reduce(DataFrame.union, results) if results else docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
