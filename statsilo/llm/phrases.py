"""Phrases whose words occur together far more often than apart, by relational mining.

Every word that a frequent phrase may hold is a row ``(part, at, longest, nth, word)``:
the part of the texts, the place there, the most words of a frequent phrase that
may begin there and that may end there, and the word's number. These rows are persisted in buckets by
part. Merge-joining them with themselves at adjacent places gives the phrases
that begin at each place, a word longer with each join; those are grouped and
counted. The joins move no rows between machines, since both sides lie in the
same buckets, and neither does writing the rows, since a part lies in one task.

Which phrases may be frequent is found beforehand: phrases are counted by groups
of their hashes, and a group's count bounds that of each phrase in it (Park, Chen
and Yu, 1995). There are so many groups that rare phrases don't add up to a
frequent one in large collections either, and only those that occur are sent. A
phrase can't be frequent unless the two phrases that it overlaps are, so longer
phrases are counted only where all their word pairs may be frequent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsilo.llm.common import mixed, saved, slices, word_hashes
from statsilo.session import new_work_dir

MOST_WORDS = 5
LEAST_COUNT = 100
TOP = 2000
# What ends a piece becomes a line end, what separates words a blank, and A-Z lower case.
FOLD = bytes(10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
# Phrases fall into 2 ** GROUP_BITS groups by hash, counted in GROUP_PARTS parts of GROUPS each.
GROUP_BITS = 30
GROUP_PARTS = 128
GROUPS = 2**GROUP_BITS // GROUP_PARTS
# Neighbouring groups that share a bit in the table of frequent ones, which so has a fixed size of 16 MB.
SHARED = 8
# Phrases that a task sorts into groups at the same time, at least.
GROUPED = 1 << 21
# Parts in which a language's phrases are ranked before the best of all parts are.
RANK_PARTS = 32
# Joins whose sides are both dealt out by a part of the join's columns need no exchange without this.
ALL_JOIN_COLUMNS = "spark.sql.requireAllClusterKeysForCoPartition"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds within the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class _Words:
    """The words of some texts in order, each with its piece and its number.

    Equal words of different languages are different words. A word's number is
    a 64-bit hash of it and its language.
    """

    def __init__(self, langs: list[str], texts: list[str]):
        folded = b"\n" + "\n".join(texts).encode("utf-8").translate(FOLD) + b"\n"
        characters = np.frombuffer(folded, np.uint8)
        ends = characters == 10
        apart = ends | (characters == 32)
        starts = np.flatnonzero(apart[:-1] & ~apart[1:]) + 1
        self.piece = np.cumsum(ends, dtype=np.int32)[starts]
        words = pc.ascii_split_whitespace(pa.array([folded], pa.large_binary()).cast(pa.large_string())).flatten()
        words = words.filter(pc.not_equal(words, "")).dictionary_encode()
        self.dictionary, self.lang_names = words.dictionary, sorted(set(langs))
        bounds = np.cumsum([0, *(len(t.encode("utf-8")) + 1 for t in texts)])
        lang = np.repeat([self.lang_names.index(x) for x in langs], np.diff(np.searchsorted(starts, bounds + 1)))
        self.code = lang * len(self.dictionary) + words.indices.to_numpy()
        own = np.array([xxhash.xxh64_intdigest(x.encode()) for x in self.lang_names], np.uint64)
        self.numbers = mixed((word_hashes(self.dictionary) ^ own[:, None]).ravel()).view(np.int64)

    def phrases(self, most_words: int, often: np.ndarray | None, looked_up: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the group of the phrase that begins at each word, and whether that phrase may be frequent.

        Phrases of up to ``looked_up`` words are looked up in the table ``often``.
        """
        number = self.numbers[self.code].view(np.uint64)
        phrase, possible = number, np.ones(len(number), bool)
        for length in range(1, most_words + 1):
            if length > 1:
                phrase = mixed(phrase[:-1] * np.uint64(3) + number[length - 1 :])
                possible = possible[:-1] & possible[1:] & (self.piece[: len(phrase)] == self.piece[length - 1 :])
            group = _group(phrase)
            if length <= looked_up:
                possible = possible & _is_often(often, group)
            yield group, possible


def _group(phrase: np.ndarray) -> np.ndarray:
    return (phrase.view(np.uint64) >> np.uint64(64 - GROUP_BITS)).astype(np.uint32)


def _is_often(often: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the groups' bits are set in a table of frequent groups."""
    bit = group // np.uint32(SHARED)
    return (often[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _count_groups(batches: Iterator[pa.RecordBatch], lengths: range, least_count: int, often: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How often each group of phrases of some ``lengths`` occurs, up to ``least_count``, by part of the groups.

    A part's groups are in order: ``low`` has their lower 16 bits and ``high``
    how many there are for each value of the bits above.
    """

    def counted(groups: list[np.ndarray]) -> pa.RecordBatch:
        every = np.sort(np.concatenate(groups))
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
        group, counts = every[first], np.minimum(np.diff(first, append=len(every)), least_count)
        counts = counts.astype(np.min_scalar_type(2 * least_count))
        high = np.bincount(group >> 16, minlength=1 << (GROUP_BITS - 16)).astype(np.uint32).reshape(GROUP_PARTS, -1)
        ends = np.cumsum(high.sum(axis=1, dtype=np.int64))
        rows = [(i, high[i].tobytes(), group[end - n : end].astype(np.uint16).tobytes(), counts[end - n : end].tobytes())
                for i, (end, n) in enumerate(zip(ends, np.diff(ends, prepend=0), strict=True)) if n]
        types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "high", "low", "counts"])

    waiting: list[np.ndarray] = []
    for batch in batches:
        for part in slices(batch, 1):
            found = _Words(*(c.to_pylist() for c in part.columns)).phrases(lengths[-1], often, lengths[0] - 1)
            waiting += [group[possible] for length, (group, possible) in enumerate(found, 1) if length in lengths]
            if sum(map(len, waiting)) >= GROUPED:
                yield counted(waiting)
                waiting = []
    if waiting:
        yield counted(waiting)


def _frequent_groups(texts: DataFrame, lengths: range, least_count: int, often: Broadcast | None = None) -> np.ndarray:
    """A bit table of the groups of phrases of some ``lengths`` that occur ``least_count`` times or more."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(2 * least_count)
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, high, low, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sizes = np.frombuffer(high, np.uint32)
                group = np.repeat(np.arange(len(sizes)) << 16, sizes) | np.frombuffer(low, np.uint16)
                total = sums.setdefault(part, np.zeros(GROUPS, kind))
                total[group] = np.minimum(total[group] + np.frombuffer(counts, kind), least_count)
        for part, total in sums.items():
            bits = np.zeros(GROUPS // SHARED, bool)
            bits[np.flatnonzero(total >= least_count) // SHARED] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
                                             names=["part", "often"])

    counted = texts.mapInArrow(lambda b: _count_groups(b, lengths, least_count, often and often.value), "part int, high binary, low binary, counts binary")
    table = np.zeros((GROUP_PARTS, GROUPS // SHARED // 8), np.uint8)
    for part, bits in counted.repartition(GROUP_PARTS, "part").mapInArrow(add, "part int, often binary").collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _place_words(batches: Iterator[pa.RecordBatch], often: np.ndarray, most_words: int) -> Iterator[pa.RecordBatch]:
    """``(part, at, longest, nth, word)`` for every word that a frequent phrase of two words or more may hold.

    Rows without a place count words within the part: ``a`` has the occurrences
    of a ``word`` of ``lang`` that may be frequent, spelled ``name``, and without
    a word those of all words of ``lang``.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, 1):
            found = _Words(*(c.to_pylist() for c in part.columns))
            longest, nth = np.zeros((2, len(found.code)), np.int32)
            for length, (_, possible) in enumerate(found.phrases(most_words, often, most_words), 1):
                longest[: len(possible)] += possible
                nth[length - 1 :][possible] = length
            kept = np.flatnonzero((longest > 1) | (nth > 1))
            counts = np.bincount(found.code, minlength=len(found.numbers))
            used = np.flatnonzero((counts > 0) & _is_often(often, _group(found.numbers)))
            lang, word = np.divmod(used, max(len(found.dictionary), 1))
            totals = counts.reshape(len(found.lang_names), -1).sum(axis=1)
            none, rest = len(kept), len(used) + len(totals)
            lang = np.append(lang, np.arange(len(totals)))
            columns = [
                [np.full(none + rest, number)],
                [kept.astype(np.int32), pa.nulls(rest, pa.int32())],
                [longest[kept], pa.nulls(rest, pa.int32())],
                [nth[kept], pa.nulls(rest, pa.int32())],
                [found.numbers[found.code[kept]], found.numbers[used], pa.nulls(len(totals), pa.int64())],
                [pa.nulls(none, pa.string()), pa.array(found.lang_names).take(pa.array(lang))],
                [pa.nulls(none, pa.string()), found.dictionary.take(pa.array(word)).cast(pa.string()), pa.nulls(len(totals), pa.string())],
                [pa.nulls(none, pa.int64()), counts[used], totals],
            ]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in c]) for c in columns],
                                             names=["part", "at", "longest", "nth", "word", "lang", "name", "a"])
            number += 1


@contextmanager
def _in_buckets(rows: DataFrame) -> Iterator[DataFrame]:
    """The placed words, persisted as a table in buckets by part that has a name within the block."""
    spark, name = rows.sparkSession, f"phrase_occurrences_{uuid.uuid4().hex}"
    try:
        (rows.write.format("parquet").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").sortBy("part", "at")
         .option("path", f"{new_work_dir(spark, 'phrases')}/words").option("compression", "zstd").saveAsTable(name))
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _count_phrases(words: DataFrame, most_words: int) -> DataFrame:
    """The longest phrases that may be frequent at each place, as ``numbers`` of their words, with their occurrences ``a``."""
    found = words.where("longest > 1").select("part", "at", "longest", F.col("word").alias("word_1"))
    for length in range(2, most_words + 1):
        following = words.where(F.col("nth") >= length).select("part", (F.col("at") - (length - 1)).alias("at"), F.col("word").alias(f"word_{length}"))
        found = found.hint("merge").join(following, ["part", "at"], "left")
    names = [f"word_{i}" for i in range(1, most_words + 1)]
    ended = [F.when(F.col("longest") >= i, F.col(c)).alias(c) for i, c in enumerate(names, 1)]
    counted = found.select("longest", *ended).groupBy("longest", *names).agg(F.count(F.lit(1)).alias("a"))
    return counted.select(F.slice(F.array(*names), F.lit(1), F.col("longest")).alias("numbers"), "a")


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """The phrases that occur ``least_count`` times or more in a language, and the languages' word counts.

    The first table has ``lang``, ``words`` (1 to ``most_words``) and ``a`` (the
    occurrences), the second ``lang`` and ``n``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = spark.sparkContext.broadcast(_frequent_groups(texts, range(1, 3), least_count))
    often = short
    if most_words > 2:
        often = spark.sparkContext.broadcast(short.value | _frequent_groups(texts, range(3, most_words + 1), least_count, short))
    placed = texts.mapInArrow(lambda b: _place_words(b, often.value, most_words),
                              "part long, at int, longest int, nth int, word long, lang string, name string, a long")
    with _setting(spark, ALL_JOIN_COLUMNS, "false"), _in_buckets(placed) as words:
        counted = saved(words.where("at is null").groupBy("lang", "name", "word").agg(F.sum("a").alias("a"))
                        .where(F.col("word").isNull() | (F.col("a") >= least_count)), "word-counts")
        longest = saved(_count_phrases(words.where("at is not null"), most_words), "longest-phrases")
    known = counted.where("word is not null").select("lang", F.col("name").alias("word"), F.col("word").alias("number"), "a")
    # A phrase occurs wherever a longer one begins with it.
    begun = longest.select(F.explode(F.sequence(F.lit(2), F.size("numbers"))).alias("length"), "numbers", "a")
    longer = begun.groupBy(F.slice("numbers", F.lit(1), F.col("length")).alias("numbers")).agg(F.sum("a").alias("a")).where(F.col("a") >= least_count)
    spelled = longer.select("numbers", "a", F.posexplode("numbers").alias("at", "number")).join(known.select("number", "lang", "word"), "number")
    phrases = spelled.groupBy("numbers", "a", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).getField("word").alias("words"))
    found = saved(known.select("lang", F.array("word").alias("words"), "a").union(phrases.select("lang", "words", "a")), "frequent-phrases")
    return found, counted.where("word is null and a > 0").select("lang", F.col("a").alias("n"))


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    Texts are cut into pieces at punctuation and line ends; phrases are 2 to
    ``most_words`` consecutive words of a piece, A-Z in lower case, that occur at
    least ``least_count`` times in their language. Cutting a phrase in two gives
    the counts ``l`` and ``r`` of its parts and ``floor(1000 * a * n / (l * r))``
    with its own count ``a`` and the language's words ``n``; ``score`` is the
    lowest of all cuts, the earliest at ties. A phrase that never occurs outside
    one longer frequent phrase is left out. ``rank`` counts from 1 by ``score``
    and ``a`` descending, then by ``phrase``.

    Documents without a language count as ``und``, missing texts as empty; ids
    and other columns aren't used, so repeated rows count each time. No frequent
    phrase gives an empty table.
    """
    known, totals = frequent_phrases(docs.select("lang", "text"), most_words, least_count)
    phrases = known.where(F.size("words") > 1)
    shorter = F.size("words") - 1
    within = phrases.select("lang", F.explode(F.array(F.slice("words", F.lit(1), shorter), F.slice("words", F.lit(2), shorter))).alias("words"), F.col("a").alias("longer"))
    most = within.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    candidates = phrases.join(most, ["lang", "words"], "left").where("longer is null or longer < a")

    counts = known.select("lang", F.array_join("words", " ").alias("part"), F.col("a").alias("of_part"))
    cuts = candidates.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    parts = cuts.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
                        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    left = counts.toDF("lang", "left", "l")
    right = counts.toDF("lang", "right", "r")
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    # Products of three counts may pass 64 bits; decimals of 38 digits keep them exact.
    score = F.expr("(cast(1000 * cast(a as decimal(19)) as decimal(38)) * n) div (cast(l as decimal(19)) * r)")
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = lowest.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = first.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
