"""Language identification by character models with Kneser-Ney smoothing.

Each language has an interpolated Kneser-Ney model of the letters of its
words. The n-grams of all languages share one sorted array of hashes per order,
beside which lie the finished log-probabilities of every language, so a single
lookup serves all. A text has the language of lowest cross-entropy per letter.
It is rejected if even that is far above what held-back texts of the language
need.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsilo.llm.common import add_columns, distinct_words, same_columns, sums_by_text

ORDER = 4
DISCOUNT = 0.75
# Labelled documents per language that a model learns from; one in five of them calibrates the rejection.
TRAIN_DOCS = 400
CALIBRATION = 5
# A text is rejected this many standard deviations (each taken as 0.15 at least) above the mean
# cross-entropy of its language; a short text may differ by SHORT / sqrt(letters) more.
REJECT_AT, LEAST_DEVIATION, SHORT = 8.0, 0.15, 4.0
# Letters beyond which a longer text makes the score no surer.
SURE_LETTERS = 30
UNKNOWN = "und"
# Words whose n-grams are looked up at the same time (about 1 kB each).
COSTED = 30_000
# Fractions, superscripts, Roman numeral signs and the like count as word characters but aren't letters.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{re.escape(NUMERALS)}]+")
# Parts in which a language's documents are ranked before the first of all parts are.
RANK_PARTS = 32


def letter_runs(word: str) -> str:
    """The letters of a word in lower case; other characters separate runs, joined by one blank."""
    lower = word.lower()
    return lower if lower.isalpha() else " ".join(LETTERS.findall(lower))


def chained(codes: np.ndarray, at: np.ndarray, first: int, last: int, seed: int) -> np.ndarray:
    """Hashes of the letters from ``first`` to ``last`` places before each position."""
    mixed = np.full(len(at), seed, np.uint64)
    for back in range(first, last - 1, -1):
        mixed = (mixed ^ codes[at - back]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def gram_hashes(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """N-grams and their contexts (hashes, for the orders 1 to ``ORDER``) at each letter and run end, and each one's word number."""
    pad = " " * (ORDER - 1)
    padded = [f"{pad}{w.replace(' ', ' ' + pad)} " if w else "" for w in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(padded)), np.fromiter(map(len, padded), np.int64, len(padded)))
    letter = codes != 32
    at = np.flatnonzero(letter | np.concatenate([[False], letter[:-1]]))
    orders = range(1, ORDER + 1)
    return [chained(codes, at, n - 1, 0, n) for n in orders], [chained(codes, at, n - 1, 1, n) for n in orders], owner[at]


def place(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where hashes stand in a sorted table that isn't empty, and whether they do."""
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


@dataclass
class LetterModels:
    """Per order: sorted n-gram hashes with log-probabilities, sorted context hashes with back-off weights; columns are languages."""

    languages: list[str]
    grams: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    back_offs: list[np.ndarray]
    floor: float
    limits: np.ndarray

    @classmethod
    def learn(cls, texts: dict[str, list[str]], floor: float | None = None) -> LetterModels:
        """Interpolated Kneser-Ney models of the texts of each language.

        ``floor`` is the log-probability of a letter that no text has; by default
        it follows from the number of different letters.
        """
        languages = sorted(texts)
        if not languages:
            return cls([], [], [], [], [], 0.0, np.zeros(0))
        # Each different run of letters is cut into n-grams once and counts as often as it occurs.
        runs = [Counter(run for text in texts[x] for run in LETTERS.findall(text.lower())) for x in languages]
        grams, contexts, run = gram_hashes([w for found in runs for w in found])
        n = len(languages)
        language = np.repeat(np.arange(n), [len(found) for found in runs])[run]
        times = np.array([k for found in runs for k in found.values()])[run]
        tables = [np.unique(g, return_index=True, return_inverse=True) for g in grams]
        places = [np.unique(c, return_inverse=True) for c in contexts]
        counts = [np.zeros((len(t[0]), n)) for t in tables]
        np.add.at(counts[-1], (tables[-1][2], language), times)
        for k in range(ORDER - 2, -1, -1):  # lower orders count the different letters before an n-gram
            np.add.at(counts[k], tables[k][2][tables[k + 1][1]], counts[k + 1] > 0)
        floor = -float(np.log(len(tables[0][0]) + 1)) if floor is None else floor
        lower: np.ndarray | float = np.exp(floor)
        log_probs, back_offs = [], []
        for k, (_, first, _) in enumerate(tables):
            context = places[k][1][first]
            total, kinds = np.zeros((len(places[k][0]), n)), np.zeros((len(places[k][0]), n))
            np.add.at(total, context, counts[k])
            np.add.at(kinds, context, counts[k] > 0)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            if k:
                lower = probs[tables[k - 1][2][first]]
            probs = np.maximum(counts[k] - DISCOUNT, 0) / np.maximum(total, 1)[context] + weight[context] * lower
            log_probs.append(np.log(probs).astype(np.float32))
            back_offs.append(np.log(weight).astype(np.float32))
        return cls(languages, [t[0] for t in tables], log_probs, [p[0] for p in places], back_offs, floor, np.full(n, np.inf))

    def costs(self, words: list[str]) -> np.ndarray:
        """Per word: the negative log-probability in each language, and in the last column the predicted letters."""
        grams, contexts, owner = gram_hashes([letter_runs(w) for w in words])
        logs, rest = np.zeros((len(owner), len(self.languages)), np.float32), np.arange(len(owner))
        for k in range(ORDER - 1, -1, -1):
            at, found = place(self.grams[k], grams[k][rest])
            logs[rest[found]] += self.log_probs[k][at[found]]
            rest = rest[~found]
            at, found = place(self.contexts[k], contexts[k][rest])
            logs[rest[found]] += self.back_offs[k][at[found]]
        logs[rest] += self.floor
        out = np.zeros((len(words), len(self.languages) + 1))
        ends = np.searchsorted(owner, np.arange(len(words) + 1))
        out[:, :-1] = -sums_by_text(logs.astype(np.float64), ends)
        out[:, -1] = np.diff(ends)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the cross-entropy per letter in each language, and the number of letters."""
        words, codes, bounds = distinct_words(texts)
        costs = np.concatenate([self.costs(words[i : i + COSTED]) for i in range(0, len(words), COSTED)] or [np.zeros((0, len(self.languages) + 1))])
        sums = sums_by_text(costs[codes], bounds)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]


def learn_languages(docs: DataFrame, train_docs: int = TRAIN_DOCS, max_chars: int = 20_000) -> LetterModels:
    """Models from a bounded sample of the rows of ``docs`` that have a ``lang``.

    Per language, the ``train_docs`` documents with the smallest hash of their
    ``doc_id`` are taken, of longer ones the ``max_chars`` characters in the
    middle, so the sample has at most ``train_docs * max_chars`` characters per
    language. A language with too few documents to hold some back is calibrated
    by leaving out one at a time; its limit never exceeds the cost of letters
    that no language has.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    start = F.greatest(F.lit(0), ((F.length("text") - max_chars) / 2).cast("int")) + 1
    excerpt = F.col("text").substr(start, F.lit(max_chars)).alias("text")
    order = [F.xxhash64("doc_id"), "doc_id"]
    part = known.select("doc_id", "lang", F.pmod("doc_id", F.lit(RANK_PARTS)).alias("part"))
    first = part.withColumn("nth", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("nth") <= train_docs)
    chosen = first.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("nth") <= train_docs).drop("part")
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "nth", excerpt).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["lang"], r["nth"], r["text"]))
    texts: dict[str, list[str]] = {}
    for r in rows:
        if LETTERS.search(r["text"]):
            texts.setdefault(r["lang"], []).append(r["text"])
    few = {x for x, known in texts.items() if len(known) < 2 * CALIBRATION}
    models = LetterModels.learn({x: known if x in few else [t for i, t in enumerate(known, 1) if i % CALIBRATION] for x, known in texts.items()})
    for i, language in enumerate(models.languages):
        if language in few:
            models.limits[i] = min(rejection_limit(left_out_entropies(texts[language], models.floor)), -models.floor)
        else:
            models.limits[i] = rejection_limit(models.entropies(pa.array(texts[language][CALIBRATION - 1 :: CALIBRATION]))[0][:, i])
    return models


def rejection_limit(own: np.ndarray) -> float:
    """The cross-entropy above which a text is rejected, from those of a language's own texts; infinite without any."""
    return own.mean() + REJECT_AT * max(own.std(), LEAST_DEVIATION) if len(own) else np.inf


def left_out_entropies(texts: list[str], floor: float) -> np.ndarray:
    """The cross-entropy of each text in a model of the others, for languages with too few texts to hold any back.

    A single text is taken as two, of every other word; one word alone gives no value.
    """
    if len(texts) == 1:
        runs = LETTERS.findall(texts[0])
        texts = [" ".join(half) for half in (runs[::2], runs[1::2]) if half]
    if len(texts) == 1:
        return np.zeros(0)
    models = (LetterModels.learn({"": texts[:i] + texts[i + 1 :]}, floor) for i in range(len(texts)))
    return np.array([m.entropies(pa.array([text]))[0][0, 0] for m, text in zip(models, texts, strict=True)])


def identify_language(docs: DataFrame, models: LetterModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted`` for each whole ``text``.

    ``lang_pred`` is the language with the lowest cross-entropy per letter (the
    first by name in a tie), or ``und`` for a text without letters; ``score``
    is its share among all languages, nearer to 1 the clearer it wins. A text
    is accepted unless it has no letters or fits its language far worse than
    the texts that calibrated the models. Only ``text`` is looked at; columns of
    the added names are replaced. Without any learned language all is ``und``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def identified(texts: pa.Array):
        models = sent.value
        if not models.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        entropy, letters = models.entropies(texts)
        best = entropy.argmin(axis=1) if len(entropy) else np.zeros(0, int)
        least = entropy[np.arange(len(best)), best]
        share = 1 / np.exp((least[:, None] - entropy) * np.minimum(letters, SURE_LETTERS)[:, None]).sum(axis=1)
        named = letters > 0
        return ([models.languages[b] if ok else UNKNOWN for b, ok in zip(best, named, strict=True)], pa.array(np.where(named, share, 0.0)),
                pa.array(named & (least <= models.limits[best] + SHORT / np.sqrt(np.maximum(letters, 1)))))

    return add_columns(docs, ["text"], "lang_pred string, score double, accepted boolean", identified, arrow=True)


def drop_unidentified(docs: DataFrame, models: LetterModels) -> DataFrame:
    """``docs`` without the documents whose text fits no learned language."""
    return same_columns(docs, lambda d: identify_language(d, models).where("accepted"), ["text"])
