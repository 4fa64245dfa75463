"""Quality rules for documents, from counts and from labelled lines.

A linear-chain conditional random field tells content lines from boilerplate:
each line has a few features, neighbouring lines influence each other, and
Viterbi decoding finds the best labels of all lines together. A document is
kept if it passes the plain counts and enough of its characters are content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from statsilo.llm.common import add_columns

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a document's characters that must lie in content lines.
CONTENT_SHARE = 0.5
# Labelled documents that the line model learns from, and steps of its training.
TRAIN_DOCS = 1000
STEPS = 150
# Lines per training sequence; longer documents give several.
SEQUENCE = 50
BOILERPLATE, CONTENT = 0, 1
# Groups that words are dealt to by checksum; the model weighs each group.
WORD_GROUPS = 32
N_FEATURES = 11 + WORD_GROUPS
# Labelled documents that hold a line before it counts as boilerplate wherever it stands.
SHARED_DOCS = 3
PUNCTUATION = re.compile(r"[^\w\s]")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    data = (text or "").encode("utf-8")
    words = data.split()
    n_chars = len(b"".join(words).decode("utf-8"))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        end = 0
        for i, w in enumerate(windows):
            if counts[w] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), n_chars, n_symbols, len(lines) - len(set(lines)), repeated


def line_features(line: str) -> list[float]:
    """What the model sees of a line with at least one word, wherever it stands."""
    words, n = line.split(), len(line)
    signs = len(PUNCTUATION.findall(line))
    letters = sum(map(str.isalpha, line)) if not line.isascii() else len(re.findall("[A-Za-z]", line))
    groups = [0.0] * WORD_GROUPS
    for word in words:
        groups[crc32(word.encode()) % WORD_GROUPS] += 1 / len(words)
    return [1.0, min(len(words), 40) / 40, signs / n, sum(map(line.count, "#*$%&|<>")) / n, letters / n,
            float(line.isupper()), 1 - len(set(words)) / len(words), min(n / len(words), 20) / 20, float(line.rstrip()[-1:] in ".!?:;"), *groups]


def text_lines(text: str | None) -> list[str]:
    """The lines that have a word."""
    return [x for x in (text or "").split("\n") if x.strip()]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines that have a word; the last two features mark the first and the last line."""
    lines = text_lines(text)
    features = np.zeros((len(lines), N_FEATURES), np.float32)
    if lines:
        features[:, :-2] = [line_features(x) for x in lines]
        features[0, -2] = features[-1, -1] = 1
    return features, np.array([len(x) for x in lines], np.int64)


@dataclass
class LineModel:
    """Weights of a two-label chain: ``emit[label, feature]``, ``move[from, to]``."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a document's lines together (Viterbi)."""
        if not len(features):
            return np.zeros(0, int)
        (stay0, to1), (to0, stay1) = self.move.tolist()
        back, (a, b) = [], (0.0, 0.0)
        for n, (x, y) in enumerate((features @ self.emit.T).tolist()):
            if n:
                from0, from1 = b + to0 > a + stay0, b + stay1 > a + to1
                back.append((from0, from1))
                a, b = (b + to0 if from0 else a + stay0), (b + stay1 if from1 else a + to1)
            a, b = a + x, b + y
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1])

    @classmethod
    def learn(cls, sequences: list[np.ndarray], labels: list[Sequence[int]], steps: int = STEPS) -> LineModel:
        """Fit by gradient ascent on the likelihood of the labels, one for each line."""
        emit, move = np.zeros((2, N_FEATURES)), np.zeros((2, 2))
        if not sequences:
            return cls(np.array([[0.0] * N_FEATURES, [1.0] + [0.0] * (N_FEATURES - 1)]), move)
        longest = max(map(len, sequences))
        x, real = np.zeros((len(sequences), longest, N_FEATURES)), np.zeros((len(sequences), longest))
        y = np.zeros((len(sequences), longest, 2))
        for i, (s, of) in enumerate(zip(sequences, labels, strict=True)):
            x[i, : len(s)], real[i, : len(s)], y[i, : len(s)] = s, 1, np.eye(2)[of]
        most = (2 * y[..., CONTENT].sum(axis=1) >= real.sum(axis=1)).astype(int)
        weight = (1 / np.bincount(most, minlength=2).clip(1))[most] / 2  # sequences of mostly content and of mostly boilerplate count alike
        given = np.einsum("s,sly,slf->yf", weight, y, x)
        pairs = np.einsum("s,sli,slj->ij", weight, y[:, :-1], y[:, 1:])
        speed = [np.zeros_like(emit), np.zeros_like(move)]
        for _ in range(steps):
            score = x @ emit.T
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, axis=1) + score[:, t]
                ahead[:, t] = np.where(real[:, t, None] > 0, step, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(move + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
                behind[:, t] = np.where(real[:, t + 1, None] > 0, step, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            each = np.exp(ahead + behind - total[:, None, None]) * (real * weight[:, None])[..., None]
            both = np.exp(ahead[:, :-1, :, None] + move + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
            both = np.einsum("st,stij->ij", real[:, 1:] * weight[:, None], both)
            changes = given - np.einsum("sly,slf->yf", each, x) - 0.001 * emit, pairs - both - 0.01 * move
            for k, (part, change) in enumerate(zip((emit, move), changes, strict=True)):
                speed[k] = 0.9 * speed[k] + 0.3 * change
                part += speed[k]
        return cls(emit, move)


def learn_line_model(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> LineModel:
    """A line model from at most ``train_docs`` labelled documents, those with the smallest hash of their ``doc_id``.

    The lines of a document of quality 0 count as boilerplate. Those of quality
    1 count as content, but for lines that ``SHARED_DOCS`` of the chosen
    documents hold, such as licence notes. Without labels every line is content.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def described(texts):
        return [text_features(t)[0].tobytes() for t in texts], [[xxh3_64_intdigest(x.strip()) >> 1 for x in text_lines(t)] for t in texts]

    rows = add_columns(texts, ["text"], "features binary, keys array<long>", described, ["doc_id", "quality"]).toArrow().to_pylist()
    holders = Counter(key for _, key in {(r["doc_id"], key) for r in rows for key in r["keys"]})
    sequences, of = [], []
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["features"])):
        lines = np.frombuffer(row["features"], np.float32).reshape(-1, N_FEATURES)
        kinds = [CONTENT if row["quality"] and holders[key] < SHARED_DOCS else BOILERPLATE for key in row["keys"]]
        for i in range(0, len(lines), SEQUENCE):
            sequences.append(lines[i : i + SEQUENCE])
            of.append(kinds[i : i + SEQUENCE])
    return LineModel.learn(sequences, of)


def judge_quality(docs: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE) -> DataFrame:
    """``docs`` with the counts of each whole ``text``, ``base_failed``, ``content_share`` and ``kept``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in three-word windows found more than once. A
    document fails the plain rules with fewer than 50 words or if more than half
    are repeated; else its content share decides. A missing or empty text has
    zero counts and fails. Every row is judged by itself; columns of the added
    names are replaced.
    """
    def judged(texts):
        rows = []
        for text in texts:
            n_words, *counts = text_counts(text)
            failed = n_words < MIN_WORDS or 100 * counts[-1] > MAX_REPEATED_PERCENT * n_words
            features, lengths = text_features(text)
            share = float(lengths[model.decode(features) == CONTENT].sum() / max(lengths.sum(), 1))
            rows.append((n_words, *counts, failed, share, not failed and share >= content_share))
        return [list(c) for c in zip(*rows, strict=True)]

    return add_columns(docs, ["text"], "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                       "base_failed boolean, content_share double, kept boolean", judged)
