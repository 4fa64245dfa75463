"""Token counts without tokens: a word-level BPE tokenizer as a finite-state transducer.

The transducer reads a word letter by letter, and every transition states how
many tokens the word's beginning has gained (or lost). A state holds what can
still matter: for each place where a longer piece may have begun, the letters
since then, the piece before it and the tokens gained since. States and
transitions are compiled when a word first needs them. White space resets the
transducer, so the state map of a whole word is constant; maps of consecutive
words compose by adding counts, and one prefix sum over a batch of texts gives
the counts of all its texts. Words of any script are read as bytes.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statsilo.llm.common import add_columns, distinct_words, sums_by_text
from statsilo.llm.merges import Neighbours
from statsilo.llm.word_pieces import spelled, word_pieces

# States and remembered words at which a worker starts afresh (about 1 kB and 150 bytes each).
MAX_STATES = 100_000
MAX_WORDS = 500_000
LIMIT = 2048


class State(dict):
    """Transitions by symbol: ``(next state, tokens gained)``."""

    def __init__(self, open_pieces: tuple):
        super().__init__()
        self.open_pieces = open_pieces


class CountingTransducer:
    """Counts the tokens of single words for the merge rules of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.pieces = set(model["vocab"])
        self.end = model.get("end_of_word_suffix") or ""
        self.begun = {p[:i] for p in self.pieces for i in range(1, len(p))}
        ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.neighbours = Neighbours(self.symbols, lambda a, b: ranks.get((a, b)))
        self.restart()

    def restart(self) -> None:
        self.start = State((("", "", 0),))
        self.states = {self.start.open_pieces: self.start}

    def symbols(self, piece: str) -> list[str]:
        if self.end and piece.endswith(self.end):
            letters = piece[: -len(self.end)]
            return [*letters[:-1], letters[-1] + self.end]
        return list(piece)

    def compiled(self, state: State, symbol: str) -> tuple[State | None, int]:
        """The transition of ``state`` for ``symbol``; the last symbol of a word leads nowhere."""
        last = gained = None
        for since, before, tokens in state.open_pieces:
            piece = since + symbol
            if piece in self.pieces and self.neighbours.fit(before, piece):
                last, gained = piece, tokens + 1
                break
        if last is None:
            raise ValueError(f"the vocabulary lacks {symbol!r}")
        if len(symbol) > 1:
            state[symbol] = None, gained
            return state[symbol]
        still = tuple((s + symbol, b, n - gained) for s, b, n in state.open_pieces if s + symbol in self.begun)
        key = (*still, ("", last, 0))
        following = self.states.get(key)
        if following is None:
            following = self.states[key] = State(key)
        state[symbol] = following, gained
        return state[symbol]

    def count(self, word: str) -> int:
        """Tokens of a word in the letters of the vocabulary."""
        if len(self.states) >= MAX_STATES:
            self.restart()
        state, total = self.start, 0
        for letter in word[:-1]:
            step = state.get(letter) or self.compiled(state, letter)
            state = step[0]
            total += step[1]
        last = word[-1] + self.end
        return total + (state.get(last) or self.compiled(state, last))[1]


class WordCounts(dict):
    """Token counts of words, filled in as words are asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.transducer, self.file = CountingTransducer(path), Tokenizer.from_file(path)
        special = sorted((t.content for t in self.file.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def cut(self, stretch: str) -> list[str]:
        """The words of any text, in the letters of the vocabulary, by the file's own normalisation and pattern."""
        return [w for w, _ in self.file.pre_tokenizer.pre_tokenize_str(self.file.normalizer.normalize_str(stretch))]

    def __missing__(self, piece: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        if piece[0] == " ":
            parts = self.special.split(piece[1:])  # a special token spelled out in a text is one token
            n = len(parts) - 1 + sum(self.transducer.count(w) for p in parts for w in self.cut(p))
        else:
            n = self.transducer.count(spelled(piece))
        self[piece] = n
        return n


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    """The counter of a tokenizer file, compiled once per Python worker."""
    return WordCounts(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each whole text.

    ``tokenizer`` is the path of a word-level BPE file; no special tokens are
    added. A missing or empty text has no bytes and no tokens. Every row is
    counted by itself; columns of the added names are replaced.
    """
    def counted(texts: pa.Array):
        known = word_counts(tokenizer)
        stretches, codes, bounds = distinct_words(texts)
        counts = np.array([sum([known[p] for p in word_pieces(s)]) for s in stretches], np.int64)
        return pa.array(sums_by_text(counts[codes], bounds)),

    rows = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    rows = add_columns(rows, ["text"], "n_tokens long", counted, arrow=True)
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
