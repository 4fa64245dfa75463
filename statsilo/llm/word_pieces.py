"""Fast, exact use of word-level BPE tokenizer files (tokenizers library).

Such a tokenizer lower-cases, drops white space and encodes each word by
itself, so the ids of a text are the ids of its words in a row and a
batch's distinct words are encoded once each. The words of
plain Latin text are cut here by the file's own pattern; any other stretch
between white space, and special tokens spelled out in a text, go through the
whole tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from statsilo.llm.common import distinct_words

# Distinct words remembered by a worker (about 250 bytes each).
REMEMBERED = 500_000
# Printable ASCII, Latin-1 letters and signs, and the white space that separates words.
PLAIN = re.compile(r"[\t\n\r\x20-\x7E\xA1-\xFF]*")
# The pattern of the tokenizer file for such text in lower case.
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\s{LETTERS}{DIGITS}]+")
SPECIAL = "<|"


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


BYTE_LETTERS = byte_letters()


def spelled(word: str) -> str:
    """A word in the letters of a byte-level vocabulary."""
    return word if word.isascii() else "".join(BYTE_LETTERS[b] for b in word.encode("utf-8"))


def is_plain(text: str) -> bool:
    return PLAIN.fullmatch(text) is not None and SPECIAL not in text


def word_pieces(stretch: str) -> list[str]:
    """The words of a stretch without white space; if it isn't plain, the whole stretch, marked by a leading blank."""
    return WORDS.findall(stretch.lower()) if is_plain(stretch) else [f" {stretch}"]


class WordIds(dict):
    """The ids of words as little-endian unsigned 32-bit integers, filled in as words are asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if piece[0] == " ":
            ids = self.tokenizer.encode(piece[1:], add_special_tokens=False).ids
        else:
            ids = [t.id for t in self.model.tokenize(spelled(piece))]
        self[piece] = value = np.array(ids, "<u4").tobytes()
        return value

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end; a missing text has none."""
        stretches, codes, bounds = distinct_words(texts)
        ids = [b"".join([self[p] for p in word_pieces(s)]) for s in stretches]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths) - lengths
        each = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        return pool[np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1])], ends[bounds]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordIds(path)
