"""SentencePiece encoding and decoding of whole texts.

Blanks become marks that stick to the following word, and pieces never reach
over such a word's end. A batch's distinct marked words are sorted, which lays
them out as a depth-first walk of their trie: the forward pass of a word
resumes at the end of the beginning it shares with the word before. For each
beginning the pass keeps the last piece of its best division, and a word's
pieces are read off backwards, as in Viterbi decoding. For a byte-pair model
the best division is the one merging gives (see ``merges``).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from statsilo.llm.common import add_columns
from statsilo.llm.merges import Neighbours

MARK = "▁"
MARKED_WORDS = re.compile(f"{MARK}+[^{MARK}]*")
# What a stretch of letters can be: the beginning of a longer piece, a whole piece, or both.
BEGINS, WHOLE = 1, 2
# Words remembered for the next texts (about 200 bytes each).
REMEMBERED = 200_000


class PieceModel:
    """The vocabulary of a byte-pair SentencePiece model file with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.known: dict[str, bytes] = {}
        names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {names[i]: i for i in normal}
        self.newline = b"" if any("\n" in p for p in self.ids) else array("i", [self.bytes[10]]).tobytes()
        self.parts = {p[:i]: BEGINS for p in self.ids for i in range(1, len(p))}
        self.parts |= {p: self.parts.get(p, 0) | WHOLE for p in self.ids}
        ranks = {names[i]: -model.get_score(i) for i in normal}
        self.neighbours = Neighbours(list, lambda a, b: ranks.get(a + b))

    def lines(self, word: str) -> list[str]:
        """A word cut at line ends, which no piece reaches over."""
        return word.split("\n") if self.newline and "\n" in word else [word]

    def encode_words(self, words: Sequence[str]) -> Iterator[list[int]]:
        """The ids of sorted marked words; neighbours share the forward pass of their common beginning."""
        ids, known, fit, lookup = self.ids, self.neighbours.known, self.neighbours.fit, self.parts.get
        last, open_at, before = [""], [[0]], ""
        for word in words:
            shared = len(commonprefix((word, before)))
            del last[shared + 1 :], open_at[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found, still = None, []
                for start in open_at[-1]:
                    piece = word[start:end]
                    kind = lookup(piece)
                    if kind:
                        if kind & BEGINS:
                            still.append(start)
                        if kind & WHOLE and not found:
                            pair = last[start], piece
                            if known[pair] if pair in known else fit(*pair):
                                found = piece
                still.append(end)
                open_at.append(still)
                last.append(found or word[end - 1])  # a letter without a piece is spelled in bytes
            out, end = [], len(word)
            while end:
                piece = last[end]
                out += [ids[piece]] if piece in ids else [self.bytes[b] for b in reversed(piece.encode("utf-8"))]
                end -= len(piece)
            out.reverse()
            before = word
            yield out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end; a missing text has none."""
        texts = pc.fill_null(texts, "")
        odd = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.match_substring(texts, MARK), pc.equal(texts, "")))
        odd = pc.or_(odd, pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
        split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        words = split.flatten().dictionary_encode()
        marked = [MARK + w for w in words.dictionary.to_pylist()]
        numbers = {w: i for i, w in enumerate(marked)}
        codes, bounds = words.indices.to_numpy(), split.offsets.to_numpy()
        if pc.any(odd).as_py():  # runs of blanks belong to one word
            parts = [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            for row in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
                text = texts[int(row)].as_py()
                found = MARKED_WORDS.findall(MARK + text.replace(" ", MARK)) if text else []
                parts[row] = np.array([numbers.setdefault(w, len(numbers)) for w in found], codes.dtype)
            codes, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            marked = list(numbers)
        if len(self.known) >= REMEMBERED:
            self.known = {p: ids for w in marked for p in self.lines(w) if (ids := self.known.get(p)) is not None}
        new = sorted({p for w in marked for p in self.lines(w) if p not in self.known})
        for word, ids in zip(new, self.encode_words(new), strict=True):
            self.known[word] = array("i", ids).tobytes()
        found = [self.newline.join([self.known[p] for p in self.lines(w)]) for w in marked]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool = np.frombuffer(b"".join(found), np.int32)
        starts, each = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        return pool[np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1])], ends[bounds]


class PieceSpelling:
    """What each id of a SentencePiece model file stands for; all that decoding needs."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)

        def spelled(i: int) -> bytes:
            if model.is_byte(i):
                return bytes([int(model.id_to_piece(i)[3:5], 16)])
            silent = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            return b"" if silent else model.id_to_piece(i).replace(MARK, " ").encode("utf-8")

        self.spelled = pa.array([spelled(i) for i in range(model.get_piece_size())], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; marks become blanks again, without the one put before the first word."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        pieces = pa.ListArray.from_arrays(offsets, self.spelled.take(ids.flatten()), mask=ids.is_null() if ids.null_count else None)
        texts = pc.binary_join(pieces, b"")
        texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that end within a character
            return pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per Python worker."""
    return PieceModel(path)


@lru_cache(maxsize=2)
def piece_spelling(path: str) -> PieceSpelling:
    """The spelling of a file's ids, loaded once per Python worker."""
    return PieceSpelling(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``token_ids`` of each whole ``text`` under the SentencePiece model file ``model``.

    A missing or empty text has no ids. Every row is encoded by itself; a
    column named ``token_ids`` is replaced.
    """
    def encoded(texts: pa.Array):
        ids, bounds = piece_model(model).encode(texts)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),

    return add_columns(docs, ["text"], "token_ids array<int>", encoded, arrow=True)


def decode_texts(tokens: DataFrame, model: str) -> DataFrame:
    """``tokens`` with ``text`` decoded from ``token_ids``; missing ids give a missing text.

    Decoding restores the encoded text, except that U+2581 comes back as a blank.
    """
    return add_columns(tokens, ["token_ids"], "text string", lambda ids: (piece_spelling(model).decode(ids),), arrow=True)
