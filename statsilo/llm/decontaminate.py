"""Find passages of benchmark items in documents.

Item texts are cut into windows of consecutive normalised words. The windows
form one Aho-Corasick automaton, and each document's normalised text passes
through it once; matches are mapped back to character offsets of the original.
A benchmark of more than ``BLOCK_CHARS`` characters is taken in blocks, so it
costs more passes over the documents, not more memory.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame

from statsilo.llm.common import add_columns, same_columns, saved

WINDOW_WORDS = 10
# Characters of item text per automaton, which takes about 2 kB for each of its windows.
BLOCK_CHARS = 1_000_000
# A word is a run of ASCII letters, digits and any characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_SPACE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))

# The automaton this Python worker used last, by the id of its block.
_automaton: dict[str, ahocorasick.Automaton] = {}


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z in lower case; a missing text has none."""
    return (text or "").encode("utf-8").lower().translate(TO_SPACE).split()


def item_windows(text: str | None, window: int = WINDOW_WORDS) -> set[str]:
    """The windows of an item: all runs of ``window`` words, or the whole item if it is shorter."""
    words = normal_words(text)
    last = max(len(words) - window, 0)
    return {b" ".join(words[i : i + window]).decode("utf-8") for i in range(last + 1)} if words else set()


def window_blocks(benchmark: DataFrame, window: int, block_chars: int) -> Iterator[dict[str, list[str]]]:
    """The items of each window (item ids as strings), in blocks of about ``block_chars`` characters of item text."""
    block: dict[str, list[str]] = {}
    size = 0
    for item_id, text in benchmark.selectExpr("cast(item_id as string)", "text").where("item_id is not null").toLocalIterator():
        for w in item_windows(text, window):
            block.setdefault(w, []).append(item_id)
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size = {}, 0
    yield block


def automaton(name: str, windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    """The automaton of a block, built once per Python worker."""
    if name not in _automaton:
        built = ahocorasick.Automaton()
        for w, items in windows.items():
            built.add_word(f" {w} ", (len(w.split(" ")), items))
        if windows:
            built.make_automaton()
        _automaton.clear()
        _automaton[name] = built
    return _automaton[name]


def scan_text(text: str | None, machine: ahocorasick.Automaton, spans=(), items=()) -> tuple[int, int, list[tuple[int, int]], list[str]]:
    """Word count, hit words, their merged spans in ``text`` and the found items, earlier ``spans`` and ``items`` included."""
    words = normal_words(text)
    if not words:
        return 0, 0, [], []
    spaced = f" {b' '.join(words).decode('utf-8')} "
    found = list(machine.iter(spaced)) if len(machine) else []
    if not found and not spans:
        return len(words), 0, [], []
    starts, ends = zip(*(m.span() for m in WORD.finditer(text)), strict=True)
    gaps = [i for i, c in enumerate(spaced) if c == " "]
    hit = {(bisect_left(starts, a), bisect_left(ends, b)) for a, b in spans}
    for at, (n, _) in found:
        last = bisect_left(gaps, at) - 1
        hit.add((last - n + 1, last))
    merged: list[list[int]] = []
    for a, b in sorted(hit):
        if merged and a <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    names = sorted({*items, *(i for _, (_, of) in found for i in of)})
    return len(words), sum(b - a + 1 for a, b in merged), [(starts[a], ends[b]) for a, b in merged], names


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the benchmark passages found in each ``text``.

    Adds ``n_words``, ``n_hit`` (words inside any found window), ``spans``
    (character offsets of the hit passages in the original text) and ``items``
    (ids of the items found, sorted as strings); columns of these names are
    replaced. Every row is scanned by itself, so repeated and NULL ids don't
    matter. A missing or wordless text has no words and no hits, as has every
    text if the benchmark is empty. Items without id or words are ignored.
    """
    context = docs.sparkSession.sparkContext
    out, before = docs, []
    for windows in window_blocks(benchmark, window, block_chars):
        if before:
            if not windows:
                break
            out = saved(out, "benchmark-passages")
        name, sent = uuid.uuid4().hex, context.broadcast(windows)

        def scan(texts, spans=None, items=None, name=name, sent=sent):
            machine = automaton(name, sent.value)
            earlier = zip(spans, items, strict=True) if spans else (((), ()) for _ in texts)
            rows = [scan_text(t, machine, [(s["start"], s["end"]) for s in a], b) for t, (a, b) in zip(texts, earlier, strict=True)]
            columns = [list(c) for c in zip(*rows, strict=True)]
            columns[2] = [[{"start": a, "end": b} for a, b in s] for s in columns[2]]
            return columns

        out = add_columns(out, ["text", *before], "n_words long, n_hit long, spans array<struct<start: int, end: int>>, items array<string>", scan)
        before = ["spans", "items"]
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    return same_columns(docs, lambda d: mark_benchmark_passages(d, benchmark, window).where("n_hit = 0"), ["text"])
