"""Search, shingle overlap and phrases against plain restatements of their rules, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from statsilo.llm import lexical_search, phrases, set_sketch

DOCS = "doc_id long, text string, lang string, score string, rank string, words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b", "A  B", "İstanbul ΣΑΣ é é ½ ² ß", "日本語 🎉🎉 x\xa0y a\x85b\x0bc", "word " * 3000, "x\x00y \x1c | <b>", "..,;"]


def corpus(seed: int = 5, n: int = 60) -> list[tuple]:
    """Texts with copies, near copies, repeated phrases and odd ones."""
    rnd = random.Random(seed)
    words = [f"{a}{b}" for a in ("mar", "Tol", "ven", "sué", "ka") for b in ("i", "o", "an", "ß")]
    fixed = [" ".join(rnd.choices(words, k=4)) for _ in range(4)]

    def text():
        parts = [rnd.choice(fixed) if rnd.random() < 0.3 else rnd.choice(words) for _ in range(rnd.randint(1, 90))]
        return "".join(p + rnd.choice((" ", " ", " ", " ", "\t", ", ", ".\n")) for p in parts)

    texts = [*ODD_TEXTS, *(text() for _ in range(n))]
    for t in texts[20:50]:
        copy = t.split(" ")
        copy[rnd.randrange(len(copy))] = rnd.choice(words)
        texts += [" ".join(copy), f"{t} {rnd.choice(words)}"]
    texts += texts[15:25]
    return [(i * 7 % 1009, t, (None, "xx", "yy")[i % 3], "clash", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


def plain_search(rows, queries, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    held = [(i, Counter(terms(t))) for i, t, *_ in rows]
    n, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 100 - 25 + 25 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, i)] if score else []
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top]))


@pytest.mark.parametrize("block_chars", [1_000_000, 40])
def test_search_equals_scoring_every_document(spark, docs, block_chars):
    queries = [(1, "mari TOLO, tolo sué-ka"), (2, "mari"), (3, ""), (4, None), (5, "nowhere"), (6, "日本語 a b é word"), (7, corpus()[30][1])]
    found = lexical_search.search(docs, spark.createDataFrame(queries, "item_id long, text string"), top=7, block_chars=block_chars)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(corpus(), queries, 7))


def test_search_needs_ids_and_joins_texts_that_share_one(spark):
    rows = spark.createDataFrame([(None, "alpha beta"), (3, "alpha"), (3, "beta gamma"), (4, "delta")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "alpha"), ("q", "beta"), (None, "delta")], "item_id string, text string")
    found = [(r["item_id"], r["doc_id"]) for r in lexical_search.search(rows, asked).collect()]
    assert found == [("q", 3), ("q", 3)]


def test_search_stops_accumulators_without_losing_the_best():
    rnd = np.random.default_rng(2)
    for _ in range(200):
        postings = {t: (np.flatnonzero(rnd.random(40) < p), None) for t, p in enumerate((0.1, 0.2, 0.5, 0.9))}
        postings = {t: (d, rnd.integers(1, 9 - 2 * t, len(d))) for t, (d, _) in postings.items()}
        full = np.zeros(40, np.int64)
        for t, (d, added) in postings.items():
            full[d] += added * (4 - t)
        found, scores = lexical_search.search_block([(t, 4 - t) for t in range(4)], {t: p for t, p in postings.items() if len(p[0])}, 40, 3, 0)
        assert (full[found] == scores).all()
        assert sorted((-full[full > 0]).tolist())[:3] == sorted((-scores).tolist())[:3]
        assert set(np.flatnonzero(full >= max(np.sort(full)[-3], 1))) <= set(found.tolist())


def plain_components(rows, similarity=85):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) for i, t, *_ in rows}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set() for i, w in words.items()}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_overlapping_documents_equal_comparing_all_pairs(docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in set_sketch.near_duplicate_sets(docs).collect()}
    expected = plain_components(corpus())
    assert found == expected
    assert any(not kept for _, _, kept in expected.values())


def test_large_groups_are_compared_in_tiles(docs, monkeypatch):
    monkeypatch.setattr(set_sketch, "SKETCH_TILE", 3)
    monkeypatch.setattr(set_sketch, "SHINGLE_TILE", 200)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in set_sketch.near_duplicate_sets(docs).collect()}
    assert found == plain_components(corpus())


def test_overlap_of_rows_without_or_with_repeated_ids(spark):
    one, two, three = (" ".join(f"{p}{i}" for i in range(30)) for p in "abc")
    rows = [(None, one), (5, one), (None, "nobody else has this"), (7, two), (7, three), (6, three), (8, None), (None, None)]
    found = set_sketch.near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found) == Counter([
        (None, 5, False), (5, 5, True), (None, None, True), (7, 6, False), (7, 6, False), (6, 6, True), (8, 8, True), (None, None, True)])


def test_sketches_merge_and_estimate_the_similarity():
    rnd = np.random.default_rng(4)
    values = rnd.integers(0, 2**63, 1300, dtype=np.uint64)
    a, b = values[:1000], values[300:]
    merged = np.maximum(set_sketch.sketch(a), set_sketch.sketch(b))
    assert (merged == set_sketch.sketch(values)).all()
    grid = np.linspace(0, 1, 201)
    more, less = (set_sketch.sketch(a) > set_sketch.sketch(b)).sum(), (set_sketch.sketch(a) < set_sketch.sketch(b)).sum()
    likely = set_sketch.log_likelihoods(np.array([[more]]), np.array([[less]]), np.array([[0.5]]), grid)[0]
    assert abs(grid[likely.argmax()] - 700 / 1300) < 0.15


def plain_phrases(rows, least, top):
    count, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {key: a for key, a in count.items() if a >= least and len(key[1]) > 1}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    out = []
    for lang in n:
        rows = []
        for (of, words), a in often.items():
            if of != lang or any(o == lang and len(w) > len(words) and 100 * b >= 100 * a and inside(words, w) for (o, w), b in often.items()):
                continue
            cuts = [(1000 * a * n[lang] // (count[lang, words[:k]] * count[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return out


def test_phrases_equal_counting_every_run_of_words(docs):
    expected = plain_phrases(corpus(), 12, 25)
    found = phrases.collocations(docs, least_count=12, top=25)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert max(len(r[2].split(" ")) for r in expected) == 5
    assert not [t for t in docs.sparkSession.catalog.listTables() if t.name.startswith("phrase_occurrences")]


def test_rare_phrases_do_not_add_up_to_a_frequent_one(spark):
    rare = " ".join(f"w{i}" for i in range(5_000))
    texts = spark.createDataFrame([("xx", rare), ("xx", "to be"), ("xx", "to be")], "lang string, text string")
    often = phrases._frequent_groups(texts, range(1, 3), 2)
    assert np.unpackbits(often).sum() == 3  # "to", "be" and "to be"


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(spark.createDataFrame(corpus(), DOCS), items.where("item_id = 2")).count() == 0
    assert set_sketch.near_duplicate_sets(none).count() == 0
    assert phrases.collocations(none).count() == 0


def test_word_hashes_tell_all_words_apart():
    from statsilo.llm.common import word_hashes

    words = ["", *(f"{a}{b}" for a in range(300) for b in "xyzé"), *("a" * n for n in range(1, 400))]
    hashes = word_hashes(pa.array(words))
    assert len(set(hashes.tolist())) == len(set(words))
    assert (word_hashes(pa.array(words).slice(5, 20)) == hashes[5:25]).all()
