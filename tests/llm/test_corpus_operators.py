"""The text operators against plain re-statements of their rules, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from statsilo.llm import (decontaminate, language_id, line_dedup, line_quality, sentence_pieces, simhash, token_count, url_filter, warc,
                          wavelet_tokens)

DOCS = "doc_id long, text string, lang string, n_words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_FILE, PIECE_FILE = f"{TOKENIZERS}/word_bpe_49k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Don't  STOP\tnow", "İstanbul ΣΑΣ é é ½ ² ªº ß", "日本語のテスト 🎉🎉 x\xa0y a\x85b\x0bc", "<|endoftext|> <s> </s>",
             " aaaaaaaaaaaaaaaaaaaaaaa ((((()))) 1234567 ", "word " * 3000, "x▁y", "\x00\x1c#*$% | <b>"]


def corpus():
    """Documents with shared lines, copies, near copies and odd texts."""
    rnd = random.Random(3)
    words = [f"{a}{b}{c}" for a in ("mar", "Tol", "ven", "sué") for b in ("i", "o", "an") for c in ("da", "s", "RE", "ß")]
    line = lambda n: " ".join(rnd.choices(words, k=n))
    shared = [line(6) for _ in range(4)]
    texts = [*ODD_TEXTS]
    for _ in range(60):
        body = [line(rnd.randint(1, 30)) for _ in range(rnd.randint(1, 5))]
        texts.append("\n".join(rnd.sample([*body, rnd.choice(shared), f"  {rnd.choice(shared).upper()}\r"], len(body) + 2)))
    texts += texts[20:40] + [f"{t} {line(1)}" for t in texts[30:45]]
    return [(i * 7 % 1000, t, "xx", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*corpus(), (None, "a row without id that is long enough to count", None, None)], DOCS).repartition(3)


def test_shared_lines_stay_in_the_largest_document(docs):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    owners = defaultdict(set)
    for doc_id, text, *_ in corpus():
        for line in (text or "").split("\n"):
            owners[key(line)].add(doc_id)
    gone = lambda d, line: len(key(line)) >= 20 and len(owners[key(line)]) >= 3 and max(owners[key(line)]) != d
    out = line_dedup.drop_shared_lines(docs, batches=5)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"], r["n_words"]) for r in out.collect()}
    for doc_id, text, *_ in corpus():
        lines = (text or "").split("\n")
        left = [x for x in lines if not gone(doc_id, x)]
        assert got[doc_id] == ("\n".join(left), len(lines), len(lines) - len(left), "clash")
    assert sum(v[2] for v in got.values()) > 20 and got[None][2] == 0


def test_runs_are_merged_level_by_level(spark, fresh_dir):
    store = line_dedup.LineRuns(spark, f"{fresh_dir}/runs", fanout=2)
    for batch in range(5):
        rows = [(batch * 10 + d, bytes([k])) for d in range(2) for k in range(batch, batch + 3)]
        store.add(spark.createDataFrame(rows, "doc_id long, key binary"))
    assert [len(level) for level in store.levels] == [1, 0, 1]
    again = line_dedup.LineRuns(spark, f"{fresh_dir}/runs", fanout=2)
    found = {r["key"][0]: (r["n_docs"], r["owner"]) for r in again.shared(1).collect()}
    assert found == {k: (2 * len(b), max(b) * 10 + 1) for k in range(7) if (b := [x for x in range(5) if x <= k < x + 3])}


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, radius):
    top = {i: i for i in ids}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius and find(a) != find(b):
                top[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def test_simhash_groups_equal_all_pairs(docs):
    prints = {d: reference_fingerprint(t) for d, t, *_ in corpus()}
    roots = plain_groups(sorted(prints), prints, 3)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert {d: got[d] for d in prints} == {d: (f"{prints[d]:016x}", roots[d]) for d in prints}
    assert len(set(roots.values())) < len(roots) - 15
    kept = simhash.keep_one_of_each_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(roots.values()))
    assert kept.schema == docs.schema


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_close_fingerprints_are_linked_also_across_tiles(spark, radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = seeds[rng.integers(0, 12, 300)]
    for _ in range(radius + 1):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    known = dict(enumerate(np.unique(prints).tolist()))
    rows = [(f - (1 << 64) if f >> 63 else f, i) for i, f in known.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "fp long, node long"), radius, tile=16).collect()
    roots = plain_groups(sorted(known), known, radius)
    assert all(roots[a] == roots[b] for a, b in links)
    linked = plain_groups(sorted(known), {i: i for i in known}, -1)
    find = lambda x: x if linked[x] == x else find(linked[x])
    for a, b in links:
        x, y = find(a), find(b)
        linked[max(x, y)] = min(x, y)
    assert {i: find(i) for i in known} == roots


def test_benchmark_passages(spark, docs):
    texts = {d: t for d, t, *_ in corpus()}
    source = [t for t in texts.values() if t and len(t.split()) > 25]
    items = [(1, " ".join(source[3].split()[4:20])), (2, source[9].upper()), (3, "word, word"), (4, None), (5, "..."), (10, source[3]), (None, source[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 10, 0) + 1 if w and item else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    for block in (10**6, 50):
        marked = decontaminate.mark_benchmark_passages(docs, benchmark, block_chars=block)
        got = {r["doc_id"]: r for r in marked.collect()}
        for doc_id, text in texts.items():
            w, hit, found = words(text), set(), set()
            for n in {len(k) for k in windows}:
                for i in range(len(w) - n + 1):
                    if tuple(w[i : i + n]) in windows:
                        hit |= set(range(i, i + n))
                        found |= windows[tuple(w[i : i + n])]
            row = got[doc_id]
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(found))
            assert sum(len(words(text[s["start"] : s["end"]])) for s in row["spans"]) == len(hit)
        assert sum(r["n_hit"] > 0 for r in got.values()) >= 2
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.schema == docs.schema and {r["n_words"] for r in clean.collect()} == {"clash", None}
    nothing = decontaminate.mark_benchmark_passages(docs, benchmark.limit(0))
    assert nothing.where("n_hit > 0").count() == 0 and nothing.count() == docs.count()


def test_archive_round_trip_and_pushed_filters(spark, fresh_dir):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "<p>é</p>", "last\r\n\r\n"]
    rows = [(i, f"http://h.example/{i}" if i % 2 else None, h) for i, h in enumerate(html)]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{fresh_dir}/warc")
    first = {h or "": i for i, h in enumerate(html)}
    got = {r["page_id"]: r for r in warc.archived_pages(spark, f"{fresh_dir}/warc", payload=True).collect()}
    for i, h in enumerate(html):
        data, owner = (h or "").encode(), first[h or ""]
        row = got[i]
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if owner == i else ("revisit", owner))
        assert row["payload"] == (data if owner == i else b"")
    found = warc.read_warc(spark, f"{fresh_dir}/warc").where("record_type = 'revisit' AND target_uri LIKE 'http://h%'")
    assert "Filter" not in found._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]
    assert [r["record_id"] for r in found.collect()] == ["urn:page:3"]


def test_plain_and_foreign_archives_are_read(spark, fresh_dir):
    import gzip
    records = [warc.record_bytes(f"urn:page:{i}", "response", "http://a", None, b"p" * i * 5000, "2025-01-01T00:00:00Z") for i in range(4)]
    with open(f"{fresh_dir}/a.warc", "wb") as out:
        out.write(b"".join(records))
    with open(f"{fresh_dir}/b.warc.gz", "wb") as out:
        out.write(b"".join(map(gzip.compress, records)))
    for payload in (False, True):
        rows = warc.read_warc(spark, fresh_dir, payload).collect()
        assert Counter(r["payload_bytes"] for r in rows) == Counter({i * 5000: 2 for i in range(4)})


def test_token_counts_and_ids_equal_the_tokenizer(spark, docs, fresh_dir):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(WORD_FILE)
    ids = {d: library.encode(t or "", add_special_tokens=False).ids for d, t, *_ in corpus()}
    rows = {r["doc_id"]: r for r in token_count.count_tokens(docs, WORD_FILE, limit=100).collect()}
    for d, t, *_ in corpus():
        assert (rows[d]["n_bytes"], rows[d]["n_tokens"], rows[d]["over_limit"]) == (len((t or "").encode()), len(ids[d]), len(ids[d]) > 100)
    known = docs.where("doc_id IS NOT NULL")
    shards = wavelet_tokens.write_token_shards(known, WORD_FILE, f"{fresh_dir}/tokens", shard_tokens=500)
    got = {r["doc_id"]: tuple(r) for r in wavelet_tokens.read_token_shards(spark, f"{fresh_dir}/tokens", shards).collect()}
    start = 0
    for d in sorted(ids):
        with_end = np.array([*ids[d], 1], "<u4")
        assert got[d] == (d, start, len(with_end), zlib.crc32(with_end.tobytes()))
        start += len(with_end)
    empty = wavelet_tokens.write_token_shards(docs.limit(0), WORD_FILE, f"{fresh_dir}/none")
    assert wavelet_tokens.read_token_shards(spark, f"{fresh_dir}/none", empty).count() == 0


def test_words_of_every_script_are_counted_by_the_transducer():
    from tokenizers import Tokenizer
    library, known, rnd = Tokenizer.from_file(WORD_FILE), token_count.WordCounts(WORD_FILE), random.Random(6)
    # Without the file's encoder there is nothing else to count with.
    known.file = SimpleNamespace(normalizer=library.normalizer, pre_tokenizer=library.pre_tokenizer)
    scripts = ["абвгдеёжзийклмнопрстуфхцчшщъыьэюя", "的一是不了人我在有他这中大来上", "“”‘’—…", "abcdefgh's", "éèüñİΣς", "ひらがなカタカナ", "🎉👍🏽", "من ولي", "각가", "0٣五½"]
    for _ in range(5000):
        text = "".join(rnd.choice(rnd.choice(scripts)) if rnd.random() < 0.97 else "<|endoftext|>" for _ in range(rnd.randint(1, 14)))
        assert sum(known[p] for w in text.split() for p in token_count.word_pieces(w)) == len(library.encode(text, add_special_tokens=False).ids)


def test_wavelet_matrix_finds_counts_and_unpacks():
    values = np.random.default_rng(1).integers(0, 40, 3000) ** 2
    matrix = wavelet_tokens.WaveletMatrix.of(values, 11)
    assert (matrix.values() == values).all() and [matrix[i] for i in range(0, 3000, 97)] == values[::97].tolist()
    for value in (0, 25, 1521, 3):
        at = np.flatnonzero(values == value)
        assert matrix.count(value) == len(at) and matrix.count(value, 100, 2000) == ((at >= 100) & (at < 2000)).sum()
        assert [matrix.find(value, k) for k in range(len(at) + 1)] == [*at.tolist(), None]


def test_sentence_pieces_equal_the_library_and_decode(spark, docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=PIECE_FILE)
    encoded = sentence_pieces.encode_texts(docs, PIECE_FILE)
    back = {r["doc_id"]: r for r in sentence_pieces.decode_texts(encoded, PIECE_FILE).collect()}
    for d, t, *_ in corpus():
        if "\x00" not in (t or ""):
            assert back[d]["token_ids"] == library.encode(t or "")
        assert back[d]["text"] == (t or "").replace("▁", " ")


def test_quality_counts_and_labels(spark, docs):
    model = line_quality.LineModel.learn([line_quality.text_features(t)[0] for t in ("Good plain words stand here.\nAnd more of them follow.", "### $$$ %%% |\n*** | *** |")], [[1, 1], [0, 0]])
    rows = {r["doc_id"]: r for r in line_quality.judge_quality(docs, model).collect()}
    for d, text, *_ in corpus():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)} if len(words) < 500 else set(range(len(words)))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = rows[d]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed]
        assert not (failed and row["kept"])


def test_viterbi_equals_trying_all_labellings():
    rng = np.random.default_rng(5)
    for n in range(1, 8):
        model = line_quality.LineModel(rng.normal(size=(2, line_quality.N_FEATURES)), rng.normal(size=(2, 2)))
        x = rng.normal(size=(n, line_quality.N_FEATURES))
        score = lambda y: sum(x[i] @ model.emit[v] for i, v in enumerate(y)) + sum(model.move[a, b] for a, b in zip(y, y[1:]))
        assert tuple(model.decode(x)) == max((tuple(k >> i & 1 for i in range(n)) for k in range(2**n)), key=score)


def test_line_training_finds_the_most_likely_weights():
    """The penalised likelihood of made-up labels, summed over all labellings, has its top at the learned weights."""
    rng = np.random.default_rng(2)
    xs = [rng.normal(size=(n, line_quality.N_FEATURES)).astype(np.float32) * (np.arange(line_quality.N_FEATURES) < 3) for n in (3, 4, 2, 4, 3, 1)]
    ys = [[0, 1, 1], [0, 0, 0, 1], [1, 1], [1, 0, 0, 0], [1, 1, 0], [0]]
    mostly = [int(2 * sum(y) >= len(y)) for y in ys]

    def value(emit, move):
        total = -0.0005 * (emit**2).sum() - 0.005 * (move**2).sum()
        for x, y, m in zip(xs, ys, mostly):
            score = lambda v: sum(x[i] @ emit[k] for i, k in enumerate(v)) + sum(move[a, b] for a, b in zip(v, v[1:]))
            every = [score([k >> i & 1 for i in range(len(x))]) for k in range(2 ** len(x))]
            total += (score(y) - np.logaddexp.reduce(every)) / mostly.count(m) / 2
        return total

    model = line_quality.LineModel.learn(xs, ys, steps=5000)
    best = value(model.emit, model.move)
    for _ in range(40):
        assert value(model.emit + rng.normal(size=model.emit.shape) * 0.1, model.move + rng.normal(size=(2, 2)) * 0.1) < best


def test_lines_are_labelled_within_documents(spark):
    """Made-up documents of sentences and page furniture; new mixtures of both are labelled line by line."""
    rnd = random.Random(9)
    words = "the river ran past old mills and quiet farms while people walked home after work in evening light".split()
    prose = lambda: " ".join(rnd.choices(words, k=rnd.randint(12, 25))).capitalize() + "."
    notes = ["All rights reserved", "Home | About | Contact", "Share this page", "Subscribe to our newsletter"]
    mixed = lambda: [(x, int(x not in notes)) for _ in range(4) for x in [prose(), prose(), *rnd.sample(notes, rnd.randint(0, 2))]]
    rows = [(i, "\n".join(x for x, _ in mixed()), 1) for i in range(60)] + [(60 + i, "\n".join(rnd.choices(notes, k=5)), 0) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.learn_line_model(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    right = total = 0
    for lines in (mixed() for _ in range(50)):
        found = model.decode(line_quality.text_features("\n".join(x for x, _ in lines))[0]).tolist()
        right, total = right + sum(f == y for f, (_, y) in zip(found, lines, strict=True)), total + len(lines)
        assert set(found) == {y for _, y in lines}
    assert right >= 0.97 * total


def test_held_out_quality_and_languages(spark, medium):
    table = spark.read.parquet(f"{medium}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language_id.learn_languages(table.where(~held))
    rows = language_id.identify_language(table.where(held), models).where("lang IS NOT NULL AND text <> ''").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows) > 100
    assert sum(r["accepted"] for r in rows) >= 0.99 * len(rows)
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    model = line_quality.learn_line_model(table.where(~held), labels)
    judged = line_quality.judge_quality(table.where(held), model).join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in judged) >= 0.95 * len(judged) > 30


def test_languages_of_odd_texts(spark):
    models = language_id.LetterModels.learn({"aa": ["lomo tomo lomo somo"] * 5, "bb": ["strk prst krst"] * 5})
    rows = spark.createDataFrame([(None, 1), ("", 2), ("123 ...", 3), ("Tomo, LOMO!", 4), ("krst", 5)], "text string, score int")
    got = [(r["lang_pred"], r["accepted"]) for r in language_id.identify_language(rows, models).collect()]
    assert got == [("und", False)] * 3 + [("aa", True), ("bb", True)]
    none = language_id.LetterModels.learn({})
    assert {r["lang_pred"] for r in language_id.identify_language(rows, none).collect()} == {"und"}


def test_languages_of_long_documents_are_learned(spark):
    rows = spark.createDataFrame([(i, x, w) for i in range(12) for x, w in (("aa", "lomo tomo somo "), ("bb", "strk prst krst "))], "doc_id long, lang string, word string")
    models = language_id.learn_languages(rows.withColumn("text", F.expr("repeat(word, IF(lang = 'aa', 3000, 30))")))
    assert models.languages == ["aa", "bb"]
    got = language_id.identify_language(rows.select("lang", F.expr("repeat(word, 3000)").alias("text")), models).collect()
    assert all(r["lang_pred"] == r["lang"] and r["accepted"] for r in got)


def test_languages_are_learned_from_400_documents_of_20000_characters(spark):
    # Made-up documents that each begin with a letter of their own; one in five calibrates.
    rows = spark.createDataFrame([(i, chr(0x4E00 + i)) for i in range(450)], "doc_id long, letter string")
    models = language_id.learn_languages(rows.select("doc_id", F.lit("aa").alias("lang"), F.expr("letter || repeat(' lomo', 3999)").alias("text")))
    assert len(models.grams[0]) == 320 + len("lom ")


def test_languages_with_few_documents_reject_other_scripts(spark):
    # Made-up languages with 40, 6 and 1 documents, and one whose only document is a word.
    rnd = random.Random(8)
    syllables = {"aa": "lo mo to so na", "bb": "ke ri ki re te", "cc": "du pu zu bu gu", "dd": "wy"}
    text = lambda x, n=80: " ".join("".join(rnd.choices(syllables[x].split(), k=3)) for _ in range(n))
    rows = [(i, x, text(x, 1 if x == "dd" else 80)) for x, n in (("aa", 40), ("bb", 6), ("cc", 1), ("dd", 1)) for i in range(n)]
    models = language_id.learn_languages(spark.createDataFrame([*rows, (99, "ee", "12 34")], "doc_id long, lang string, text string"))
    assert models.languages == ["aa", "bb", "cc", "dd"] and np.isfinite(models.limits).all()
    new = [(x, text(x)) for x in ("aa", "bb", "cc")] + [(None, "съешь же ещё этих мягких французских булок да выпей чаю " * 5)]
    got = language_id.identify_language(spark.createDataFrame(new, "lang string, text string"), models).collect()
    assert [r["lang_pred"] for r in got][:3] == ["aa", "bb", "cc"] and [r["accepted"] for r in got] == [True] * 3 + [False]


def test_url_rules_and_terms(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "x://w.org/fr/#a?b": ("w.org", "/fr/", "org/fr/", "allow"),
        "http://b.net": ("b.net", "", None, "allow"), "http://casino-win.example.com/en/": ("casino-win.example.com", "/en/", None, "block"),
        "http://casinos.example.com/porno1": ("casinos.example.com", "/porno1", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://porn.example.com?a": ("porn.example.com", "", None, "block"),
        "https://example.com/watch?category=porn": ("example.com", "/watch", None, "block"), "http://b.net#casino&POKER": ("b.net", "", None, "block"), "http://b.net#casino&WIN": ("b.net", "", None, "allow"),
        "www.porn.com/x": ("", "", None, "block"),
    }
    rows = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(rows).collect()}
    assert got == cases


def test_url_terms_equal_a_plain_search(spark):
    """Made-up addresses from terms, ordinary words and signs, against one regular expression per term."""
    rnd, terms = random.Random(4), url_filter.read_terms()
    words = [t.text for t in terms] + ["", "news", "é", "1", "Essex", "FREE", "alphabet"]
    make = lambda n: "".join(rnd.choice(words) + rnd.choice(["-", ".", "", "_", "%20"]) for _ in range(n))
    urls = [f"{rnd.choice(['http://', ''])}{make(rnd.randint(0, 2))}{rnd.choice('/?#')}{make(rnd.randint(0, 2))}" for _ in range(400)]
    got = {r["url"]: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules=()).collect()}
    for url in urls:
        host = re.match(r"(?:.*?://([^/?#]*))?", url.translate(LOWER))[1] or ""
        found = {t for t in terms if re.search(rf"(?<![^\W_]){re.escape(t.text)}(?![^\W_])", host if t.host_only else url.translate(LOWER))}
        assert got[url]["terms"] == sorted(t.text for t in found)
        assert got[url]["verdict"] == ("block" if len(found) > 1 or any(t.strict for t in found) else "allow")
    assert {r["verdict"] for r in got.values()} == {"allow", "block"}


def test_ordinary_addresses_are_allowed(spark, fresh_dir):
    # Made-up addresses that hold everyday words of the vocabulary.
    urls = ["https://shop.example.com/list?free=1&track=9", "https://college.example.org/adult-education", "https://films.example.org/casino-royale",
            "https://travel.example.com/cheap-flights?click=banner", "https://bank.example.com/loans/credit-bonus", "https://essex.example.org/dating-fossils",
            "https://games.example.com/chess/win-prizes", "https://health.example.org/sex-education", "https://code.example.org/ads/tracker.js?ad=1"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r["url"] for r in url_filter.judge_urls(rows).where("verdict = 'block'").collect()] == []
    with open(f"{fresh_dir}/terms.csv", "w", encoding="utf-8") as file:
        file.write("term,weight,place\nChess,strict,any\n")
    own = url_filter.judge_urls(rows, terms=url_filter.read_terms(f"{fresh_dir}/terms.csv"))
    assert [r["terms"] for r in own.where("verdict = 'block'").collect()] == [["chess"]]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    model = line_quality.LineModel.learn([], [])
    for out in (line_dedup.drop_shared_lines(none), simhash.near_duplicate_groups(none), token_count.count_tokens(none, WORD_FILE),
                sentence_pieces.encode_texts(none, PIECE_FILE), line_quality.judge_quality(none, model),
                language_id.identify_language(none, language_id.learn_languages(none))):
        assert out.count() == 0


@pytest.mark.parametrize("packed", [False, True])
def test_http_headers_of_any_length_are_no_payload(spark, fresh_dir, packed):
    """A made-up record as other crawlers write it, behind 10 kB of HTTP headers; the next one has none at all."""
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: " + b"c" * 10_000 + b"\r\n\r\n"
    bodies = [(b"application/http; msgtype=response", http + b"twelve bytes"), (b"application/http", b"no blank line " * 300)]
    with open(f"{fresh_dir}/a.warc.gz" if packed else f"{fresh_dir}/a.warc", "wb") as out:
        for kind, body in bodies:
            head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Type: " + kind
            record = head + b"\r\nContent-Length: " + str(len(body)).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
            out.write(warc.gzip_member(record) if packed else record)
    found = [(r["payload_bytes"], bytes(r["payload"])) for r in warc.read_warc(spark, fresh_dir, payload=True).collect()]
    assert found == [(12, b"twelve bytes"), (4200, b"no blank line " * 300)]


def test_texts_without_letters_have_no_language(spark):
    models = language_id.LetterModels.learn({"xx": ["some words"], "yy": ["autres mots"]})
    rows = spark.createDataFrame([("½ ²",), ("Ⅷ 12 _ ①",), ("",), (None,), ("½a",), ("一",)], "text string")
    found = [r["lang_pred"] for r in language_id.identify_language(rows, models).collect()]
    assert found[:4] == ["und"] * 4 and "und" not in found[4:]
