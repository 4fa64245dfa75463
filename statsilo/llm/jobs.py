"""The text jobs over a folder of tables: whole tables in, one result table out.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``pages`` has ``page_id``,
``url`` and ``html``; ``benchmark`` has ``item_id`` and ``text``; ``labels`` has
``doc_id`` and ``quality``. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsilo.llm.common import read_table
from statsilo.llm.decontaminate import mark_benchmark_passages
from statsilo.llm.language_id import identify_language, learn_languages
from statsilo.llm.lexical_search import search
from statsilo.llm.line_dedup import drop_shared_lines
from statsilo.llm.line_quality import judge_quality, learn_line_model
from statsilo.llm.phrases import collocations
from statsilo.llm.sentence_pieces import decode_texts, encode_texts
from statsilo.llm.set_sketch import near_duplicate_sets
from statsilo.llm.simhash import near_duplicate_groups
from statsilo.llm.token_count import count_tokens
from statsilo.llm.url_filter import judge_urls
from statsilo.llm.warc import archive_pages, archived_pages
from statsilo.llm.wavelet_tokens import read_token_shards, write_token_shards
from statsilo.session import new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """The path of a file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped because other documents share them, and a digest of the rest."""
    kept = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    path = new_work_dir(spark, "page-archive")
    archive_pages(read_table(spark, folder, "pages"), path)
    return archived_pages(spark, path).drop("target_uri")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and its group of near-duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def sentence_piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document: its SentencePiece ids, and whether decoding them gives the text back."""
    model = model or tokenizer_file(PIECE_MODEL)
    text = F.coalesce("text", F.lit(""))
    # The digest stands for the original, so that decoding moves no second copy of the text.
    expected = F.sha2(F.replace(text, F.lit("▁"), F.lit(" ")), 256)
    docs = read_table(spark, folder, "documents").select("doc_id", text.alias("text"), expected.alias("expected"))
    decoded = decode_texts(encode_texts(docs, model).drop("text"), model)
    restored = F.sha2("text", 256) == F.col("expected")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), restored.alias("restored"), "token_ids")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts behind the quality rules, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, learn_line_model(docs, read_table(spark, folder, "labels"))).drop("text")


def token_shards(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents as searchable shards; per document, what the files hold."""
    path = new_work_dir(spark, "token-files")
    shards = write_token_shards(read_table(spark, folder, "documents"), tokenizer or tokenizer_file(WORD_TOKENIZER), path)
    return read_token_shards(spark, path, shards)


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer or tokenizer_file(WORD_TOKENIZER)).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its address, the rule that fits, and the verdict."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language, with a quarter of the documents held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = learn_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of documents that share at least 85 % of their word sequences."""
    return near_duplicate_sets(read_table(spark, folder, "documents"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
