"""Prepare a corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one adds token ids. ``run`` writes every stage's
result to the shared work folder before the next one reads it, so a lost
executor or a failed stage never costs the finished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsilo.llm.common import read_table, same_columns, saved
from statsilo.llm.decontaminate import drop_contaminated
from statsilo.llm.jobs import PIECE_MODEL, tokenizer_file
from statsilo.llm.language_id import drop_unidentified, learn_languages
from statsilo.llm.line_dedup import drop_shared_lines
from statsilo.llm.sentence_pieces import encode_texts
from statsilo.llm.simhash import keep_one_of_each_group


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text fits none of the languages that the labelled ones teach."""
    return drop_unidentified(docs, learn_languages(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that three or more documents share from all but one of them."""
    return same_columns(docs, drop_shared_lines, ["doc_id", "text"])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document's text."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
