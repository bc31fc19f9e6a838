"""Corpus jobs over the Parquet tables of a data folder.

Each takes ``(spark, data_dir)`` and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.llm import (
    collocations,
    exact_dedup,
    filter_audit,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    passages,
    phrase_index,
    toxicity,
    url_filter,
    word_pieces,
)
from nogood.sources.tables import read_table

#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SEQUENCE_TOKENS = 2048
END_TOKEN = 1


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Pack documents with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks, {"<|endoftext|>": 50256}, END_TOKEN, size=SEQUENCE_TOKENS)


def fuzzy_line_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents grouped with their near copies; one line of each group is kept."""
    return line_dedup.line_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that repeat, perhaps with small changes, in an earlier document."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word phrases of benchmark items."""
    found = phrase_index.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on each crawled page, by its URL."""
    rules = spark.createDataFrame(PAGE_RULES, url_filter.RULE_SCHEMA)
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return pack_tokens(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=2, percent=80)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = language_id.fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    lexicon = toxicity.fit(documents, labels)
    return toxicity.score(documents, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text; the latest id of each stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"), keep="max")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out of learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    model = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def word_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids, and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = word_pieces.encode(read_table(spark, data_dir, "documents"), model)
    return word_pieces.decode(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    filters = filter_audit.text_filters(F.col("text"))
    failed = filter_audit.failed_filters(
        read_table(spark, data_dir, "documents"), filters, "E", read_table(spark, data_dir, "labels")
    )
    return filter_audit.audit(failed, "".join(filters) + "E")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language."""
    phrases = collocations.frequent_phrases(read_table(spark, data_dir, "documents"), least=100)
    return collocations.collocations(phrases, top=2000)
