"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the
documents they keep, with the columns they came with; between stages the
documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.llm import exact_dedup, jobs, language_id, near_dedup, phrase_index
from nogood.session import stage
from nogood.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without letters."""
    model = language_id.fit(docs)
    if not model.languages:  # without labels, every text with letters may be in some language
        return docs.where(language_id.has_letter(F.col("text")))
    rejected = language_id.identify(docs, model).where(F.col("lang_pred") == language_id.UNKNOWN)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with equal text."""
    return exact_dedup.drop_exact_copies(docs, keep="min")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return phrase_index.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return jobs.pack_tokens(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
