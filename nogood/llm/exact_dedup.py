"""Exact deduplication by merging sorted runs of text digests in a tree.

Every input partition first reduces its own rows to one entry per digest: a
run. Runs then merge in rounds, ``fan_in`` neighbours at a time, and each
merge keeps one entry per digest with the surviving id and the number of
rows. The result travels back down to the runs and from there to the rows,
so a text that fills a third of the table never meets in one task: at most
one entry per run does.

Texts are equal when they are identical after lower-casing A-Z (SHA-256 of
the UTF-8 bytes). A null text counts as empty. Rows whose id is null take
part, and an id that occurs in several rows names all of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.session import stage


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and null as the empty string."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "max", fan_in: int = 16
) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256``: one row per row of ``docs``.

    ``keep`` says which id of equal texts stays: ``max`` or ``min``.
    """
    best = {"max": F.max, "min": F.min}[keep]
    digest = F.unhex(F.sha2(normalised(F.col(text_col)).cast("binary"), 256))
    rows = stage(
        docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.spark_partition_id().alias("run")),
        "text-digests",
    )
    runs = rows.groupBy("run", "digest").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    runs = stage(runs, "digest-runs")
    last = runs.agg(F.max("run")).first()[0] or 0
    merged, step = runs, fan_in
    while True:
        merged = merged.groupBy(F.floor(F.col("run") / F.lit(fan_in)).alias("run"), "digest").agg(
            best("keep_id").alias("keep_id"), F.sum("n").alias("n")
        )
        if step > last:
            break
        step *= fan_in
    groups = merged.select("digest", "keep_id", F.col("n").alias("group_size"))
    by_run = stage(runs.select("run", "digest").join(groups, "digest"), "digest-groups")
    return rows.join(by_run, ["run", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "max") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns.

    Rows that repeat both id and text all stay: ids are taken as unique.
    """
    survivors = exact_groups(docs, id_col, text_col, keep).where("kept").select(F.col(id_col).alias("__id"))
    return docs.join(survivors.distinct(), docs[id_col].eqNullSafe(F.col("__id")), "left_semi")
