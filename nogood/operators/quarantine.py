"""Splitting a table into clean rows and quarantined rows with a reason."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_rows(df: DataFrame, row_id: str, row_rule: Column, key: list[str]) -> DataFrame:
    """Every input row (copies kept) with ``row_rule`` and ``key_rule`` flags.

    The key rule flags rows whose non-NULL key is shared with a row of a
    different id. Per key, the smallest and largest id are enough to tell,
    so the key side is a small aggregate joined back on the key.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    shared = (
        df.where(not_null)
        .groupBy(*key)
        .agg(F.min(row_id).alias("lo"), F.max(row_id).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select(*key, F.lit(True).alias("key_rule"))
    )
    return (
        df.withColumn("row_rule", F.coalesce(row_rule, F.lit(False)))
        .join(shared, key, "left")
        .withColumn("key_rule", F.coalesce(F.col("key_rule"), F.lit(False)))
    )


def split(df: DataFrame, row_id: str, row_rule: Column, key: list[str], out_dir: str) -> DataFrame:
    """Write ``clean`` rows and ``quarantine`` rows (with ``reason``) under ``out_dir``.

    Returns ``row_id, verdict, reason`` for every input row, read back from
    the two written tables, which together hold exactly the input rows.
    """
    spark = df.sparkSession
    flagged = flag_rows(df, row_id, row_rule, key)
    reason = (
        F.when(F.col("row_rule") & F.col("key_rule"), F.lit("both"))
        .when(F.col("row_rule"), F.lit("row_rule"))
        .when(F.col("key_rule"), F.lit("key_rule"))
    )
    labelled = flagged.withColumn("reason", reason).drop("row_rule", "key_rule")
    clean_path, bad_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    labelled.where(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    labelled.where(F.col("reason").isNotNull()).write.parquet(bad_path)
    clean = spark.read.parquet(clean_path).select(
        row_id, F.lit("clean").alias("verdict"), F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.parquet(bad_path).select(row_id, F.lit("quarantine").alias("verdict"), "reason")
    return clean.unionByName(bad)
