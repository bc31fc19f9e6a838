"""Totals that hold although it is open which of several records is right.

Records that share a key contradict each other: one of them is right, but
nobody knows which. A total over a group then has no single value, but it has
a range. Each key adds to it on its own, so the ends of the range are sums of
what each key adds at least and at most: nothing, if another group may have
the right record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranges_by_group(df: DataFrame, row_id: str, key: str, group: str, amount: str) -> DataFrame:
    """``group, count_low, count_high, sum_low, sum_high`` for every group.

    One record of each key is right, whatever its group, and every record
    without a key. A null ``amount`` adds 0. Records without a group compete
    for their key but get no row. Rows with an equal ``row_id`` are copies of
    one record. Each end of a range is reached by some choice of records, not
    all by the same one.
    """
    records = df.select(
        *[F.col(f"`{c}`").alias(n) for n, c in {"id": row_id, "key": key, "grp": group}.items()],
        F.coalesce(F.col(f"`{amount}`"), F.lit(0)).alias("amount"),
    ).dropDuplicates(["id"])
    shares = records.where("key is not null").groupBy("key", "grp").agg(
        F.min("amount").alias("least"), F.max("amount").alias("most")
    )
    holders = shares.groupBy("key").agg(F.count(F.lit(1)).alias("groups"))
    certain = F.col("groups") == 1
    keyed = shares.join(holders, "key").select(
        "grp",
        certain.cast("long").alias("count_low"),
        F.lit(1).cast("long").alias("count_high"),
        F.when(certain, F.col("least")).otherwise(F.least("least", F.lit(0))).alias("sum_low"),
        F.when(certain, F.col("most")).otherwise(F.greatest("most", F.lit(0))).alias("sum_high"),
    )
    one = F.lit(1).cast("long")
    keyless = records.where("key is null").select("grp", one, one, "amount", F.col("amount"))
    ends = ["count_low", "count_high", "sum_low", "sum_high"]
    return keyed.unionAll(keyless).where("grp is not null").groupBy(F.col("grp").alias(group)).agg(*[F.sum(e).alias(e) for e in ends])
