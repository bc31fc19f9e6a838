"""Connected components of rows linked by shared values.

Rows that share a value of a linking attribute (an ID, or a name together
with a department) are linked; a cluster is a connected component, however
long the chain. Each linking value is a node of its own, joined to the rows
that hold it, so a value held by many rows costs one edge per row rather
than an edge per pair. Labels then spread by minimum:

* each value node takes the smallest label among its rows;
* each row takes the smallest label among its value nodes;
* each row then jumps to the label of its label (pointer jumping), which
  halves long chains in every round.

Every round is a pair of aggregations and joins; the label table is
checkpointed to the session's checkpoint folder so lineage stays short and
a lost executor costs at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.session import checkpoint_dir


def memberships(df: DataFrame, row_id: str, links: list[list[str]]) -> DataFrame:
    """``node, member`` rows: one per row id and linking value it holds.

    ``links`` lists groups of columns; rows link when every column of some
    group is equal and non-NULL.
    """
    parts = []
    width = max(len(c) for c in links)
    for i, cols in enumerate(links):
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        padding = [F.lit(None).cast("string").alias(f"v{j}") for j in range(len(cols), width)]
        node = F.struct(F.lit(i).alias("link"),
                        *[F.col(c).cast("string").alias(f"v{j}") for j, c in enumerate(cols)],
                        *padding)
        parts.append(df.where(not_null).select(node.alias("node"), F.col(row_id).alias("member")))
    return reduce(DataFrame.unionByName, parts).distinct()


def _min_label(left: Column, right: Column) -> Column:
    return F.least(left, F.coalesce(right, left))


def components(edges: DataFrame) -> DataFrame:
    """``member, cluster_id`` for every member: the smallest member it connects to."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("member").distinct().withColumn("label", F.col("member")).checkpoint()
    while True:
        node_label = edges.join(labels, "member").groupBy("node").agg(F.min("label").alias("nl"))
        member_label = edges.join(node_label, "node").groupBy("member").agg(F.min("nl").alias("ml"))
        spread = labels.join(member_label, "member", "left").select(
            "member", _min_label(F.col("label"), F.col("ml")).alias("label")
        )
        hop = spread.alias("a").join(
            spread.select(F.col("member").alias("target"), F.col("label").alias("via")),
            F.col("a.label") == F.col("target"),
            "left",
        ).select("member", _min_label(F.col("label"), F.col("via")).alias("label"))
        fresh = hop.checkpoint()
        changed = fresh.join(labels.withColumnRenamed("label", "old"), "member").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = fresh
        if changed == 0:
            break
    return labels.select("member", F.col("label").alias("cluster_id"))


def clusters(df: DataFrame, row_id: str, links: list[list[str]]) -> DataFrame:
    """``row_id, cluster_id`` for ids in components of two or more ids."""
    comp = components(memberships(df, row_id, links))
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return comp.join(sizes, "cluster_id").select(F.col("member").alias(row_id), "cluster_id")
