"""Connected components of a large graph given as pairs of ids.

Every round first links each vertex's larger neighbours to its smallest one,
then its smaller neighbours and itself to the smallest. The graph stays
connected, gets no more edges, and ends as stars around each component's
smallest id, after a number of rounds that grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.session import stage


def _to_smallest(near: DataFrame, keep: str, also_self: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of them all."""
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    links = near.where(keep).join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if also_self:
        links = links.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return links.where("a <> b").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``id, component``: the smallest id each one is linked to, itself included.

    ``pairs`` has the two linked ids in its columns ``a`` and ``b``. Ids
    without a link to another one are left out.
    """
    edges = stage(
        pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        edges = stage(_to_smallest(both, "v > u", False), "links")
        edges = stage(_to_smallest(edges.select(F.col("a").alias("u"), F.col("b").alias("v")), "true", True), "links")
        # Done when every vertex has one link, to a vertex that has none itself.
        ends = edges.select(F.col("a").alias("v")).unionAll(
            edges.select(F.col("b").alias("v")).distinct()
        )
        if ends.groupBy("v").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
