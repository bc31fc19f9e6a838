"""Components of similar items, from MinHash bands and an exact comparison.

Items that share a band are candidates. A band can hold a large group of near
copies, so its pairs are never all listed. First every member is compared
with the smallest id of its band, which joins most of a group at once. Only
members that this leaves in another component are then compared with the
rest of their band: with their closest candidates first, then with all that
are still apart. Pairs inside one component need no comparison, so no
component is missed among the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nogood.llm.graph import components
from nogood.llm.words import slices
from nogood.session import stage

#: Candidates tried for each separate member before all others.
CLOSEST = 8
#: Members compared with one anchor in one task.
MEMBERS = 500


def differing_bits(a: Column, b: Column, longs: range) -> Column:
    """In how many bits two bitmaps, arrays of longs, differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in longs), F.lit(0))


def similar_components(
    items: DataFrame,
    load: Callable[[DataFrame], DataFrame],
    plausible: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """``id, component`` of all items that are linked to another one.

    ``items`` has an ``id`` and its ``bands``; rows may repeat. ``load`` gets the ids
    of candidates and returns what comparing them takes, with a column
    ``sketch`` that is cheap to compare: ``plausible`` says whether two
    sketches may belong to similar items. ``confirm`` gets pairs ``a, b`` and
    the loaded table, and returns the pairs that are similar.
    """
    rows = items.select("id", F.explode("bands").alias("band"))
    # Most bands have one member. A window finds the others in one shuffle.
    band = Window.partitionBy("band")
    shared = rows.withColumns({"pivot": F.min("id").over(band), "last": F.max("id").over(band)}).where("pivot < last")
    members = shared.select("band", "id", "pivot").distinct()
    members = stage(members.withColumn("crowded", F.count(F.lit(1)).over(band) > 2), "band-members")
    content = load(members.select("id").distinct())

    def sketch_of(side: str) -> DataFrame:
        return content.select(F.col("id").alias(side), F.col("sketch").alias(f"s{side}"))

    alike = plausible(F.col("sa"), F.col("sb"))
    star = members.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).repartition("a").distinct()
    tried = stage(star.join(sketch_of("a"), "a").join(sketch_of("b"), "b").where(alike).select("a", "b"), "pairs")
    links = stage(confirm(tried, content), "links")
    # In a band of two, no pair is left.
    members = members.where("crowded")
    for most in (CLOSEST, None):
        labels = components(links)
        home = labels.select(F.col("id").alias("pivot"), F.col("component").alias("home"))
        known = stage(
            members.join(labels, "id", "left").join(home, "pivot", "left").select(
                "band", "id", F.coalesce("component", "id").alias("label"), F.coalesce("home", "pivot").alias("home")
            ),
            "labelled-members",
        )
        apart = known.where("label <> home").select("band", F.col("id").alias("a"), F.col("label").alias("la"))
        others = known.join(apart.select("band").distinct(), "band", "left_semi").select(
            "band", F.col("id").alias("b"), F.col("label").alias("lb"), (F.col("label") == F.col("home")).alias("settled")
        )
        pairs = (
            apart.join(sketch_of("a"), "a").join(others.join(sketch_of("b"), "b"), "band")
            .where((F.col("la") != F.col("lb")) & (F.col("settled") | (F.col("a") < F.col("b"))) & alike)
            .select("a", "b", differing_bits(F.col("sa"), F.col("sb"), range(4)).alias("distance")).distinct()
            .join(tried.select("a", "b"), ["a", "b"], "left_anti")
            .join(tried.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti")
        )
        if most:
            nearest = Window.partitionBy("a").orderBy("distance", "b")
            pairs = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most)
        pairs = stage(pairs.select("a", "b"), "pairs")
        if pairs.isEmpty():
            return labels
        tried = tried.unionAll(pairs)
        if most:
            # Pairs are left only in bands of members that had as many candidates as were tried.
            more = pairs.groupBy("a").count().where(F.col("count") >= most).select(F.col("a").alias("id"))
            bands = members.join(more, "id", "left_semi").select("band").distinct()
            members = members.join(bands, "band", "left_semi")
        # Components stand for the links they were made of.
        links = labels.toDF("a", "b").unionAll(stage(confirm(pairs, content), "links"))
    return components(links)


def confirmed(
    pairs: DataFrame, texts: DataFrame, sets_of: Callable[[list[str]], list[np.ndarray]], percent: int
) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets overlap in at least ``percent`` of their union.

    ``sets_of`` returns the sorted distinct shingle hashes of each text.
    The texts compared with one ``a`` follow it through a task one by one;
    a long list of them is split, with a copy of ``a`` for each part.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).cast("int").alias("parts"))
    anchors = parts.select(
        "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("rank"), F.col("a").alias("id")
    )
    others = pairs.join(parts, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("rank"), F.col("b").alias("id")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor = np.empty(0, np.uint64)
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                rows, found = batch.iloc[part], []
                for a, b, rank, own in zip(rows["a"], rows["id"], rows["rank"], sets_of(rows["text"].tolist())):
                    if rank == 0:
                        anchor = own
                        continue
                    common = len(np.intersect1d(anchor, own, assume_unique=True))
                    if 100 * common >= percent * (len(anchor) + len(own) - common):
                        found.append((a, b))
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (
        anchors.unionAll(others).join(texts.select("id", "text"), "id")
        .repartition("a", "part").sortWithinPartitions("a", "part", "rank")
        .select("a", "id", "rank", "text").mapInPandas(compare, "a long, b long")
    )
