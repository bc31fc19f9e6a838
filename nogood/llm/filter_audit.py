"""What each of several corpus filters removes, in every order they could run in.

Filters overlap: a short text is often repetitive too, and whichever filter
runs first gets the credit for removing it. The audit therefore counts
documents by the exact combination of filters they fail, and reads every
order off those few counts instead of running the filters again.

One filter is a question about the whole table: is there an earlier document
with the same text? It is a semi-join on the text's hash, the text itself and
a smaller id. Only texts whose hash occurs more than once take part. A text
that many documents share is dealt over several tasks, so no task gets a
whole group of copies.

A null text counts as empty, and so does a null part. Documents without an id
have no earlier copy and no labels; each counts on its own. Rows that share an
id are one document, which fails every filter that one of them fails.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.session import stage

#: Copies of one text that go to one task.
COPIES_PER_TASK = 50_000
#: Most texts dealt over several tasks; the list of them is broadcast.
HOT_TEXTS = 1_000


def words(text: Column) -> Column:
    """Runs of characters between spaces, tabs and line ends."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: too short, too repetitive, too many capitals, leftover markup."""
    text = F.coalesce(text, F.lit(""))
    found = words(text)
    return {
        "A": F.size(found) < 50,
        "B": 100 * F.size(F.array_distinct(found)) < 65 * F.size(found),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``: documents whose text some document with a smaller id has too."""
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    shared = stage(texts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-hashes")
    shared = shared.withColumn("parts", F.ceil(F.col("n") / COPIES_PER_TASK).cast("int"))
    largest = shared.where("parts > 1").orderBy(F.desc("n")).limit(HOT_TEXTS).select("hash", "parts")

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(largest), "hash", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    def for_each_part(rows: DataFrame) -> DataFrame:
        return dealt(rows).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    rows = dealt(texts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    copied = stage(rows.join(for_each_part(shared.select("hash")), ["hash", "part"], "left_semi"), "shared-texts")
    first = for_each_part(copied.groupBy("hash", "text").agg(F.min("id").alias("first")))
    a, b = copied.alias("a"), first.alias("b")
    earlier = (
        (F.col("a.hash") == F.col("b.hash")) & (F.col("a.part") == F.col("b.part"))
        & (F.col("a.text") == F.col("b.text")) & (F.col("b.first") < F.col("a.id"))
    )
    return a.join(b, earlier, "left_semi").select("id").distinct()


def failed_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    copies: str,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """``part, fails, good, toxic``: one row per document.

    Bit ``i`` of ``fails`` is set if the document fails the filter at place
    ``i``: those of ``filters`` in their order, then the one named ``copies``
    for texts that an earlier document has. ``labels`` has ``quality`` and
    ``toxic`` (1 or 0) for some of the ids.
    """
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    own = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        bits.alias("fails"),
        F.lit(False).alias("good"),
        F.lit(False).alias("toxic"),
    )
    nothing, no_part = F.lit(0).alias("fails"), F.lit(None).cast("string").alias("part")
    repeated = later_copies(docs, id_col, text_col).select(
        "id", no_part, F.lit(1 << len(filters)).alias("fails"), F.lit(False).alias("good"), F.lit(False).alias("toxic")
    )
    known = labels.select(
        F.col(id_col).alias("id"), no_part, nothing,
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
    )
    merged = own.unionAll(repeated).unionAll(known).where("id is not null").groupBy("id").agg(
        F.max("part").alias("part"), F.bit_or("fails").alias("fails"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    return merged.where("part is not null").drop("id").unionAll(own.where("id is null").drop("id"))


def audit(failed: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step in that order.

    ``failed`` is the result of :func:`failed_filters` and ``names`` has one
    letter per filter, in the order of its bits. The filter at ``step``
    removes ``removed`` documents and leaves ``kept``; ``redundant`` more fail
    it but are gone already, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the labelled ones among the removed.
    ``shapley`` sums what the filter removes over all orders: its fair share,
    once divided by their number.

    The number of orders grows as the factorial of the number of filters.
    """
    count = len(names)
    combinations = failed.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("toxic").cast("long")).alias("toxic")
    )
    # What a filter does depends on the set of filters before it, not on their order.
    cases = combinations.withColumn("own", F.explode(F.array(*[F.lit(1 << i) for i in range(count)]))).withColumn(
        "before", F.explode(F.sequence(F.lit(0), F.lit((1 << count) - 1)))
    ).where("before & own = 0")
    gone, caught = F.expr("fails & before <> 0"), F.expr("fails & own <> 0")

    def total(what: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    effects = stage(cases.groupBy("part", "own", "before").agg(
        total("n", ~gone & ~caught).alias("kept"),
        total("n", ~gone & caught).alias("removed"),
        total("n", gone & caught).alias("redundant"),
        total("n", F.expr("fails = own")).alias("unique_fails"),
        total("good", ~gone & caught).alias("good_lost"),
        total("toxic", ~gone & caught).alias("toxic_lost"),
    ), "filter-effects")
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        ("".join(order), step + 1, bit[name], sum(bit[earlier] for earlier in order[:step]))
        for order in permutations(names) for step, name in enumerate(order)
    ]
    orders = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    share = effects.join(F.broadcast(orders.groupBy("own", "before").count()), ["own", "before"]).groupBy("part", "own").agg(
        F.sum(F.col("removed") * F.col("count")).alias("shapley")
    )
    return effects.join(share, ["part", "own"]).join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
