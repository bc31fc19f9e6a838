"""Checking only what changed, and keeping a store of violations up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.plans import violation_plan
from nogood.plans.rule import Rule


def delta_violations(rule: Rule, old: DataFrame, new: DataFrame) -> DataFrame:
    """Violations over ``old`` and ``new`` together that involve a ``new`` row.

    With variables v1..vk in order, the assignments with at least one new
    row split without overlap by the first variable bound to a new row: for
    the i-th term, v1..v(i-1) range over old rows, vi over new rows and the
    rest over all rows. The union is exactly the bag of such violations, and
    every term joins against the (usually small) new rows.
    """
    variables = rule.variables
    everything = old.unionByName(new)
    terms = []
    for i, _ in enumerate(variables):
        binding = {}
        for j, v in enumerate(variables):
            binding[v] = old if j < i else new if j == i else everything
        terms.append(violation_plan.build(rule, lambda _t: everything, bind=binding))
    return reduce(DataFrame.unionAll, terms)


def upsert_first_seen(store: str, pairs: DataFrame, keys: list[str], load: int) -> DataFrame:
    """Record in the folder ``store`` which ``pairs`` were seen in ``load``.

    Returns the store: one row per key with ``first_load``, the earliest load
    in which the key was seen. Each load only appends what the store does not
    know yet, so repeating one changes nothing, and a load that was cut short
    can be run again.
    """
    spark = pairs.sparkSession
    incoming = pairs.select(*keys).distinct().withColumn("first_load", F.lit(load))
    incoming.limit(0).write.mode("ignore").parquet(store)
    known = spark.read.schema(incoming.schema).parquet(store).where(F.col("first_load") <= load)
    incoming.join(known, keys, "left_anti").write.mode("append").parquet(store)
    stored = spark.read.schema(incoming.schema).parquet(store)
    return stored.groupBy(*keys).agg(F.min("first_load").alias("first_load"))
