"""Publishing deliveries in time order, each judged against what is out already.

A delivery is what arrived in one week, from Monday on. It is published whole
if few enough of its rows are bad, and held back for good otherwise. A row is
bad if it breaks a rule of its own, or if another row of the same delivery or
of a published one has the same key. So a decision depends on all earlier
ones, but only through the deliveries that hold the same keys: rows are
counted once by their week and the set of earlier weeks that share their key,
and the decisions are then read off these counts, week by week.

Rows with an equal row id are copies and count once. A null key matches
nothing. Rows without an arrival time belong to no delivery and are left out.
"""

from __future__ import annotations

import os
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_of(moment: Column) -> Column:
    """The Monday of the week that ``moment`` lies in."""
    return F.date_sub(F.to_date(moment), F.weekday(moment))


def bad_by_earlier_weeks(records: DataFrame, key: list[str]) -> DataFrame:
    """``week, earlier, rows, bad, doubtful``: counts that no decision changes.

    ``bad`` rows are bad in any case. The ``doubtful`` ones are bad if one of
    the weeks ``earlier`` gets published. ``records`` has ``week`` and
    ``broken``, whether a row breaks a rule of its own.
    """
    broken = F.sum(F.col("broken").cast("long"))
    complete = F.lit(True)
    for c in key:
        complete = complete & F.col(f"`{c}`").isNotNull()
    per_week = records.where(complete).groupBy(*key, "week").agg(F.count(F.lit(1)).alias("n"), broken.alias("broken"))
    weeks = F.collect_list(F.struct("week", "n", "broken"))  # one entry per week, however many rows share the key
    keyed = per_week.groupBy(*key).agg(weeks.alias("weeks"), F.array_sort(F.collect_list("week")).alias("all")).select(
        F.explode("weeks").alias("w"), "all"
    ).select(
        "w.week",
        F.filter("all", lambda other: other < F.col("w.week")).alias("earlier"),
        F.col("w.n").alias("rows"),
        F.when(F.col("w.n") > 1, F.col("w.n")).otherwise(F.col("w.broken")).alias("bad"),
    )
    loose = records.where(~complete).groupBy("week").agg(F.count(F.lit(1)).alias("rows"), broken.alias("bad"))
    loose = loose.select("week", F.array().cast("array<date>").alias("earlier"), "rows", "bad")
    return keyed.unionAll(loose).groupBy("week", "earlier").agg(
        F.sum("rows").alias("rows"), F.sum("bad").alias("bad"), F.sum(F.col("rows") - F.col("bad")).alias("doubtful")
    )


def publish(df: DataFrame, row_id: str, arrived: str, key: list[str], broken: Column, most_bad: int, out_dir: str) -> DataFrame:
    """``week, row_count, bad_count, published``: the decision on every delivery.

    A delivery with at most ``most_bad`` percent of bad rows is published.
    ``broken`` says which rows break a rule of their own; null is no. The rows
    are written under ``out_dir``, a new folder: to ``published`` or to
    ``held``, each partitioned by week.
    """
    spark = df.sparkSession
    rows = df.dropDuplicates([row_id]).withColumn("week", week_of(F.col(arrived))).where("week is not null")
    records = rows.select(*key, "week", F.coalesce(broken, F.lit(False)).alias("broken"))
    counts = bad_by_earlier_weeks(records, key).orderBy("week")
    decisions, published = [], set()
    for week, parts in groupby(counts.toLocalIterator(), key=lambda r: r.week):
        total = bad = 0
        for part in parts:
            total += part.rows
            bad += part.bad + (0 if published.isdisjoint(part.earlier) else part.doubtful)
        passes = 100 * bad <= most_bad * total
        decisions.append((week, total, bad, passes))
        if passes:
            published.add(week)
    decided = spark.createDataFrame(decisions, "week date, row_count long, bad_count long, published boolean")
    judged = rows.join(F.broadcast(decided.select("week", "published")), "week")  # one row per week
    for name, wanted in (("published", F.col("published")), ("held", ~F.col("published"))):
        judged.where(wanted).drop("published").write.partitionBy("week").parquet(os.path.join(out_dir, name))
    return decided
