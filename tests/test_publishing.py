"""Weekly publishing equals a plain loop over the deliveries."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from nogood.jobs import quality
from nogood.operators import publishing


def by_hand(rows, most_bad):
    """``rows``: (rid, key or None, arrival, broken)."""
    weeks = {}
    for rid, key, arrived, broken in set(rows):
        if arrived is not None:
            day = arrived.date()
            weeks.setdefault(day - dt.timedelta(days=day.weekday()), []).append((rid, key, broken))
    out, decisions = [], []
    for week, delivery in sorted(weeks.items()):
        keys = {}
        for rid, key, _ in [*out, *delivery]:
            keys.setdefault(key, set()).add(rid)
        bad = sum(bool(broken) or (key is not None and len(keys[key]) > 1) for _, key, broken in delivery)
        passes = 100 * bad <= most_bad * len(delivery)
        decisions.append((week, len(delivery), bad, passes))
        out += delivery if passes else []
    return decisions


def test_deliveries_of_timesheets(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = [
            (r.rid, None if None in (r.EmpID, r.ProjID, r.WeekStart) else (r.EmpID, r.ProjID, r.WeekStart), r.LoadedAt,
             r.Bonus is not None and r.Hours is not None and r.Bonus < r.Hours)
            for r in spark.read.parquet(f"{folder}/timesheets.parquet").collect()
        ]
        got = sorted(map(tuple, quality.timesheets_weekly_publish(spark, folder).collect()))
        assert got == by_hand(rows, 1)


SCHEMA = "rid long, k string, arrived timestamp_ntz, broken boolean"


@pytest.mark.parametrize("seed", range(3))
def test_decisions_that_depend_on_each_other(spark, tmp_path, seed):
    """Made up: keys repeat within and across weeks, some rows are broken or have nulls."""
    rng, start = random.Random(seed), dt.datetime(2024, 1, 1)
    rows = [
        (i, rng.choice([None, *map(str, range(150))]), start + dt.timedelta(hours=rng.randrange(24 * 7 * 12)), rng.choice([None, False, False, rng.random() < 0.3]))
        for i in range(120)
    ]
    df = spark.createDataFrame(rows + rows[:9] + [(999, "a", None, True)], SCHEMA)
    expected = by_hand(rows, 40)
    assert len({d[3] for d in expected}) == 2  # some pass, some don't
    for run in ("first", "again"):
        got = publishing.publish(df, "rid", "arrived", ["k"], F.col("broken"), 40, str(tmp_path / run))
        assert sorted(map(tuple, got.collect())) == expected
        for name, passes in (("published", True), ("held", False)):
            written = spark.read.parquet(str(tmp_path / run / name))
            assert {(r.week, r["count"]) for r in written.groupBy("week").count().collect()} == {d[:2] for d in expected if d[3] == passes}


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert publishing.publish(empty, "rid", "arrived", ["k"], F.col("broken"), 1, str(tmp_path / "out")).isEmpty()
