"""Joins by zones give exactly the rows of the plain comparison."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import Row

from nogood.operators.violations import violations
from nogood.plans import zones
from nogood.plans.skew import SkewOptions

PLAIN = SkewOptions(theta_broadcast_rows=10**9)
ZONED = SkewOptions(theta_broadcast_rows=0)


def _value(v):
    # NaN never equals itself in Python; compare it by name.
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    return Counter(tuple(_value(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows: one value held by a third of the rows, exact copies,
    # NULLs, NaN, infinities and both zeros.
    rows = [Row(a=0, x=float(i % 13), d=datetime.date(2024, 1, 1 + i % 20), t=f"k{i % 3}")
            for i in range(120)]
    rows += [Row(a=i % 17, x=float(i % 29) / 3, d=datetime.date(2024, 2, 1 + i % 27), t=f"k{i % 4}")
             for i in range(200)]
    rows += [Row(a=5, x=2.0, d=datetime.date(2024, 2, 3), t="k1")] * 12
    rows += [Row(a=None, x=1.0, d=None, t="k0"), Row(a=3, x=None, d=datetime.date(2024, 1, 9), t=None)]
    rows += [Row(a=7, x=float("nan"), d=datetime.date(2024, 1, 5), t="k2")] * 3
    rows += [Row(a=8, x=float("inf"), d=datetime.date(2024, 1, 6), t="k3"),
             Row(a=9, x=-0.0, d=datetime.date(2024, 1, 7), t="k0"),
             Row(a=9, x=0.0, d=datetime.date(2024, 1, 7), t="k1"),
             Row(a=-4, x=float("-inf"), d=datetime.date(2023, 12, 31), t="k2")]
    return spark.createDataFrame(rows, "a int, x double, d date, t string")


@pytest.mark.parametrize("rule", [
    "¬(t0.r.a<t1.r.a^t0.r.t<>t1.r.t)",
    "¬(t0.r.a<=t1.r.a^t0.r.x>t1.r.x)",
    "¬(t0.r.a>t1.r.a^t0.r.x<=t1.r.x)",
    "¬(t0.r.a>=t1.r.a^t0.r.x<=t1.r.x^t0.r.t<>t1.r.t)",
    "¬(t0.r.x<t1.r.x^t0.r.a<t0.r.x)",
    "¬(t0.r.x>=t1.r.x^t0.r.a<t1.r.a)",
    "¬(t0.r.a<t1.r.x^t0.r.x>t1.r.a)",
    "¬(t0.r.d<t1.r.d^t0.r.a>t1.r.a)",
    "¬(t0.r.a<t1.r.a^t1.r.a<t2.r.a^t0.r.x>t2.r.x^t2.r.a<t2.r.x)",
])
def test_zoned_matches_plain(spark, table, rule):
    plain = violations(table, rule, skew_options=PLAIN)
    zoned = violations(table, rule, skew_options=ZONED)
    assert "__nogood_left_block" in zoned._jdf.queryExecution().analyzed().toString()
    expected = _rows(plain)
    assert sum(expected.values()) > 0
    assert _rows(zoned) == expected


def test_zoned_plan_has_no_product(spark, table):
    rule = "¬(t0.r.a<=t1.r.a^t0.r.x>t1.r.x)"
    plan = violations(table, rule, skew_options=ZONED)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_all_equal_values_under_strict_order(spark):
    df = spark.createDataFrame([Row(a=1, b=i) for i in range(50)], "a int, b int")
    zoned = violations(df, "¬(t0.r.a<t1.r.a)", skew_options=ZONED)
    assert zoned.count() == 0
    assert violations(df, "¬(t0.r.a<=t1.r.a)", skew_options=ZONED).count() == 2500


def test_large_integers_compare_exactly(spark):
    # As doubles, these neighbours would be equal.
    table = spark.range(400).selectExpr("id + 9007199254740992 AS a", "-id AS b")
    rule = "¬(t0.r.a<t1.r.a^t0.r.b>t1.r.b)"
    assert violations(table, rule, skew_options=ZONED).count() == 400 * 399 // 2


def test_ordered_columns_meet_few_rows(spark):
    # Both columns rise together but for one row, so few blocks can match.
    table = spark.range(10_000).selectExpr("id AS a", "IF(id = 5000, 4000, id) AS b")
    found = violations(table, "¬(t0.r.a<t1.r.a^t0.r.b>t1.r.b)", skew_options=ZONED)
    assert found.count() == 999


def test_blocks_follow_the_columns_that_agree(spark, monkeypatch):
    # a and b rise together but for one row; the column that the rule names first follows neither.
    met = []

    def stage(df, name, write=zones.stage):
        written = write(df, name)
        met.extend([written.count()] if name == "block-pairs" else [])
        return written

    monkeypatch.setattr(zones, "stage", stage)
    table = spark.range(10_000).selectExpr("id * 7919 % 10007 AS c", "id AS a", "IF(id = 5000, 4000, id) AS b")
    found = violations(table, "¬(t0.r.c>t1.r.c^t0.r.a<t1.r.a^t0.r.b>t1.r.b)", skew_options=ZONED).count()
    c = [i * 7919 % 10007 for i in range(10_000)]
    assert found == sum(c[i] > c[5000] for i in range(4001, 5000))
    assert met[0] < 500  # of 10,000 pairs of blocks


def test_broadcast_theta_join_spreads_streamed_rows(spark, table):
    # A tiny file split can hold many comparisons: once the pair count passes
    # the threshold the streamed side is dealt over several tasks.
    rule = "¬(t0.r.a<=t1.r.a^t0.r.x>t1.r.x)"
    spread = violations(table.coalesce(1), rule,
                        skew_options=SkewOptions(theta_spread_pairs=1, theta_pairs_per_task=1000))
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" in plan and "BroadcastNestedLoopJoin" in plan
    assert _rows(spread) == _rows(violations(table, rule, skew_options=PLAIN))


def test_spread_task_count_is_bounded(spark, table):
    from nogood.plans.violation_plan import spread_streamed

    opts = SkewOptions(theta_spread_pairs=1, theta_pairs_per_task=1, theta_max_tasks=20)
    cores = spark.sparkContext.defaultParallelism
    spread = spread_streamed(table, 10**6, opts)
    assert spread.rdd.getNumPartitions() == max(20, 2 * cores)
    assert _rows(spread) == _rows(table)
