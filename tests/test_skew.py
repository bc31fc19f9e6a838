"""Splitting hot keys gives exactly the rows of the plain join."""

from collections import Counter

import pytest
from pyspark.sql import Row

from nogood.operators.violations import violations
from nogood.plans import skew
from nogood.plans.skew import SkewOptions


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_split_join_matches_plain_join(spark):
    # Made-up rows: one key holds most rows, with copies, NULL keys and NULL values.
    rows = [Row(k=1, a=i % 7, b=i % 5) for i in range(300)]
    rows += [Row(k=1, a=3, b=2)] * 40
    rows += [Row(k=i % 9 + 2, a=i % 4, b=i % 3) for i in range(60)]
    rows += [Row(k=None, a=1, b=1)] * 5 + [Row(k=1, a=None, b=0)] * 3
    df = spark.createDataFrame(rows, "k int, a int, b int")
    rule = "¬(t0.x.k==t1.x.k^t0.x.a>t1.x.a^t0.x.b<=t1.x.b)"
    plain = violations(df, rule, skew_options=SkewOptions(enabled=False))
    split = violations(df, rule, skew_options=SkewOptions(hot_key_rows=40, max_split=4, sample_hits=10_000))
    assert "__nogood_copy_l" in " ".join(split._jdf.queryExecution().analyzed().toString().split())
    assert _rows(split) == _rows(plain)
    assert sum(_rows(plain).values()) > 0


def test_split_three_way_join(spark):
    rows = [Row(k=1, a=i % 11) for i in range(120)] + [Row(k=2, a=i) for i in range(8)]
    df = spark.createDataFrame(rows, "k int, a int")
    rule = "¬(t0.x.k==t1.x.k^t1.x.k==t2.x.k^t0.x.a<t1.x.a^t1.x.a<t2.x.a)"
    plain = violations(df, rule, skew_options=SkewOptions(enabled=False))
    split = violations(df, rule, skew_options=SkewOptions(hot_key_rows=30, max_split=3, sample_hits=10_000))
    assert _rows(split) == _rows(plain)


def _hot_rows(hot):
    return None if hot is None else sorted(tuple(r) for r in hot.collect())


def test_many_key_sets_in_one_job_match_one_at_a_time(spark):
    # Made-up rows: hot keys on k alone, on (k, s), a NULL-laden key set, and
    # a key set with no hot key at all.
    from nogood.plans.skew import hot_keys, hot_keys_many

    rows = [Row(k=1, s="a" if i % 3 else None, u=i) for i in range(90)]
    rows += [Row(k=None, s="b", u=i) for i in range(50)]
    rows += [Row(k=i % 6 + 2, s="c", u=i) for i in range(30)]
    df = spark.createDataFrame(rows, "k int, s string, u int")
    opts = SkewOptions(hot_key_rows=20, max_split=4, sample_hits=10_000)
    key_sets = [["k"], ["k", "s"], ["s"], ["u"]]
    together = [_hot_rows(h) for h in hot_keys_many(df, key_sets, opts)]
    alone = [_hot_rows(hot_keys(df, ks, opts)) for ks in key_sets]
    assert together == alone
    assert together[0] is not None and together[3] is None


def test_prefetched_hot_keys_give_the_same_violations(spark):
    from nogood.plans import violation_plan
    from nogood.plans.rule import Rule

    rows = [Row(k=1, j=i % 2, a=i % 7) for i in range(200)] + [Row(k=2, j=0, a=i) for i in range(9)]
    df = spark.createDataFrame(rows, "k int, j int, a int")
    opts = SkewOptions(hot_key_rows=30, max_split=3, sample_hits=10_000)
    texts = ["¬(t0.x.k==t1.x.k^t0.x.a<t1.x.a)", "¬(t0.x.k==t1.x.k^t0.x.j==t1.x.j^t0.x.a>t1.x.a)"]
    rules = [Rule.parse(t) for t in texts]
    cache: dict = {}
    violation_plan.prefetch_hot_keys(rules, lambda name: df, cache, opts)
    assert sum(1 for key in cache if isinstance(key[1], tuple) and key[0] == id(df)) == 2
    for rule in rules:
        fetched = violation_plan.build(rule, lambda name: df, skew_options=opts, hot_key_cache=cache)
        plain = violation_plan.build(rule, lambda name: df, skew_options=SkewOptions(enabled=False))
        assert _rows(fetched) == _rows(plain)


def test_split_join_with_a_repeated_key_column(spark):
    # Made-up rows: one column compared with two columns of the other row,
    # under a hot key.
    rows = [Row(k=1, j=1 if i % 3 else 2, a=i % 9) for i in range(150)] + [Row(k=2, j=2, a=i) for i in range(6)]
    df = spark.createDataFrame(rows, "k int, j int, a int")
    rule = "¬(t0.x.k==t1.x.k^t0.x.k==t1.x.j^t0.x.a<t1.x.a)"
    plain = violations(df, rule, skew_options=SkewOptions(enabled=False))
    split = violations(df, rule, skew_options=SkewOptions(hot_key_rows=30, max_split=3, sample_hits=10_000))
    assert _rows(split) == _rows(plain)
    assert sum(_rows(plain).values()) > 0


@pytest.mark.parametrize("rule", ["¬(t0.r.k==t1.r.k)", "¬(t0.r.k==t1.r.k^t0.r.v<>t1.r.v)"])
def test_rows_alike_after_projection_are_spread(spark, tmp_path, rule):
    # One key, and a value that 97% of its rows share.
    path = str(tmp_path / "rows")
    spark.range(4000).selectExpr("1 AS k", "IF(id % 33 = 0, id, -1) AS v").write.parquet(path)
    table = spark.read.parquet(path)
    options = SkewOptions(hot_key_rows=500, sample_hits=10_000)
    cells = []

    def watch(df, keys, hot, tag, attach=skew._with_cells):
        cells.append(attach(df, keys, hot, tag))
        return cells[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "_with_cells", watch)
        found = violations(table, rule, skew_options=options)
    sizes = [r["count"] for r in cells[0].where("__nogood_copy_l = 0").groupBy("__nogood_cell_l").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 650
    assert found.count() == violations(table, rule, skew_options=SkewOptions(enabled=False)).count()
