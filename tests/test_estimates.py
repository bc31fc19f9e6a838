"""Estimates are exact on small tables and within 5% when sampling."""

from nogood.jobs.estimates import MOONS_PERIOD_TYPE, approx_violation_pairs
from nogood.operators import estimates
from nogood.plans.rule import Rule

from oracle import duck

PAIRS_SQL = """SELECT count(*) FROM exoplanets a, exoplanets b
WHERE a.ConfirmedMoons >= b.ConfirmedMoons AND a.OrbitalPeriod <= b.OrbitalPeriod AND a.Type <> b.Type"""
ROWS_SQL = """SELECT count(DISTINCT rid) FROM (
  SELECT a.rid FROM exoplanets a, exoplanets b
  WHERE a.ConfirmedMoons >= b.ConfirmedMoons AND a.OrbitalPeriod <= b.OrbitalPeriod AND a.Type <> b.Type
  UNION ALL
  SELECT b.rid FROM exoplanets a, exoplanets b
  WHERE a.ConfirmedMoons >= b.ConfirmedMoons AND a.OrbitalPeriod <= b.OrbitalPeriod AND a.Type <> b.Type)"""


def test_exact_on_small_tables(spark, odd):
    planets = spark.read.parquet(f"{odd}/exoplanets.parquet")
    con = duck(odd)
    rule = Rule.parse(MOONS_PERIOD_TYPE)
    pairs = con.execute(PAIRS_SQL).fetchone()[0]
    assert estimates.estimate_pairs(rule, planets).collect()[0][0] == pairs
    assert approx_violation_pairs(spark, odd).collect()[0][0] == pairs
    assert estimates.estimate_involved_rows(rule, planets, "rid").collect()[0][0] == con.execute(ROWS_SQL).fetchone()[0]


def test_sampled_within_five_percent(spark, sf001):
    planets = spark.read.parquet(f"{sf001}/exoplanets.parquet")
    exact_pairs = duck(sf001).execute(PAIRS_SQL).fetchone()[0]
    exact_rows = duck(sf001).execute(ROWS_SQL).fetchone()[0]
    opts = estimates.EstimateOptions(first_probes=200, max_probes=1200)
    rule = Rule.parse(MOONS_PERIOD_TYPE)
    got_pairs = estimates.estimate_pairs(rule, planets, opts).collect()[0][0]
    got_rows = estimates.estimate_involved_rows(rule, planets, "rid", opts).collect()[0][0]
    assert abs(got_pairs - exact_pairs) <= 0.05 * exact_pairs
    assert abs(got_rows - exact_rows) <= 0.05 * exact_rows


def test_estimate_of_a_rule_with_a_row_filter(spark):
    table = spark.createDataFrame([(i, i % 10) for i in range(3000)], "a int, b int")
    rule = Rule.parse("¬(t0.t.a<t1.t.a^t0.t.a<t0.t.b)")
    exact = sum(2999 - a for a in range(3000) if a < a % 10)
    assert estimates.estimate_pairs(rule, table).collect()[0][0] == exact
    few = estimates.EstimateOptions(first_probes=500, max_probes=2500)
    rule_with_filter = Rule.parse("¬(t0.t.a>=t1.t.b^t0.t.a>t0.t.b)")
    exact = sum(300 * min(a + 1, 10) for a in range(3000) if a > a % 10)
    assert abs(estimates.estimate_pairs(rule_with_filter, table, few).collect()[0][0] - exact) <= 0.05 * exact
