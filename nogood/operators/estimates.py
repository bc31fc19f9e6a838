"""Estimating the size of a rule's violation set without forming every pair.

A rule with no equality predicate compares every row with every other row.
For a count, most of that work can be skipped:

* the number of violating pairs is the number of rows that can stand for ``t0``
  times their mean *degree* (how many rows one violates the rule with). A uniform sample of
  probe rows is compared with the whole table, giving exact degrees for the
  probes; the sample grows until the 95% interval of the mean is within the
  requested relative error;
* the number of rows involved in some violation is the table's row count
  times the share of probes that are involved (as ``t0`` or ``t1``), with a
  binomial interval.

Probes are few, so they are broadcast (their count is checked first) and
the full table streams past them. When the whole table is no larger than
the probe limit, the answer is computed exactly the same way with every row
as a probe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.plans import violation_plan
from nogood.plans.rule import Rule

Z95 = 1.959963984540054


@dataclass(frozen=True)
class EstimateOptions:
    rel_error: float = 0.05
    z: float = Z95
    first_probes: int = 4_000
    max_probes: int = 200_000
    seed: int = 17


def _sides(rule: Rule, df: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Filtered, renamed sides for the two variables and the joining condition."""
    a, b = rule.variables
    cols = list(df.columns)

    def side(v: str) -> DataFrame:
        s = df.selectExpr(*[f"`{c}` AS `{violation_plan.out_name(v, c)}`" for c in cols])
        own = [violation_plan.predicate_sql(p) for p in rule.predicates if p.variables() <= {v}]
        return s.where(" AND ".join(own)) if own else s

    cross = [violation_plan.predicate_sql(p) for p in rule.predicates if len(p.variables()) == 2]
    return side(a), side(b), F.expr(" AND ".join(cross) if cross else "true")


def _with_probe_id(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.monotonically_increasing_id())


def _degrees(probes: DataFrame, others: DataFrame, cond: Column, probe_id: str,
             broadcast: bool) -> DataFrame:
    """``probe_id, degree``: exact matches of each probe in ``others``.

    Probes are broadcast only when their number is within the probe limit.
    """
    build = F.broadcast(probes) if broadcast else probes
    if broadcast:
        others = violation_plan.spread_streamed(others, probes.count())
    matched = others.join(build, cond, "inner").groupBy(probe_id).agg(
        F.count(F.lit(1)).alias("degree")
    )
    return probes.select(probe_id).join(matched, probe_id, "left").select(
        probe_id, F.coalesce("degree", F.lit(0)).alias("degree")
    )


def _sample(df: DataFrame, n: int, size: int, seed: int) -> DataFrame:
    if size >= n:
        return df
    return df.sample(withReplacement=False, fraction=min(1.0, size / n), seed=seed)


def estimate_pairs(rule: Rule, df: DataFrame, opts: EstimateOptions = EstimateOptions()) -> DataFrame:
    """One row ``violations``: the (estimated) number of satisfying ordered pairs.

    Exact when the table has at most ``max_probes`` rows, and whenever the
    sampled degrees are all zero and the sample is the whole table.
    """
    spark = df.sparkSession
    left, right, cond = _sides(rule, df)
    n = left.count()  # probes are drawn from the rows that pass the first variable's own predicates
    if max(n, right.count()) <= opts.max_probes:
        # Small enough for an exact count: the table side is bounded by the
        # probe limit, so it may be broadcast; no per-probe grouping needed.
        streamed = violation_plan.spread_streamed(right, n, plan_rows=n)
        exact = streamed.join(F.broadcast(left), cond, "inner").count()
        return spark.createDataFrame([(float(exact),)], "violations double")
    size, seed = min(n, opts.first_probes), opts.seed
    while True:
        probes = _with_probe_id(_sample(left, n, size, seed), "__probe").cache()
        taken = probes.count()
        small = taken <= opts.max_probes
        stats = _degrees(probes, right, cond, "__probe", small).agg(
            F.sum("degree").alias("total"), F.stddev_samp("degree").alias("sd")
        ).collect()[0]
        probes.unpersist()
        total = float(stats["total"] or 0)
        if size >= n:
            return spark.createDataFrame([(total * 1.0,)], "violations double")
        mean = total / taken if taken else 0.0
        sd = float(stats["sd"] or 0.0)
        if mean > 0 and opts.z * sd / math.sqrt(taken) <= opts.rel_error * mean:
            return spark.createDataFrame([(mean * n,)], "violations double")
        needed = (opts.z * sd / (opts.rel_error * mean)) ** 2 if mean > 0 else 4 * taken
        size = min(n, max(2 * taken, int(needed * 1.2)))
        if size > opts.max_probes:
            size = n
        seed += 1


def estimate_involved_rows(rule: Rule, df: DataFrame, row_id: str,
                           opts: EstimateOptions = EstimateOptions()) -> DataFrame:
    """One row ``rids``: the (estimated) number of distinct ``row_id`` values
    that take part, as ``t0`` or ``t1``, in some violation."""
    spark = df.sparkSession
    rows = df.dropDuplicates([row_id])
    n = rows.count()
    size, seed = (n if n <= opts.max_probes else opts.first_probes), opts.seed
    a, b = rule.variables
    while True:
        probes = _sample(rows, n, size, seed).cache()
        taken = probes.count()
        p_left, p_right, _ = _sides(rule, probes)
        f_left, f_right, cond = _sides(rule, df)
        hint = F.broadcast if taken <= opts.max_probes else (lambda d: d)
        if taken <= opts.max_probes:
            f_left, f_right = (violation_plan.spread_streamed(f, taken) for f in (f_left, f_right))
        as_first = f_right.join(hint(p_left), cond, "inner").select(
            F.col(violation_plan.out_name(a, row_id)).alias("rid")
        )
        as_second = f_left.join(hint(p_right), cond, "inner").select(
            F.col(violation_plan.out_name(b, row_id)).alias("rid")
        )
        involved = as_first.unionAll(as_second).distinct().count()
        probes.unpersist()
        if size >= n:
            return spark.createDataFrame([(float(involved),)], "rids double")
        q = involved / taken if taken else 0.0
        if q > 0 and opts.z * math.sqrt(q * (1 - q) / taken) <= opts.rel_error * q:
            return spark.createDataFrame([(q * n,)], "rids double")
        needed = (opts.z ** 2) * (1 - q) / (q * opts.rel_error ** 2) if q > 0 else 4 * taken
        size = min(n, max(2 * taken, int(needed * 1.2)))
        if size > opts.max_probes:
            size = n
        seed += 1
