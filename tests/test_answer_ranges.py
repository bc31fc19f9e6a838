"""Ranges equal the extremes over every possible choice of records."""

import random
from itertools import product

from nogood.jobs import quality
from nogood.operators import answer_ranges


def by_hand(records):
    """``{group: ranges}`` of ``(key, group, amount)`` records, from all choices of one record per key."""
    keys = {}
    for key, group, amount in records:
        keys.setdefault((key,) if key is not None else object(), []).append((group, amount or 0))
    found = {}
    for truth in product(*keys.values()):
        for group in {g for _, g, _ in records if g is not None}:
            amounts = [a for g, a in truth if g == group]
            found.setdefault(group, set()).add((len(amounts), sum(amounts)))
    return {
        g: (min(n for n, _ in t), max(n for n, _ in t), min(s for _, s in t), max(s for _, s in t)) for g, t in found.items()
    }


def test_all_choices_of_records(spark):
    rng = random.Random(9)
    for size in (0, 1, 11):
        records = [
            (rng.choice([None, 1, 2, 3, 4, 5]), rng.choice(["a", "b", "c", None]), rng.choice([None, -5, 10, 20, 30])) for _ in range(size)
        ]
        rows = [(i, *r, 0) for i, r in enumerate(records)]
        df = spark.createDataFrame(rows + rows[:2], "rid long, k int, g string, v long, amount int")
        assert {r[0]: tuple(r)[1:] for r in answer_ranges.ranges_by_group(df, "rid", "k", "g", "v").collect()} == by_hand(records)


def test_departments(spark, odd):
    records = {r.rid: r for r in spark.read.parquet(f"{odd}/employees.parquet").collect()}.values()
    keys = {}
    for r in records:
        keys.setdefault(r.ID if r.ID is not None else f"record {r.rid}", []).append(r)
    expected = {}
    for same in keys.values():
        for d in {r.Department for r in same} - {None}:
            pay = [(r.Salary or 0) if r.Department == d else 0 for r in same]
            inside = [r.Department == d for r in same]
            ends = expected.setdefault(d, [0, 0, 0, 0])
            for i, end in enumerate((min(inside), max(inside), min(pay), max(pay))):
                ends[i] += end
    assert {r.Department: list(r)[1:] for r in quality.department_payroll_range(spark, odd).collect()} == expected
