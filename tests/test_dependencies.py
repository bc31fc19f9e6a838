"""Dependencies between columns equal those counted row by row."""

from collections import Counter
from itertools import permutations

import pytest

from nogood.jobs import quality
from nogood.operators import profiling


def by_hand(rows, columns):
    """Share of rows to remove for each ``lhs -> rhs``."""
    errors = {}
    for lhs, rhs in permutations(columns, 2):
        votes: dict = {}
        for r in rows:
            if r[lhs] is not None and r[rhs] is not None:
                votes.setdefault(r[lhs], Counter())[r[rhs]] += 1
        n = sum(c.total() for c in votes.values())
        errors[lhs, rhs] = (n - sum(max(c.values()) for c in votes.values())) / n if n else 0.0
    return errors


def test_dependencies_of_employees(spark, odd):
    rows = spark.read.parquet(f"{odd}/employees.parquet").collect()
    expected = by_hand(rows, quality.FD_CANDIDATES)
    got = {(r.lhs, r.rhs): r.g3 for r in quality.discover_approximate_fds(spark, odd).collect()}
    assert got == pytest.approx(expected)
    exact = {(r.lhs, r.rhs) for r in quality.discover_exact_fds(spark, odd).collect()}
    assert exact == {pair for pair, error in expected.items() if error == 0}


def test_columns_of_nulls(spark):
    table = spark.createDataFrame([(1, None, "x"), (1, None, "y")], "a int, b string, `c d` string")
    got = {(r.lhs, r.rhs): r.g3 for r in profiling.approximate_dependencies(table, ["a", "b", "c d"]).collect()}
    assert got == {p: 0.5 if p == ("a", "c d") else 0.0 for p in permutations(["a", "b", "c d"], 2)}
