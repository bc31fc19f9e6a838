"""Discovered rules equal those found by testing every rule on all pairs."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest
from nogood.operators import near_rules

IMPLIED = {"==": {"==", "<=", ">="}, "<": {"<", "<=", "<>"}, ">": {">", ">=", "<>"}, "<>": {"<>"}, "<=": {"<="}, ">=": {">="}}
SWAPPED = {"<": ">", ">": "<", "<=": ">=", ">=": "<=", "==": "==", "<>": "<>"}


def all_errors(rows, columns, texts):
    """Error of every rule of up to three predicates; rules are sets of ``(column, operator)``."""
    holds = {}
    for i, c in enumerate(columns):
        values = [r[i] for r in rows]
        order = {v: k for k, v in enumerate(sorted({v for v in values if v is not None and v == v}))}
        place = np.array([-1 if v is None else order.get(v, len(order)) for v in values])  # NaN comes last
        a, b = place[:, None], place[None, :]
        known = (a >= 0) & (b >= 0) & ~np.eye(len(rows), dtype=bool)
        signs = {"==": a == b, "<>": a != b} | ({} if c in texts else {"<": a < b, "<=": a <= b, ">": a > b, ">=": a >= b})
        holds[c] = {op: np.packbits(known & sign) for op, sign in signs.items()}
    pairs, errors = len(rows) * (len(rows) - 1), {}
    for size in (1, 2, 3):
        for chosen in combinations(columns, size):
            for ops in product(*[holds[c] for c in chosen]):
                bits = holds[chosen[0]][ops[0]]
                for c, op in zip(chosen[1:], ops[1:]):
                    bits = bits & holds[c][op]
                errors[frozenset(zip(chosen, ops))] = int(np.bitwise_count(bits).sum()) / pairs
    return errors


def covers(general, special):
    special = dict(special)
    return any(
        all(c in special and op in IMPLIED[special[c]] for c, op in side)
        for side in (general, [(c, SWAPPED[op]) for c, op in general])
    )


def check(found, errors, most, slack):
    """The promises of a discovery whose errors are estimated to within ``slack``."""
    rules = {}
    for r in found:
        parts = [p.replace("t0.t.", "").replace("t1.t.", "") for p in r.rule[2:-1].split("^")]
        parsed = [next((p.split(op)[0], op) for op in ("==", "<>", "<=", ">=", "<", ">") if op in p) for p in parts]
        assert [c for c, _ in parsed] == sorted(c for c, _ in parsed)
        rules[frozenset(parsed)] = r.error
    for rule, error in rules.items():
        assert abs(error - errors[rule]) <= slack and errors[rule] <= most + slack
        assert not any(covers(other, rule) for other in rules if other != rule)
    for rule, error in errors.items():
        assert error > most - slack or any(covers(r, rule) for r in rules), rule


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(8)

    def row():
        a = rng.gauss(0, 1)
        return (
            rng.choice([None, a, float(round(a)), math.nan, -0.0, 0.0, math.inf]) if rng.random() < 0.1 else a, a + rng.gauss(0, 0.02),
            rng.choice("pq") if rng.random() > 0.02 else None, 2**60 + rng.randrange(40),
        )

    return [row() for _ in range(1500)]


SCHEMA = "a double, b double, c string, d long, id int, code array<int>"


def test_sampled_pairs_are_close(spark, made_up, monkeypatch):
    rows = [(*r, i, [1]) for i, r in enumerate(made_up)]
    df = spark.createDataFrame(rows + rows[:50], SCHEMA)
    errors = all_errors(made_up, ["a", "b", "c", "d"], {"c"})
    check(near_rules.discover_near_rules(df, "t", "id").collect(), errors, 0.01, 1e-9)
    monkeypatch.setattr(near_rules, "BLOCK", 200)
    monkeypatch.setattr(near_rules, "PAIRS", 150_000)
    check(near_rules.discover_near_rules(df, "t", "id").collect(), errors, 0.01, 0.0015)


def test_tables_without_pairs(spark):
    for rows in ([], [(1.0, 2.0, "x", 3, 1, None)]):
        found = near_rules.discover_near_rules(spark.createDataFrame(rows, SCHEMA), "t", "id").collect()
        assert all(r.error == 0 for r in found)
