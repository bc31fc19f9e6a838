"""Covers are checked against the rules themselves, and in size against a smallest one."""

import random
from itertools import combinations, permutations

import pandas as pd
from nogood.operators import staff_cover


def violations(records):
    """Sets of row ids that break a rule together; ``records`` maps ids to (key, group, head, rank, pay)."""
    found = {1: set(), 2: set(), 3: set()}
    for (i, a), (j, b) in combinations(records.items(), 2):
        if a[0] is not None and a[0] == b[0]:
            found[1].add(frozenset((i, j)))
        if None not in (a[1], a[2], b[2]) and a[1] == b[1] and a[2] != b[2]:
            found[2].add(frozenset((i, j)))
    groups = {}
    for i, r in records.items():
        if None not in (r[1], r[3], r[4]):
            groups.setdefault(r[1], []).append((i, r[3], r[4]))
    for members in groups.values():
        steps = {i: [j for j, rank, pay in members if rank > r and pay < p] for i, r, p in members}
        found[3] |= {frozenset((i, j, k)) for i in steps for j in steps[i] for k in steps[j]}
    return found


def smallest_cover(sets, ids):
    sets = [s for s in sets if not any(o < s for o in sets)]

    def search(left, budget):
        if not left:
            return True
        return budget > 0 and any(search([s for s in left if i not in s], budget - 1) for i in min(left, key=len))

    return next(n for n in range(len(ids) + 1) if search(sets, n))


def check(records, removed):
    """``removed`` clears all violations, and every record in it is needed, for the rule given."""
    found = violations(records)
    assert not any(s.isdisjoint(removed) for sets in found.values() for s in sets)
    for i, rule in removed.items():
        alone = [n for n in (1, 2, 3) if any(s & removed.keys() == {i} for s in found[n])]
        assert alone and alone[0] == rule, (i, rule, alone)
    return found


SCHEMA = "rid long, ID long, Department string, Manager string, Grade int, Salary long, own int"


def cover(spark, records):
    rows = [(i, *r, 0) for i, r in records.items()]
    df = spark.createDataFrame(rows + rows[:3], SCHEMA)  # some copies
    return {r.rid: r.rule for r in staff_cover.staff_cover(
        df, "rid", "ID", "Department", "Manager", "Grade", "Salary").collect()}


def made_up(rng, size, departments):
    def maybe(value):
        return None if rng.random() < 0.07 else value

    return {
        i: (maybe(rng.randrange(size)), maybe(rng.choice(departments)), maybe(rng.choice("XXXXYZ")),
            maybe(rng.randrange(5)), maybe(rng.randrange(6) * 100))
        for i in range(size)
    }


def test_covers_of_small_tables(spark):
    """Many small made-up tables at once: their keys and departments never meet."""
    rng, records, parts = random.Random(1), {}, []
    for t in range(60):
        part = {
            1000 * t + i: (None if r[0] is None else 1000 * t + r[0], None if r[1] is None else f"{t}{r[1]}", *r[2:])
            for i, r in made_up(rng, rng.randrange(2, 13), ["A", "A", "B"]).items()
        }
        parts.append(part)
        records |= part
    removed = cover(spark, records)
    check(records, removed)
    for part in parts:
        sets = [s for found in violations(part).values() for s in found]
        assert len(removed.keys() & part.keys()) <= 3 * smallest_cover(sets, part)


def test_large_departments_and_empty_tables(spark):
    records = made_up(random.Random(2), 400, ["A", "A", "A", "B"])
    removed = cover(spark, records)
    check(records, removed)
    assert cover(spark, {}) == {}
    assert cover(spark, {1: (None,) * 5, 2: (None,) * 5}) == {}


def test_chains_are_found_in_any_order():
    rng = random.Random(4)
    for _ in range(300):
        places = [(rng.randrange(4), rng.randrange(6)) for _ in range(rng.randrange(1, 7))]
        steps = staff_cover.Steps()
        for place in places[:-1]:
            steps.add(*place)

        def chained(of):
            return any(a[0] < b[0] < c[0] and a[1] > b[1] > c[1] for a, b, c in permutations(of, 3))

        assert bool(steps.find()) == chained(places[:-1])
        if not chained(places[:-1]):
            assert steps.completes(*places[-1]) == chained(places)
