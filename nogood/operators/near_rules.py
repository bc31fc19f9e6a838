"""Discovering rules that nearly hold, with their error rates.

A rule of a few predicates ``t0.C op t1.C`` is judged by the share of ordered
pairs of rows that satisfy it. There are thousands of such rules, and they all
ask the same of a pair: how do its rows compare in each column (less, equal,
greater, or not at all because of a null)? So pairs are compared once, the
combinations of outcomes are counted, and the error of every rule is read off
these counts. The counts are as many as there are combinations of outcomes in
three columns, however large the table is.

Comparing all pairs of a large table would take the square of its size. Rows
are dealt at random into blocks instead, in random order, and each is compared
with the rows that follow it in its block (from the last on to the first), as
many as it takes to compare ``PAIRS`` pairs in the whole table, and at least
one. Every row is thus in equally many pairs. An error of 1% is then off by
less than 0.0001, and a table of up to one block has all its pairs compared.

Rules are searched from the most general on: one that nearly holds makes all
rules that it covers needless.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nogood.functions.grammar import MIRRORED, OUTCOMES

#: Pairs of rows to compare, at least.
PAIRS = 20_000_000
#: Rows in a block, about.
BLOCK = 8192

#: Outcome of a comparison in two bits, and its bit in a set of outcomes: less 1, equal 2, greater 4.
NOTHING, LESS, EQUAL, GREATER = range(4)


def _ranks(column: pa.Array) -> np.ndarray:
    """Places of values in sorted order, equal ones alike, and -1 for null. NaN comes last."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_floating(column.type):
        values = column.to_numpy(zero_copy_only=False)
        ranks = np.unique(values, return_inverse=True)[1]
    else:
        distinct = column.dictionary_encode()
        order = pc.array_sort_indices(distinct.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        codes = distinct.indices.fill_null(0).to_numpy(zero_copy_only=False)
        ranks = place[codes] if len(place) else np.zeros(len(column), np.int64)
    return np.where(column.is_null().to_numpy(zero_copy_only=False), -1, ranks)


def outcome_counts(df: DataFrame, columns: list[str], row_id: str) -> DataFrame:
    """``code, n``: compared pairs by their outcomes, two bits per column.

    The first column has the lowest bits. Rows with an equal ``row_id`` are
    copies and count once.
    """
    rows = df.select(F.col(f"`{row_id}`").alias("id"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    rows = rows.dropDuplicates(["id"]).withColumn("place", F.xxhash64(F.lit("place"), "id"))
    total = rows.count()
    following = ceil(PAIRS / total) if total else 0
    blocks = ceil(total / BLOCK) or 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        rest = list(batches)
        block = pa.Table.from_batches(rest) if rest else None
        if block is not None and len(block) > 1:
            ranks = [_ranks(block[f"c{i}"]) for i in range(len(columns))]
            n = len(block)
            for shift in range(1, min(following, n - 1) + 1):
                codes = np.zeros(n, np.int64)
                for i, mine in enumerate(ranks):
                    theirs = np.roll(mine, -shift)
                    outcome = np.sign(mine - theirs) + EQUAL
                    codes |= np.where((mine < 0) | (theirs < 0), NOTHING, outcome) << 2 * i
                for code, count in zip(*np.unique(codes, return_counts=True)):
                    counts[int(code)] = counts.get(int(code), 0) + int(count)
        yield pa.RecordBatch.from_pydict({"code": pa.array(list(counts.keys()), pa.int64()), "n": pa.array(list(counts.values()), pa.int64())})

    dealt = rows.repartition(blocks, "place").sortWithinPartitions("place").drop("id", "place")
    return dealt.mapInArrow(compare, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def small_cubes(counts: DataFrame, columns: int, size: int) -> dict[tuple[int, ...], np.ndarray]:
    """Per set of up to ``size`` columns, the share of pairs by their outcomes."""
    sets = [s for k in range(1, size + 1) for s in combinations(range(columns), k)]
    parts = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("columns"),
            sum((F.shiftright("code", 2 * c).bitwiseAND(3) * 4**k for k, c in enumerate(s)), F.lit(0)).alias("outcomes"),
        )
        for i, s in enumerate(sets)
    ]))
    summed = counts.select(parts.alias("p"), "n").groupBy("p.columns", "p.outcomes").agg(F.sum("n").alias("n")).collect()
    cubes = {s: np.zeros(4 ** len(s)) for s in sets}
    for r in summed:  # at most 4 ** size for each set
        cubes[sets[r["columns"]]][r["outcomes"]] = r["n"]
    return {s: (cube / max(cube.sum(), 1)).reshape((4,) * len(s)).transpose() for s, cube in cubes.items()}


def _error(cube: np.ndarray, masks: tuple[int, ...]) -> float:
    """Share of ordered pairs whose outcomes the masks allow: the mean over both orders of a pair."""
    total = 0.0
    for order in (masks, tuple(MIRRORED[m] for m in masks)):
        part = cube
        for mask in order:
            allowed = [o for o in (LESS, EQUAL, GREATER) if mask >> (o - 1) & 1]
            part = part[allowed].sum(axis=0)
        total += float(part)
    return total / 2


def most_general(errors: dict[tuple, float], most: float) -> dict[tuple, float]:
    """Rules with an error up to ``most`` that no other such rule covers.

    A rule is a tuple of ``(column, set of outcomes)``. It covers those that
    allow no more than it in any of its columns, perhaps with both rows
    swapped.
    """
    chosen: dict[tuple, float] = {}
    for rule in sorted(errors, key=lambda r: (len(r), -sum(m.bit_count() for _, m in r), r)):
        if errors[rule] > most:
            continue
        own = dict(rule)
        swapped = {c: MIRRORED[m] for c, m in rule}
        shorter = (s for k in range(1, len(rule) + 1) for s in combinations(own, k))
        wider = (tuple(zip(s, masks)) for s in shorter for side in (own, swapped)
                 for masks in product(*[[m for m in OUTCOMES.values() if not side[c] & ~m] for c in s]))
        if not any(w in chosen for w in wider):
            chosen[rule] = errors[rule]
    return chosen


def discover_near_rules(df: DataFrame, table: str, row_id: str, most: float = 0.01, size: int = 3) -> DataFrame:
    """``rule, error``: the most general rules of up to ``size`` predicates with an error up to ``most``.

    Text columns are compared by ``==`` and ``<>``, others also by order.
    Columns that cannot be compared are left out. A null never matches, NaN
    equals itself and exceeds all numbers. Of a rule and the same one with
    both rows swapped, one is returned.
    """
    fields = sorted((f for f in df.schema.fields if f.name != row_id and isinstance(f.dataType, T.AtomicType)), key=lambda f: f.name.encode())
    names = [f.name for f in fields]
    symbols = {mask: op for op, mask in OUTCOMES.items()}
    equality = [OUTCOMES["=="], OUTCOMES["<>"]]
    masks = [equality if isinstance(f.dataType, (T.StringType, T.BinaryType, T.BooleanType)) else list(OUTCOMES.values()) for f in fields]
    cubes = small_cubes(outcome_counts(df, names, row_id), len(names), size)
    errors = {
        tuple(zip(columns, chosen)): _error(cube, chosen)
        for columns, cube in cubes.items() for chosen in product(*[masks[c] for c in columns])
    }
    rows = [
        ("¬(" + "^".join(f"t0.{table}.{names[c]}{symbols[m]}t1.{table}.{names[c]}" for c, m in rule) + ")", error)
        for rule, error in most_general(errors, most).items()
    ]
    return df.sparkSession.createDataFrame(rows, "rule string, error double")
