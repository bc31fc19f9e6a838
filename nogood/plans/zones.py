"""Joins for rules whose variables are linked by orderings only.

A rule such as ``¬(t0.A<t1.A ^ t0.B>t1.B)`` has no key to join on, and
compared naively every row meets every other one. Here each side is sorted
into blocks by the columns of its comparisons, and the smallest and largest
value of each of these columns are kept per block: its zone. Two blocks meet
only if their zones leave room for a match in every comparison, and a row is
copied to another block only if it can match that block's zone. Where the
columns of a rule mostly agree in order, as in rules that data is meant to
keep, a row meets little more than its neighbours. Of three and more
comparisons, some may say nothing about each other, so rows are sorted by the
two that the fewest pairs pass together; a small sample of rows tells which.

There are as many blocks as rows in a block, so both the list of zones and
the blocks grow with the square root of the table. Comparisons use the
columns' own types and Spark's own ordering, so pruning never drops a match.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.session import stage

#: Rows of blocks that one task writes; fewer while cores would stay idle.
TASK_ROWS = 1_000_000
#: Rows of each side whose pairs tell by which comparisons to sort.
SAMPLE_ROWS = 2_000
_LEFT, _RIGHT = "__nogood_left_block", "__nogood_right_block"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _blocks(side: DataFrame, columns: list[str], rows: int, block: str) -> DataFrame:
    """``side`` with the number of each row's block, written so that it stays the same.

    Rows that agree in all compared columns are told apart by the others.
    """
    for c in columns:
        side = side.where(F.col(_q(c)).isNotNull())
    order = [F.col(_q(c)) for c in columns] + [F.xxhash64(*[F.col(_q(c)) for c in side.columns])]
    dealt = side.repartitionByRange(max(1, math.isqrt(rows)), *order)
    tasks = max(side.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS)
    return stage(dealt.withColumn(block, F.spark_partition_id()).coalesce(tasks), "blocks")


def _zones(side: DataFrame, columns: list[str], block: str) -> DataFrame:
    ends = [end(F.col(_q(c))).alias(f"{name} {c}") for c in columns for name, end in (("min", F.min), ("max", F.max))]
    return side.groupBy(block).agg(*ends)


def _possible(comparisons: list[tuple[str, str, str]], left_zone: bool, right_zone: bool) -> Column:
    """Whether all comparisons may hold, with a zone in place of the rows of one or both sides."""
    possible = F.lit(True)
    for left, op, right in comparisons:
        low, high = ("min ", "max ") if op in ("<", "<=") else ("max ", "min ")
        a = F.col(_q(low + left if left_zone else left))
        b = F.col(_q(high + right if right_zone else right))
        possible = possible & {"<": a < b, "<=": a <= b, ">": a > b, ">=": a >= b}[op]
    return possible


def _most_selective_first(
    left: DataFrame, right: DataFrame, comparisons: list[tuple[str, str, str]], left_rows: int, right_rows: int
) -> list[tuple[str, str, str]]:
    """``comparisons``, led by the two that the fewest pairs of rows pass together."""
    if len(comparisons) < 3:
        return comparisons
    couples = list(combinations(comparisons, 2))
    some = [side.sample(min(1.0, SAMPLE_ROWS / max(1, rows)), seed=0) for side, rows in ((left, left_rows), (right, right_rows))]
    passed = some[0].crossJoin(F.broadcast(some[1])).agg(*[F.count_if(_possible(list(c), False, False)) for c in couples])
    best = min(zip(passed.first(), range(len(couples))))[1]
    return [*couples[best], *[c for c in comparisons if c not in couples[best]]]


def zone_join(
    left: DataFrame,
    right: DataFrame,
    comparisons: list[tuple[str, str, str]],
    condition: Column,
    left_rows: int,
    right_rows: int,
) -> DataFrame:
    """Inner join on ``condition``, which implies all ``comparisons``.

    Each comparison is ``(left column, operator, right column)`` with one of
    ``<``, ``<=``, ``>``, ``>=``. The row counts set the number of blocks.
    """
    comparisons = _most_selective_first(left, right, comparisons, left_rows, right_rows)
    left_columns = list(dict.fromkeys(c for c, _, _ in comparisons))
    right_columns = list(dict.fromkeys(c for _, _, c in comparisons))
    a = _blocks(left, left_columns, left_rows, _LEFT)
    b = _blocks(right, right_columns, right_rows, _RIGHT)
    left_zones, right_zones = _zones(a, left_columns, _LEFT), _zones(b, right_columns, _RIGHT)
    meetings = stage(left_zones.join(F.broadcast(right_zones), _possible(comparisons, True, True)), "block-pairs")

    left_ends = [c for c in left_zones.columns if c != _LEFT]
    right_ends = [c for c in right_zones.columns if c != _RIGHT]
    a = a.join(meetings.drop(*left_ends), _LEFT).where(_possible(comparisons, False, True)).drop(*right_ends)
    b = b.join(meetings.drop(*right_ends), _RIGHT).where(_possible(comparisons, True, False)).drop(*left_ends)
    b = b.withColumnsRenamed({_LEFT: _LEFT + "_", _RIGHT: _RIGHT + "_"})
    same_cell = (F.col(_LEFT) == F.col(_LEFT + "_")) & (F.col(_RIGHT) == F.col(_RIGHT + "_"))
    return a.join(b, same_cell & condition).drop(_LEFT, _RIGHT, _LEFT + "_", _RIGHT + "_")
