"""Splitting hot join keys across many tasks.

A rule's equality predicates become the keys of a self-join. A key held by m
rows produces m * m candidate pairs, all in the one task that owns the key's
hash partition; when one key holds a third of a large table that task never
finishes. This module finds such keys and spreads each one over a grid of
cells:

* every row of a hot key gets a cell coordinate from a hash of its own
  values and, for rows of files, its place there, which tells copies and
  rows with the same few columns apart (deterministic, so a recomputed task puts each row in the same
  cell again; random salts would break exactly-once on task retry);
* each left row is copied once per column of its key's grid and each right
  row once per grid row, so every (left, right) pair meets in exactly one
  cell and no pair is lost or repeated;
* cold keys get a 1 x 1 grid: no copies and no extra work.

The hot keys come from a count per key over a small seeded sample. Only
keys above the threshold are collected, and at most
``max_hot_keys`` of them, so what is broadcast has a proven size bound. If
there are more, no key is singled out and adaptive query execution's skew
handling is left to split large partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_G = "__nogood_grid"
_R = "__nogood_cell"
_C = "__nogood_copy"


@dataclass(frozen=True)
class SkewOptions:
    """When and how hot keys are split.

    ``hot_key_rows``: a key with more rows than this on the probe side is hot.
    ``max_split``: bound on the parts per side that a hot key is split into.
    Without it, parts keep to ``hot_key_rows`` rows however large the key is.
    ``max_hot_keys``: upper bound on the broadcast list of hot keys.
    ``sample_hits``: expected sample hits of a key at the threshold.
    ``theta_broadcast_rows``: a side of a join with no equality key is
    broadcast when it holds at most this many rows (counted first); larger
    sides are joined block by block (:mod:`nogood.plans.zones`).
    ``theta_pairs_per_task``: comparisons per task when a broadcast side is
    joined without an equality key; the streamed side is dealt into tasks of
    about this many comparisons once it makes ``theta_spread_pairs``, in at
    most ``theta_max_tasks`` tasks.
    """

    enabled: bool = True
    hot_key_rows: int = 20_000
    max_split: int | None = None
    max_hot_keys: int = 10_000
    sample_hits: int = 64
    seed: int = 7
    theta_broadcast_rows: int = 100_000
    theta_pairs_per_task: int = 100_000_000
    theta_spread_pairs: int = 10_000_000
    theta_max_tasks: int = 100_000


def hot_keys(side: DataFrame, keys: list[str], opts: SkewOptions) -> DataFrame | None:
    """Small DataFrame ``(keys..., grid)`` for the hot keys of ``side``, or None.

    Keys are counted in a seeded Bernoulli sample that hits a key of
    ``hot_key_rows`` rows about ``sample_hits`` times, so the count costs one
    scan of the key columns and a tiny shuffle. A key is taken as hot when its
    estimated size exceeds half the threshold; a cold key taken for hot only
    costs a few copies, since the split join is exact for any set of keys.
    """
    if not opts.enabled or not keys:
        return None
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(_q(k)).isNotNull()
    fraction = min(1.0, opts.sample_hits / opts.hot_key_rows)
    sampled = side.where(not_null).select(*[F.col(_q(k)) for k in keys])
    if fraction < 1.0:
        sampled = sampled.sample(withReplacement=False, fraction=fraction, seed=opts.seed)
    # Few tables have a hot key. A sketch, which never counts too low, tells without a shuffle.
    largest = sampled.agg(F.call_function("approx_top_k", F.xxhash64(*sampled.columns), F.lit(1)).alias("k")).first()["k"]
    if not largest or largest[0]["count"] / fraction <= opts.hot_key_rows / 2:
        return None
    counts = (
        sampled.groupBy(*[F.col(_q(k)) for k in keys])
        .agg((F.count(F.lit(1)) / F.lit(fraction)).alias("rows"))
        .where(F.col("rows") > opts.hot_key_rows / 2)
    )
    # One top-k job: Spark keeps the largest counts per task and merges them.
    found = counts.orderBy(F.col("rows").desc()).limit(opts.max_hot_keys + 1).collect()
    return _hot_frame(side, keys, [(tuple(r[k] for k in keys), r["rows"]) for r in found], opts)


def hot_keys_many(side: DataFrame, key_sets: list[list[str]], opts: SkewOptions) -> list[DataFrame | None]:
    """:func:`hot_keys` for several key sets of one table in one job.

    The seeded sample is grouped by every key set at once (grouping sets),
    so the table is scanned once however many keys its rules join on. Per
    key set at most ``max_hot_keys + 1`` groups reach the driver.
    """
    if not opts.enabled or not key_sets:
        return [None] * len(key_sets)
    if len(key_sets) == 1:
        return [hot_keys(side, key_sets[0], opts)]
    cols = list(dict.fromkeys(k for ks in key_sets for k in ks))
    fraction = min(1.0, opts.sample_hits / opts.hot_key_rows)
    sampled = side.select(*[F.col(_q(c)) for c in cols])
    if fraction < 1.0:
        sampled = sampled.sample(withReplacement=False, fraction=fraction, seed=opts.seed)
    # grouping_id() sets the bit of each column left out of the set, the
    # first column being the most significant bit.
    gids = [sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in ks) for ks in key_sets]
    keep = F.lit(False)
    for gid, ks in zip(gids, key_sets):
        full = F.col(_GID) == F.lit(gid)
        for k in ks:
            full = full & F.col(_q(k)).isNotNull()
        keep = keep | full
    counts = (
        sampled.groupingSets([[F.col(_q(k)) for k in ks] for ks in key_sets], *[F.col(_q(c)) for c in cols])
        .agg((F.count(F.lit(1)) / F.lit(fraction)).alias(_ROWS), F.grouping_id().alias(_GID))
        .where((F.col(_ROWS) > opts.hot_key_rows / 2) & keep)
    )
    rank = F.row_number().over(Window.partitionBy(_GID).orderBy(F.col(_ROWS).desc()))
    found: dict[int, list] = {g: [] for g in gids}
    for r in counts.withColumn(_RANK, rank).where(F.col(_RANK) <= opts.max_hot_keys + 1).collect():
        found[r[_GID]].append(r)
    return [
        _hot_frame(side, ks, [(tuple(r[k] for k in ks), r[_ROWS]) for r in found[g]], opts)
        for g, ks in zip(gids, key_sets)
    ]


_ROWS, _GID, _RANK = "__nogood_rows", "__nogood_gid", "__nogood_rank"


def _hot_frame(side: DataFrame, keys: list[str], found: list[tuple[tuple, float]],
               opts: SkewOptions) -> DataFrame | None:
    """The hot-key DataFrame from ``(key values, estimated rows)`` pairs."""
    if not found:
        return None
    found = sorted(found, key=lambda f: -f[1])[:opts.max_hot_keys]
    key_fields = [side.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField(_G, T.IntegerType(), False)]
    )
    grids = [max(2, -(-int(n) // opts.hot_key_rows)) for _, n in found]
    rows = [values + (min(grid, opts.max_split or grid),) for (values, _), grid in zip(found, grids)]
    return side.sparkSession.createDataFrame(rows, schema)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _with_cells(df: DataFrame, keys: list[str], hot: DataFrame, tag: str) -> DataFrame:
    """Attach the grid size, this row's own cell and one copy per partner cell."""
    renamed = hot.toDF(*keys, _G + tag)
    grid = F.coalesce(F.col(_G + tag), F.lit(1))
    row_hash = F.xxhash64(*[F.col(_q(c)) for c in df.columns])
    return (
        df.join(F.broadcast(renamed), on=keys, how="left")
        .withColumn(_R + tag, F.pmod(row_hash, grid.cast("long")).cast("int"))
        .withColumn(_C + tag, F.explode(F.sequence(F.lit(0), grid - 1)))
        .drop(_G + tag)
    )


def split_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    residual: Column | None,
    hot: DataFrame,
) -> DataFrame:
    """Inner equi-join where each hot key is spread over a grid of cells.

    ``hot`` holds the right side's hot keys (named like ``right_keys``) and
    their grid sizes; both sides are split by the same grid.
    """
    lhot = hot.toDF(*left_keys, _G)
    l = _with_cells(left, left_keys, lhot, "_l")
    r = _with_cells(right, right_keys, hot, "_r")
    cond = F.lit(True)
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (l[_q(lk)] == r[_q(rk)])
    cond = cond & (l[_R + "_l"] == r[_C + "_r"]) & (l[_C + "_l"] == r[_R + "_r"])
    if residual is not None:
        cond = cond & residual
    joined = l.join(r, cond, "inner")
    return joined.drop(_R + "_l", _C + "_l", _R + "_r", _C + "_r")
