"""Violation statistics computed by aggregation, without forming row pairs.

The pair count of a functional dependency ``X -> B`` in a group of rows
sharing ``X`` is ``rows^2 - sum_b rows_b^2``; a key rule's is ``rows^2``.
Grouping twice (by ``X, B``, then by ``X``) gives these with partial
aggregation on the map side, so a group holding a third of the table costs
one counter, not a third of the table in one task or a quadratic pair list.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows whose keys one task counts, about.
TASK_ROWS = 1_000_000


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(_q(c)).isNotNull() for c in cols])


# ------------------------------------------------------------ dependency groups


def fd_violation_groups(df: DataFrame, lhs: list[str], rhs: str) -> DataFrame:
    """Groups of equal ``lhs`` with two or more ``rhs`` values.

    Rows with a NULL in ``lhs`` or ``rhs`` are left out; copies count.
    Columns: the ``lhs`` columns, ``rows``, ``managers``-style ``values``
    (named ``<rhs>_values``), and ``violating_pairs`` (ordered pairs of the
    group's rows with different ``rhs``).
    """
    per_value = (
        df.where(_all_not_null(lhs + [rhs]))
        .groupBy(*[F.col(_q(c)) for c in lhs + [rhs]])
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_value.groupBy(*[F.col(_q(c)) for c in lhs])
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("values"),
            F.sum(F.col("n") * F.col("n")).cast("bigint").alias("same_pairs"),
        )
        .where(F.col("values") >= 2)
        .select(
            *[F.col(_q(c)) for c in lhs],
            "rows",
            "values",
            (F.col("rows") * F.col("rows") - F.col("same_pairs")).alias("violating_pairs"),
        )
    )


def fd_error(df: DataFrame, lhs: list[str], rhs: str) -> DataFrame:
    """One row: ``violating_pairs, total_pairs, error`` for ``lhs -> rhs``.

    Pairs are ordered pairs of two different input rows (copies are
    different rows); a row never violates with itself. ``error`` is
    ``violating_pairs / (n (n - 1))``, 0 when n < 2.
    """
    n = df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    pairs = fd_violation_groups(df, lhs, rhs).agg(
        F.coalesce(F.sum("violating_pairs"), F.lit(0)).cast("bigint").alias("violating_pairs")
    )
    total = F.col("n") * (F.col("n") - 1)
    return pairs.crossJoin(n).select(
        "violating_pairs",
        total.cast("bigint").alias("total_pairs"),
        F.when(F.col("n") < 2, F.lit(0.0))
        .otherwise(F.col("violating_pairs") / total.cast("double"))
        .alias("error"),
    )


def _distinct_rows_by_id(df: DataFrame, row_id: str, cols: list[str]) -> DataFrame:
    """One row per identifier; copies share every value, so any copy will do."""
    return df.where(_all_not_null(cols)).select(row_id, *cols).dropDuplicates([row_id])


def conflict_degree(df: DataFrame, row_id: str, lhs: str, rhs: str) -> DataFrame:
    """Per row id, the number of other row ids it conflicts with under ``lhs -> rhs``.

    Two rows conflict when their ids differ, ``lhs`` is equal and non-NULL,
    and ``rhs`` is non-NULL on both and different. With ``D`` ids in the
    group and ``c`` of them sharing this row's ``rhs``, the degree is
    ``D - c``: no pairs are formed. Only ids with degree >= 1 are returned.
    """
    rows = _distinct_rows_by_id(df, row_id, [lhs, rhs])
    per_value = rows.groupBy(lhs, rhs).agg(F.count(F.lit(1)).alias("same"))
    per_group = per_value.groupBy(lhs).agg(F.sum("same").alias("total"))
    sizes = per_value.join(per_group, lhs).select(
        lhs, rhs, (F.col("total") - F.col("same")).cast("bigint").alias("degree")
    ).where(F.col("degree") >= 1)
    return rows.join(sizes, [lhs, rhs]).select(row_id, lhs, "degree")


def top_conflicts(degrees: DataFrame, row_id: str, k: int) -> DataFrame:
    """The ``k`` ids with the highest degree (ties by smaller id), ranked from 1.

    Spark keeps a running top-k per partition and merges them, so only
    ``k`` rows per task ever reach the final ordering.
    """
    best = degrees.orderBy(F.col("degree").desc(), F.col(row_id).asc()).limit(k)
    order = Window.orderBy(F.col("degree").desc(), F.col(row_id).asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), row_id, "degree")


def majority_repair(df: DataFrame, row_id: str, lhs: str, rhs: str) -> DataFrame:
    """Suggest the majority ``rhs`` of each ``lhs`` group for rows that differ.

    Each id counts once; the majority value is the one held by the most ids,
    ties going to the smallest value in binary order. Returns ``row_id, lhs,
    rhs, suggested_<rhs>`` for ids whose value differs from the majority.
    """
    rows = _distinct_rows_by_id(df, row_id, [lhs, rhs])
    votes = rows.groupBy(lhs, rhs).agg(F.count(F.lit(1)).alias("votes"))
    # One entry per (group, value): ranking within a group touches only the
    # distinct values of that group, never its rows.
    rank = Window.partitionBy(lhs).orderBy(F.col("votes").desc(), F.col(rhs).asc())
    majority = (
        votes.withColumn("r", F.row_number().over(rank))
        .where(F.col("r") == 1)
        .select(lhs, F.col(rhs).alias(f"suggested_{rhs}"))
    )
    return (
        rows.join(majority, lhs)
        .where(F.col(rhs) != F.col(f"suggested_{rhs}"))
        .select(row_id, lhs, rhs, f"suggested_{rhs}")
    )


def offending_rows(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Input rows that take part in a violation of ``lhs -> rhs``, unchanged.

    A row offends when its ``lhs`` and ``rhs`` are non-NULL and its group has
    another non-NULL ``rhs`` value; copies of an offending row all appear.
    """
    bad_groups = (
        df.where(_all_not_null([lhs, rhs]))
        .groupBy(lhs)
        .agg(F.min(rhs).alias("lo"), F.max(rhs).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select(lhs)
    )
    kept = df.where(_all_not_null([lhs, rhs])).join(bad_groups, lhs, "left_semi")
    return kept.select(*[F.col(_q(c)) for c in df.columns])


# ----------------------------------------------------------------- key counts


def key_counts(df: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Per key held by two or more distinct ids: ``rows`` and ``distinct_rids``.

    Rows with a NULL key column are ignored. The key rule's violation count
    for a key is ``rows^2``. The keys are dealt over more tasks the more rows
    there are, so none holds many of them.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS)
    return (
        df.where(_all_not_null(keys))
        .select(*keys, row_id)
        .repartition(tasks, *keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.countDistinct(row_id).cast("bigint").alias("distinct_rids"),
        )
        .where(F.col("distinct_rids") >= 2)
    )


def exact_copies(df: DataFrame, row_id: str) -> DataFrame:
    """Rows delivered more than once with every column equal (NULL equals NULL).

    Returns ``row_id, copies`` per distinct row that occurs at least twice.
    """
    return (
        df.groupBy(*[F.col(_q(c)) for c in df.columns])
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
        .select(row_id, "copies")
    )


def weekly_share(df: DataFrame, week: str, violated: Column) -> DataFrame:
    """Per week: ``rows``, ``violating`` (rows where ``violated`` is true), ``share``."""
    return (
        df.groupBy(week)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count(F.when(violated, F.lit(1))).cast("bigint").alias("violating"),
        )
        .withColumn("share", F.col("violating") / F.col("rows"))
    )


# ------------------------------------------------------------ dependency search


def exact_dependencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Single-column functional dependencies ``lhs -> rhs`` that hold exactly.

    For each ``lhs`` one aggregation keeps, per ``lhs`` value, the minimum and
    maximum of every other column (NULLs ignored): the dependency holds when
    they agree in every group. Returns ``lhs, rhs`` for each holding pair.
    """
    parts = []
    for lhs in columns:
        others = [c for c in columns if c != lhs]
        groups = df.where(F.col(_q(lhs)).isNotNull()).groupBy(_q(lhs)).agg(
            *[
                (F.min(_q(r)) != F.max(_q(r))).alias(f"broken_{i}")
                for i, r in enumerate(others)
            ]
        )
        verdict = groups.agg(
            *[F.max(F.coalesce(f"broken_{i}", F.lit(False))).alias(f"broken_{i}") for i in range(len(others))]
        )
        parts.append(
            verdict.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(lhs).alias("lhs"), F.lit(r).alias("rhs"),
                                     F.coalesce(F.col(f"broken_{i}"), F.lit(False)).alias("broken"))
                            for i, r in enumerate(others)
                        ]
                    )
                ).alias("d")
            ).select("d.lhs", "d.rhs", "d.broken")
        )
    return reduce(DataFrame.unionAll, parts).where(~F.col("broken")).select("lhs", "rhs")


def approximate_dependencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """``lhs, rhs, g3`` for every ordered pair of different columns.

    g3 is the fraction of rows (with both values non-NULL, copies included)
    to remove for ``lhs -> rhs`` to hold: ``(n - sum over lhs values of the
    count of its most frequent rhs) / n``, or 0 when n is 0.

    All pairs of columns are grouped in one scan (grouping sets). Values go on
    as text, which tells those of one column apart.
    """
    bit = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}  # set in grouping_id() for a column left out
    pairs = {sum(bit.values()) - bit[a] - bit[b]: (a, b) for a, b in combinations(columns, 2)}
    groups = df.groupingSets([[F.col(_q(c)) for c in pair] for pair in pairs.values()], *[F.col(_q(c)) for c in columns]).agg(
        F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__pair")
    )
    sides = None
    for gid, (a, b) in pairs.items():
        both = F.array(*[
            F.struct(F.lit(lhs).alias("lhs"), F.lit(rhs).alias("rhs"), F.col(_q(lhs)).cast("string").alias("value"))
            for lhs, rhs in ((a, b), (b, a))
        ])
        chosen = (F.col("__pair") == gid) & F.col(_q(a)).isNotNull() & F.col(_q(b)).isNotNull()
        sides = F.when(chosen, both) if sides is None else sides.when(chosen, both)
    per_lhs = groups.select(F.explode(sides).alias("d"), "__n").groupBy("d.lhs", "d.rhs", "d.value").agg(
        F.sum("__n").alias("n"), F.max("__n").alias("kept")
    )
    found = per_lhs.groupBy("lhs", "rhs").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"))
    listed = df.sparkSession.createDataFrame(list(permutations(columns, 2)), "lhs string, rhs string")
    return listed.join(found, ["lhs", "rhs"], "left").select(
        "lhs", "rhs", F.coalesce((F.col("n") - F.col("kept")) / F.col("n"), F.lit(0.0)).alias("g3")
    )
