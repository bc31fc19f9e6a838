"""Discovering denial constraints that hold on a table.

Candidates are rules over two distinct rows (different row ids) that contain
at least one equality, built level by level from same-column predicates:

1. ``¬(t0.A==t1.A)``: A is a key;
2. ``¬(t0.A==t1.A ^ t0.B==t1.B)``: (A, B) is a key, and
   ``¬(t0.A==t1.A ^ t0.B<>t1.B)``: A determines B (with ``<`` or ``>`` in place
   of ``<>`` the rule says the same thing, so only ``<>`` is reported);
3. ``¬(t0.A==t1.A ^ t0.B<t1.B ^ t0.C>t1.C)`` and ``... ^ t0.C<t1.C)``: within
   equal A, B and C are ordered alike (or oppositely), for ordered B and C.

A candidate is reported when it holds and no rule it contains holds, so the
output is minimal. Every test is an aggregation, never a list of row pairs:
keys count distinct ids per value; dependencies compare the minimum and
maximum per group (levels 1 and 2 each run as one grouping-sets
aggregation, one scan of the table for all columns or column pairs); order rules aggregate per (A, B) and compare each B value
with a running maximum (or minimum) of C over the smaller B values, so a
window only ever sees one entry per distinct (A, B).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERED = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _ref(table: str, v: str, c: str) -> str:
    return f"{v}.{table}.{c}"


def _rule(table: str, parts: list[tuple[str, str]]) -> str:
    preds = [f"{_ref(table, 't0', c)}{op}{_ref(table, 't1', c)}" for c, op in parts]
    return "¬(" + "^".join(preds) + ")"


def _flags(parts: list[DataFrame]) -> dict[str, bool]:
    """Collect ``name, broken`` rows from all parts in one job."""
    if not parts:
        return {}
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    return {r["name"]: bool(r["broken"]) for r in union.collect()}


def _broken(flag):
    return F.coalesce(F.max(flag), F.lit(False))


def _gid(cols: list[str], grouped: list[str]) -> int:
    """``grouping_id()`` of a grouping set: a set bit per column left out,
    the first column being the most significant bit."""
    return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in grouped)


def _set_flags(df: DataFrame, cols: list[str], sets: list[list[str]],
               checks: list) -> dict[int, list[bool]]:
    """Per grouping set, whether each check ever holds inside one group.

    ``checks`` are per-group boolean aggregates. All sets are grouped in one
    aggregation (grouping sets), so the table is scanned once for all of
    them; groups with a NULL in their own set's columns are left out. A set
    with no groups at all gets ``False`` for every check.
    """
    names = [f"__check{i}" for i in range(len(checks))]
    keep = F.lit(False)
    for cols_of_set in sets:
        full = F.col("__gid") == F.lit(_gid(cols, cols_of_set))
        for c in cols_of_set:
            full = full & F.col(_q(c)).isNotNull()
        keep = keep | full
    groups = df.groupingSets([[F.col(_q(c)) for c in s] for s in sets], *[F.col(_q(c)) for c in cols]).agg(
        *[chk.alias(n) for chk, n in zip(checks, names)], F.grouping_id().alias("__gid")
    )
    flagged = groups.where(keep).groupBy("__gid").agg(*[_broken(n).alias(n) for n in names])
    out = {_gid(cols, s): [False] * len(checks) for s in sets}
    for r in flagged.collect():
        out[r["__gid"]] = [bool(r[n]) for n in names]
    return out


def _level_one(df: DataFrame, row_id: str, cols: list[str]) -> dict[str, bool]:
    """For every column A in one scan: is A a key, and which A -> B hold."""
    checks = [F.min(row_id) != F.max(row_id)] + [F.min(_q(b)) != F.max(_q(b)) for b in cols]
    flags = _set_flags(df, cols, [[a] for a in cols], checks)
    out = {}
    for a in cols:
        got = flags[_gid(cols, [a])]
        out[f"key|{a}"] = got[0]
        for j, b in enumerate(cols):
            if b != a:
                out[f"fd|{a}|{b}"] = got[j + 1]
    return out


def _level_two(df: DataFrame, row_id: str, groups: list[str]) -> dict[str, bool]:
    """For every pair of non-key columns (A, B) in one scan: is (A, B) a key."""
    pairs = list(combinations(groups, 2))
    if not pairs:
        return {}
    flags = _set_flags(df, groups, [[a, b] for a, b in pairs], [F.min(row_id) != F.max(row_id)])
    return {f"pair|{a}|{b}": flags[_gid(groups, [a, b])][0] for a, b in pairs}


def _orders(df: DataFrame, a: str, b: str, cs: list[str]) -> DataFrame:
    """For A, B and each C: whether B< ^ C> and B< ^ C< ever hold within one A.

    One aggregation per (A, B) keeps the smallest and largest C per B value;
    a running maximum (minimum) of C over the smaller B values then shows
    whether an earlier row has a larger (smaller) C.
    """
    rows = df.where(F.col(_q(a)).isNotNull() & F.col(_q(b)).isNotNull())
    per_b = rows.groupBy(_q(a), _q(b)).agg(
        *[F.min(_q(c)).alias(f"lo{i}") for i, c in enumerate(cs)],
        *[F.max(_q(c)).alias(f"hi{i}") for i, c in enumerate(cs)],
    )
    before = Window.partitionBy(_q(a)).orderBy(_q(b)).rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for i, _ in enumerate(cs):
        cols.append((F.max(f"hi{i}").over(before) > F.col(f"lo{i}")).alias(f"opp{i}"))
        cols.append((F.min(f"lo{i}").over(before) < F.col(f"hi{i}")).alias(f"same{i}"))
    flagged = per_b.select(*cols).agg(*[_broken(c).alias(c) for i in range(len(cs)) for c in (f"opp{i}", f"same{i}")])
    names = []
    for i, c in enumerate(cs):
        names.append(F.struct(F.lit(f"order|{a}|{b}|{c}|opp").alias("name"), F.col(f"opp{i}").alias("broken")))
        names.append(F.struct(F.lit(f"order|{a}|{b}|{c}|same").alias("name"), F.col(f"same{i}").alias("broken")))
    return flagged.select(F.explode(F.array(*names)).alias("x")).select("x.name", "x.broken")


def discover(df: DataFrame, table: str, row_id: str, columns: list[str] | None = None) -> DataFrame:
    """Minimal denial constraints over pairs of distinct rows that hold on ``df``.

    Returns ``rule_text, predicates, kind`` with the rule written in the rule
    language for ``table``, ready to be added to a rule catalog.
    """
    spark = df.sparkSession
    cols = columns or [c for c in df.columns if c != row_id]
    ordered = {f.name for f in df.schema.fields if isinstance(f.dataType, ORDERED)}
    found: list[tuple[str, int, str]] = []

    first = _level_one(df, row_id, cols)
    keys = [a for a in cols if not first[f"key|{a}"]]
    found += [(_rule(table, [(a, "==")]), 1, "key") for a in keys]
    groups = [a for a in cols if a not in keys]
    fds = {(a, b) for a in groups for b in cols if b != a and not first[f"fd|{a}|{b}"]}

    pairs = _level_two(df, row_id, groups)
    for a, b in combinations(groups, 2):
        if not pairs[f"pair|{a}|{b}"]:
            found.append((_rule(table, [(a, "=="), (b, "==")]), 2, "composite_key"))
    for a, b in sorted(fds, key=lambda x: (cols.index(x[0]), cols.index(x[1]))):
        found.append((_rule(table, [(a, "=="), (b, "<>")]), 2, "functional_dependency"))

    parts = []
    for a in groups:
        free = [c for c in cols if c != a and c in ordered and (a, c) not in fds]
        for j, b in enumerate(free):
            later = free[j + 1:]
            if later:
                parts.append(_orders(df, a, b, later))
    orders = _flags(parts)
    for name in sorted(n for n, broken in orders.items() if not broken):
        _, a, b, c, kind = name.split("|")
        found.append((_rule(table, [(a, "=="), (b, "<"), (c, ">" if kind == "opp" else "<")]), 3,
                      "order_dependency"))
    return spark.createDataFrame(found, "rule_text string, predicates int, kind string")
