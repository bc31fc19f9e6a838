"""A small set of records to remove so that three interacting rules hold.

The rules are those of a staff list, for any column names:

1. a *key* belongs to one record;
2. all records of a *group* name the same *head*;
3. within a group, no record is followed by one of higher *rank* and lower
   *pay*, and that one by a third of still higher rank and lower pay.

Removing as few records as possible is NP-hard, but a cover of at most three
times that size is not. Violations that share no record each cost any cover
at least one. So all records of such disjoint violations are taken out, until
what is left breaks no rule, and then every record that fits in again is put
back:

* all records of a repeated key go, at most two for each that must go;
* in a group, heads are matched against each other: of ``t`` records of which
  ``m`` name the most frequent head, ``2m - t`` of these are left, if any;
* among those left, chains of three are taken out, largest falls first;
* then records return, one per key at a time, if they break nothing. A record
  that doesn't fit never will, as the kept ones only grow, so a removed record
  is needed: putting it back alone breaks a rule.

Records of a group with the same head, rank and pay are interchangeable for
rules 2 and 3. A group is therefore handled as its distinct combinations with
their counts, never as rows, however large it is.

A null never matches. Rows with an equal row id are copies of one record.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.session import stage

CELL = ["grp", "head", "rank", "pay"]


class Steps:
    """Pays of each rank, asked for falls over three ranks."""

    def __init__(self):
        self.pays: dict = {}

    def add(self, rank, pay) -> None:
        insort(self.pays.setdefault(rank, []), pay)

    def remove(self, rank, pay) -> None:
        self.pays[rank].remove(pay)
        if not self.pays[rank]:
            del self.pays[rank]

    def highest_before(self, rank):
        return max(((p[-1], r) for r, p in self.pays.items() if r < rank), default=None)

    def lowest_after(self, rank):
        return min(((p[0], r) for r, p in self.pays.items() if r > rank), default=None)

    def find(self):
        """A chain ``(rank, pay)`` times three, or None."""
        for rank, pays in self.pays.items():
            before, after = self.highest_before(rank), self.lowest_after(rank)
            if before and after:
                i = bisect_right(pays, after[0])
                if i < len(pays) and pays[i] < before[0]:
                    return before[::-1], (rank, pays[i]), after[::-1]
        return None

    def completes(self, rank, pay) -> bool:
        """Whether one more record of this rank and pay would be in a chain."""
        before, after = self.highest_before(rank), self.lowest_after(rank)
        if before and after and before[0] > pay > after[0]:
            return True
        for other, pays in self.pays.items():
            if other > rank and pays[0] < pay:  # first of the three
                beyond = self.lowest_after(other)
                i = bisect_right(pays, beyond[0]) if beyond else len(pays)
                if i < len(pays) and pays[i] < pay:
                    return True
            if other < rank and pays[-1] > pay:  # last of the three
                beyond = self.highest_before(other)
                i = bisect_left(pays, beyond[0]) - 1 if beyond else -1
                if i >= 0 and pays[i] > pay:
                    return True
        return False


def undisputed(cells: pd.DataFrame) -> pd.Series:
    """Which cells of a group keep records when disjoint violations are taken out.

    ``cells`` has ``head, rank, pay`` and the number of records ``n``.
    """
    heads = cells.groupby("head")["n"].sum()  # leaves out nulls
    chief = max(heads.items(), key=lambda h: (h[1], h[0]))[0] if len(heads) else None
    matched = int(heads.sum() - heads[chief]) if len(heads) else 0
    left = cells["n"].where(cells["head"].isna() | (cells["head"] == chief), 0).astype(int).copy()
    ranked = cells["rank"].notna() & cells["pay"].notna()
    place = cells.groupby("rank")["pay"].rank(pct=True) - 0.5
    for i in place.abs().where(cells["head"] == chief).sort_values(ascending=False, kind="stable").index:
        if matched and cells.at[i, "head"] == chief:  # those of unusual pay are matched first
            taken = min(matched, left[i])
            left[i] -= taken
            matched -= taken
    steps, at = Steps(), {}
    for i in cells.index[ranked & (left > 0)]:
        cell = (cells.at[i, "rank"], cells.at[i, "pay"])
        if cell not in at:
            steps.add(*cell)
        at.setdefault(cell, []).append(i)
    while chain := steps.find():
        taken = min(left[at[cell][-1]] for cell in chain)
        for cell in chain:
            i = at[cell][-1]
            left[i] -= taken
            if not left[i]:
                at[cell].pop()
                if not at[cell]:
                    steps.remove(*cell)
    return left > 0


def admit(kept: pd.DataFrame, waiting: pd.DataFrame) -> pd.DataFrame:
    """``waiting`` with ``admitted`` and ``fits``, both for whole cells.

    Cells with ``proposed`` records are admitted in turn, those of frequent
    heads first, unless they break a rule together with the cells kept so
    far. ``fits`` says whether other records of the cell could still follow.
    """
    group = (waiting if len(waiting) else kept)["grp"].iloc[0]
    steps, heads = Steps(), set(kept["head"].dropna())
    for rank, pay in kept.loc[kept["rank"].notna() & kept["pay"].notna(), ["rank", "pay"]].drop_duplicates().itertuples(index=False):
        steps.add(rank, pay)

    def fits(cell) -> bool:
        if pd.isna(group):
            return True
        if not pd.isna(cell.head) and heads - {cell.head}:
            return False
        return pd.isna(cell.rank) or pd.isna(cell.pay) or not steps.completes(cell.rank, cell.pay)

    waiting = waiting.assign(votes=waiting.groupby("head")["n"].transform("sum").fillna(0))
    waiting = waiting.sort_values(["votes", "head", "n", "rank", "pay"], ascending=[False, True, False, True, True])
    cells = list(waiting.itertuples(index=False, name="Cell"))
    admitted = []
    for cell in cells:
        admitted.append(bool(cell.proposed) and fits(cell))
        if admitted[-1]:
            heads |= set() if pd.isna(cell.head) else {cell.head}
            if not pd.isna(cell.rank) and not pd.isna(cell.pay):
                steps.add(cell.rank, cell.pay)
    return waiting[CELL].assign(admitted=admitted, fits=[fits(cell) for cell in cells])


def _same_cell(a: DataFrame, b: DataFrame):
    condition = F.lit(True)
    for c in CELL:
        condition = condition & a[c].eqNullSafe(b[f"{c}_"])
    return condition


def _with_cells(records: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    """Join records with what is known about their cells."""
    renamed = cells.withColumnsRenamed({c: f"{c}_" for c in CELL})
    return records.join(renamed, _same_cell(records, renamed), how).drop(*[f"{c}_" for c in CELL])


def staff_cover(df: DataFrame, row_id: str, key: str, group: str, head: str, rank: str, pay: str) -> DataFrame:
    """``row_id, rule``: the records to remove, and the first rule that each
    would break if it alone came back (1: key, 2: head, 3: rank and pay).
    """
    names = {"id": row_id, "own": key, "grp": group, "head": head, "rank": rank, "pay": pay}
    records = df.select(*[F.col(f"`{c}`").alias(n) for n, c in names.items()]).dropDuplicates(["id"])
    repeated = records.where("own is not null").groupBy("own").count().where("count > 1").select("own", F.lit(True).alias("shared"))
    records = stage(records.join(repeated, "own", "left").withColumn("shared", F.coalesce("shared", F.lit(False))), "records")
    types = {f.name: f.dataType.simpleString() for f in records.schema.fields}
    cell_schema = ", ".join(f"{c} {types[c]}" for c in CELL)

    def core(cells: pd.DataFrame) -> pd.DataFrame:
        return cells.loc[undisputed(cells) | cells["grp"].isna(), CELL]

    alone = records.where(~F.col("shared"))
    cells = alone.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).groupBy("grp").applyInPandas(core, cell_schema)
    kept = stage(_with_cells(alone, cells, "left_semi"), "kept-records")
    waiting = stage(records.join(kept.select("id"), "id", "left_anti"), "removed-records")
    while not waiting.isEmpty():
        turn = waiting.where("own is not null").groupBy("own").agg(F.min("id").alias("id")).select("id")
        turn = turn.unionAll(waiting.where("own is null").select("id")).withColumn("proposed", F.lit(True))
        asked = waiting.join(turn, "id", "left").withColumn("proposed", F.coalesce("proposed", F.lit(False)))
        places = asked.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.max("proposed").alias("proposed"))
        taken = kept.select(*[F.col(c).alias(c) for c in CELL]).distinct()
        verdicts = taken.groupBy("grp").cogroup(places.groupBy("grp")).applyInPandas(
            admit, f"{cell_schema}, admitted boolean, fits boolean"
        )
        judged = stage(_with_cells(asked, verdicts, "inner"), "judged-records")
        back = judged.where("proposed and admitted").select(*records.columns)
        kept = kept.unionAll(back)
        left = judged.where("fits and not (proposed and admitted)").select(*records.columns)
        waiting = stage(left.join(back.where("own is not null").select("own").distinct(), "own", "left_anti"), "removed-records")
    removed = records.join(kept.select("id"), "id", "left_anti")
    keys = kept.where("own is not null").select("own", F.lit(1).alias("by_key"))
    heads = kept.where("grp is not null and head is not null").select("grp", F.col("head").alias("kept_head")).distinct()
    return removed.join(keys, "own", "left").join(heads, "grp", "left").select(
        F.col("id").alias(row_id),
        F.when(F.col("by_key") == 1, 1).when(F.col("head") != F.col("kept_head"), 2).otherwise(3).alias("rule"),
    )
