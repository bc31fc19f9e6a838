"""Rules that a more general rule makes needless.

A rule forbids rows that satisfy all its predicates. If another rule forbids
more, because each of its predicates follows from those of the first once its
variables are renamed, checking the first finds nothing new.

What a rule says about two references is kept as the set of outcomes it
allows (less, equal, greater): several predicates on the same references
allow what all of them allow, and a reference only equals itself. A rule can
only cover rules that mention all of its pairs of columns. So rules meet on
one such pair, the one that the fewest rules mention, and only those with all
pairs are matched variable by variable.

Rules that say the same, word for word, are matched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.functions import grammar
from nogood.functions.grammar import MIRRORED
from nogood.operators.rule_table import allowed_outcomes
from nogood.session import stage

#: What a rule says: ``(variable, column, variable, column, outcomes)`` per pair of references.
Terms = list[tuple[str, str, str, str, int]]


def covers(general: Terms, special: Terms) -> bool:
    """Whether ``general`` forbids all that ``special`` forbids.

    Its variables are renamed to different variables of ``special`` so that
    each of its terms follows from the term on the same references there.
    """
    known: dict[tuple[str, str], list[tuple[str, str, int]]] = {}
    for v, c, w, d, outcomes in special:
        known.setdefault((c, d), []).append((v, w, outcomes))
        if (v, c) != (w, d):
            known.setdefault((d, c), []).append((w, v, MIRRORED[outcomes]))

    def match(terms: Terms, names: dict[str, str]) -> bool:
        if not terms:
            return True
        # Terms whose variables are named already come first: they have one place to look.
        terms = sorted(terms, key=lambda t: (t[0] not in names) + (t[2] not in names))
        v, c, w, d, outcomes = terms[0]
        for x, y, allowed in known.get((c, d), ()):
            if allowed & ~outcomes or (v == w) != (x == y):
                continue
            renamed = {**names, v: x, w: y}
            if all(names.get(u, n) == n for u, n in ((v, x), (w, y))) and len(set(renamed.values())) == len(renamed):
                if match(terms[1:], renamed):
                    return True
        return False

    return match(general, {})


def redundant_rules(valid: DataFrame) -> DataFrame:
    """``rule_id, redundant``: whether some other rule covers each valid rule.

    Of rules that cover each other, the one with the smallest id is kept.
    """
    terms = F.struct("left_variable", "left_column", "right_variable", "right_column", "outcomes")
    pair = F.concat_ws("\n", F.array_sort(F.array("left_column", "right_column")))
    said = allowed_outcomes(valid).groupBy("rule_id").agg(
        F.array_sort(F.collect_list(terms)).alias("terms"), F.array_sort(F.collect_set(pair)).alias("pairs")
    )
    table = grammar.strip_csv(F.col("predicates")[0]["left_table"])
    said = stage(said.join(valid.select("rule_id", table.alias("table")), "rule_id"), "rule-terms")
    forms = said.groupBy("table", "terms", "pairs").agg(F.min("rule_id").alias("form"))
    mentions = forms.select("table", "form", F.explode("pairs").alias("pair"))
    fewest = mentions.join(mentions.groupBy("table", "pair").count(), ["table", "pair"]).groupBy("form").agg(
        F.min_by("pair", F.struct("count", "pair")).alias("pair")
    )
    general = forms.join(fewest, "form").select(
        "table", "pair", F.col("form").alias("by"), F.col("terms").alias("general"), F.col("pairs").alias("needed")
    )
    special = forms.select("table", "form", "terms", "pairs", F.explode("pairs").alias("pair"))
    candidates = special.join(general, ["table", "pair"]).where(
        (F.col("form") != F.col("by")) & (F.size(F.array_except("needed", "pairs")) == 0)
    )

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                special, general = ([tuple(t.values()) for t in ts] for ts in (row.terms, row.general))
                if covers(general, special) and (row.by < row.form or not covers(special, general)):
                    rows.append(row.form)
            yield pd.DataFrame({"form": rows}, dtype="int64")

    covered = candidates.select("form", "terms", "by", "general").mapInPandas(judge, "form long").distinct()
    # A form's smallest id is its name, so a later rule of the same form is covered by that one.
    named = said.join(forms.select("table", "terms", "form"), ["table", "terms"])
    covered = covered.withColumn("covered", F.lit(True))
    return named.join(covered, "form", "left").select(
        "rule_id", (F.coalesce("covered", F.lit(False)) | (F.col("rule_id") != F.col("form"))).alias("redundant")
    )
