"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: whole words, and word stems
for languages that build insults from endings, weighted by how much more
often they occur in toxic documents. Phrases that hold such a word but are
harmless ("trash can") are learned too and lift the hits inside them.

Before matching, letters that only look Latin and digits that stand for
letters are folded, so that a disguised word meets the same entry. An
Aho-Corasick automaton finds all entries in one pass over the whole text.
The summed weight is divided by the logarithm of the text's length, and a
threshold learned on the same sample maps to a score of 0.5.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.session import stage

#: Labelled rows to learn from, for each of the two labels. This alone bounds the lexicon.
SAMPLE_ROWS = 8000
#: Lengths of word stems that may enter the lexicon.
STEMS = (4, 5, 6)
#: Documents that an entry must occur in, and the least logarithm of its odds.
LEAST_DOCS, LEAST_WEIGHT = 4, 3.0

# Digits and signs that stand for letters.
LEET = str.maketrans("013457@$", "oieastas")
# Cyrillic and Greek letters that look Latin.
LOOKALIKES = str.maketrans("аеіорсухѕјԁӏκοραυν", "aeiopcyxsjdlkopauv")
_NOT_WORD = re.compile(r"[\W_]+")
_CONFUSED = re.compile(r"[0-9@$Ͱ-ϿЀ-ԯ＀-～]")


def fold(text: str | None) -> str:
    """Words in lower case between single spaces, with disguised letters undone."""
    text = (text or "").lower()
    if _CONFUSED.search(text):
        wide = {c: c - 0xFEE0 for c in range(0xFF01, 0xFF5F)}
        text = text.translate(wide).translate(LOOKALIKES).translate(LEET)
    return f" {_NOT_WORD.sub(' ', text).strip()} "


def entries(folded: str) -> set[str]:
    """Candidates for the lexicon: `` word `` as a whole and `` stem`` at a word's start."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: list[str]
    threshold: float = 1.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found

    @staticmethod
    def density(folded: str, automaton) -> float:
        """Summed weight of the words hit, for the length of the text."""
        if not len(automaton):
            return 0.0
        best, lifted = {}, []
        for end, (size, weight) in automaton.iter(folded):
            start = end - size + 1
            if weight:
                best[start] = max(weight, best.get(start, 0.0))
            else:
                lifted.append((start, end))
        total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in lifted))
        return total / math.log2(4 + folded.count(" "))


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """A bounded sample of labelled texts, as many toxic as others where possible."""
    order = F.xxhash64(id_col)
    rows = [
        labels.where(F.col(label_col) == label).select(id_col, F.col(label_col).cast("int").alias("toxic"))
        .orderBy(order, id_col).limit(SAMPLE_ROWS)
        for label in (0, 1)
    ]
    chosen = F.broadcast(rows[0].unionAll(rows[1]))  # bounded by SAMPLE_ROWS
    return stage(docs.join(chosen, id_col).select("toxic", F.col(text_col).alias("text")), "toxicity-sample")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn the lexicon, its exceptions and the threshold."""
    sample = _sample(docs, labels, id_col, text_col, label_col)
    total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not total.get(1):
        return Lexicon({}, [])

    def tally(kinds):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = {0: Counter(), 1: Counter()}
            for batch in batches:
                for toxic, text in zip(batch["toxic"], batch["text"]):
                    counts[toxic].update(kinds(fold(text)))
            keys = list(counts[1])  # what no toxic text has is no candidate
            keys += [k for k in counts[0] if k not in counts[1]]
            yield pd.DataFrame({"entry": pd.Series(keys, dtype=object), "bad": [counts[1][k] for k in keys], "good": [counts[0][k] for k in keys]})

        return (
            sample.mapInPandas(run, "entry string, bad long, good long")
            .groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        )

    odds = F.log((F.col("bad") + 0.5) / total[1]) - F.log((F.col("good") + 0.5) / total.get(0, 1))
    strong = tally(entries).where(F.col("bad") >= LEAST_DOCS).withColumn("weight", odds).where(F.col("weight") >= LEAST_WEIGHT)
    weights = {r.entry: r.weight for r in strong.collect()}
    # An entry that starts with another one adds nothing, unless it says more.
    weights = {
        e: w for e, w in weights.items()
        if not any(weights.get(e[:n + 1], 0) >= w for n in STEMS if len(e) > n + 1)
    }

    def phrases(folded: str) -> set[str]:
        words = folded.split()
        hit = [f" {w} " in weights or any(f" {w[:n]}" in weights for n in STEMS) for w in words]
        return {f" {words[i]} {words[i + 1]} " for i in range(len(words) - 1) if hit[i] or hit[i + 1]}

    harmless = tally(phrases).where(F.col("good") >= LEAST_DOCS).where(F.col("good") > 4 * F.col("bad"))
    lexicon = Lexicon(weights, [r.entry for r in harmless.collect()])
    scored = sample.select(F.lit(0).alias("id"), "text", "toxic")
    points = sorted((r.density, r.toxic) for r in densities(scored, lexicon, "toxic int").collect())
    lexicon.threshold = best_threshold([p[0] for p in points], [p[1] for p in points])
    return lexicon


def best_threshold(density: list[float], toxic: list[int]) -> float:
    """The density, above zero, that separates the labels with fewest errors.

    ``density`` is sorted. Errors count relative to the size of their label.
    """
    d, bad = np.array(density), np.array(toxic, dtype=float)
    missed = np.append(0, np.cumsum(bad)) / max(bad.sum(), 1)
    alarms = 1 - np.append(0, np.cumsum(1 - bad)) / max((1 - bad).sum(), 1)
    cut = np.append(np.append(True, d[1:] > d[:-1]), True) & (np.append(d, np.inf) > 0)
    at = int(np.argmin(np.where(cut, missed + alarms, np.inf)))
    low, high = (d[at - 1] if at else 0.0), (d[at] if at < len(d) else d[-1] * 2 + 1)
    return float(max((low + high) / 2, 1e-6))


def densities(rows: DataFrame, lexicon: Lexicon, extra: str = "") -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = shared.value.automaton()
        for batch in batches:
            found = [Lexicon.density(fold(t), automaton) for t in batch.pop("text")]
            yield batch.assign(density=np.array(found, dtype=float))

    return rows.mapInPandas(run, ", ".join(["id long", *([extra] if extra else []), "density double"]))


def score(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score``: 0 for texts without a hit, empty and null ones too; 0.5 at the threshold."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    d = F.col("density")
    return densities(rows, lexicon).select(F.col("id").alias(id_col), (d / (d + F.lit(lexicon.threshold))).alias("score"))
