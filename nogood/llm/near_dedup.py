"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document is the set of its word shingles. MinHash samples of that set go
two ways: groups of samples are bands, and documents that share a band are
candidates; all samples together are folded into an odd sketch, a bitmap in
which each sample flips one bit. The number of bits in which two sketches
differ estimates high similarities well, so unlikely candidates go before
their texts are compared. A second bitmap, in which each shingle of the set
flips a bit, gives a lower bound on how many shingles two sets do not share,
which rules out more pairs and never a link. Every link is then confirmed on
the full sets.

Documents with equal sets are compared once. Words are separated by ASCII
white space, A-Z lower-cased. A text with fewer words than a shingle is one
shingle; a text without words, or null, is linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.llm.linking import confirmed, differing_bits, similar_components
from nogood.llm.words import SPACES, mix, shingle_set, slices, word_hashes
from nogood.session import stage

#: At a similarity of 0.8, one link in 100,000 shares none of these bands.
BANDS, ROWS = 30, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
SET_BITS = 1024

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def most_differing_bits(percent: int) -> int:
    """Bits in which the sketches of a pair this similar differ at most, but for one in millions."""
    differing = SAMPLES * (1 - percent / 100)
    differing += 5 * math.sqrt(differing * percent / 100)
    mean = SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS))
    return min(SKETCH_BITS, math.ceil(mean + 2 * math.sqrt(mean)))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each of the hash functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 256):
        least = np.minimum(least, (_FACTORS[:, None] * shingles[None, i:i + 256]).min(axis=1))
    return least


def odd_sketches(rows: list[np.ndarray], bits: int) -> np.ndarray:
    """One bitmap for each array of values, as 64-bit numbers."""
    sizes = [len(r) for r in rows]
    at = np.concatenate(rows) % np.uint64(bits)
    flips = np.bincount(at.astype(np.int64) + bits * np.repeat(np.arange(len(rows)), sizes), minlength=len(rows) * bits)
    return np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(len(rows), -1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.reshape(len(samples), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64) * np.ones((len(samples), 1), np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, :, i])
    return keys.view(np.int64)


def _sets(texts: list, shingle: int) -> list[np.ndarray]:
    words, bounds = word_hashes(texts, SPACES)
    return [shingle_set(words[a:b], shingle) for a, b in zip(bounds, bounds[1:])]


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component_id, kept``: one row per row of ``docs``.

    Two documents are linked when their sets overlap in at least ``percent``
    of their union. ``component_id`` is the smallest id that links lead to,
    and only that document is kept.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                rows = batch.iloc[part]
                sets = _sets(rows["text"].tolist(), shingle)
                samples = np.array([minhash(s) for s in sets])
                yield pd.DataFrame({
                    "id": rows["id"].to_numpy(),
                    "n": [len(s) for s in sets],
                    "d1": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "d2": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "bands": list(band_keys(samples)),
                    "sketch": list(np.hstack([
                        odd_sketches(list(mix(samples + np.arange(SAMPLES, dtype=np.uint64))), SKETCH_BITS),
                        odd_sketches(sets, SET_BITS),
                        [[len(s)] for s in sets],
                    ])),
                })

    columns = "id long, n long, d1 long, d2 long, bands array<long>, sketch array<long>"
    described = stage(source.mapInPandas(describe, columns), "minhashes")
    same_set = ["n", "d1", "d2"]
    firsts = stage(described.where("n > 0").groupBy(same_set).agg(F.min("id").alias("first")), "distinct-sets")
    items = described.join(firsts.select(F.col("first").alias("id")).distinct(), "id").dropDuplicates(["id"])

    def load(ids: DataFrame) -> DataFrame:
        sketches = items.select("id", "sketch").join(ids, "id")
        return stage(source.join(sketches, "id").dropDuplicates(["id"]), "candidate-texts")

    def plausible(a: Column, b: Column) -> Column:
        samples, shingles = SKETCH_BITS // 64, SET_BITS // 64
        unshared = differing_bits(a, b, range(samples, samples + shingles))
        sizes = a[samples + shingles] + b[samples + shingles]
        return (differing_bits(a, b, range(samples)) <= most_differing_bits(percent)) & (
            unshared * (100 + percent) <= sizes * (100 - percent)
        )

    def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return confirmed(pairs, texts, lambda part: _sets(part, shingle), percent)

    linked = similar_components(items.select("id", "bands", "sketch"), load, plausible, confirm)
    classes = firsts.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
        *same_set, F.coalesce("component", "first").alias("component")
    )
    component = F.coalesce("component", "id")
    return described.select("id", *same_set).join(stage(classes, "set-classes"), same_set, "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that stay, one of each component, with their own columns."""
    gone = near_duplicates(docs, id_col, **options).where("not kept").select(F.col(id_col).alias("__id"))
    return docs.join(gone, docs[id_col] == F.col("__id"), "left_anti")
