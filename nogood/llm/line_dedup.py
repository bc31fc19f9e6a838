"""Fuzzy line deduplication by MinHash and exact confirmation.

A line is the set of its character shingles. Their least values under several
hash functions are its MinHash signature, worked out for many lines at once.
Lines that share a band of it are candidates, and a link counts once the exact
Jaccard similarity of both shingle sets confirms it. Only candidates' texts are
kept for that; signatures are not. Linked lines form components, and the first
line of each component (by document id, then line number) is kept.

Equal lines always belong together. A null text has no lines. Lines without
anything but white space are never duplicates: each is a class of its own.
A line shorter than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.llm.linking import confirmed, differing_bits, similar_components
from nogood.llm.near_dedup import odd_sketches
from nogood.llm.words import mix, slices
from nogood.session import stage

#: Characters in a shingle. One changed character alters so many shingles, which
#: a line of 50 characters can bear at a similarity of 0.8.
SHINGLE = 5
#: The samples of a signature form a square of this side. Its rows, columns and
#: one set of diagonals are the bands, which find 98 of 100 links at a
#: similarity of 0.8 and all but 5 in 1,000 from 0.85.
SIDE = 4
#: Bits in which the sketches of similar lines differ at most, but for one link in
#: 10,000. A sketch has 16 bits of each sample; half of them differ between two samples.
MOST_DIFFERING = 80
#: Bits in which shingle sets are compared before texts are.
SET_BITS = 256
#: Characters worked on at once: their hashes fit into a core's cache.
CHARACTERS = 1 << 14

_KEYS = mix(np.arange(1, SIDE * SIDE + 1, dtype=np.uint64)).astype(np.uint32)


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, line, text, id``: every line that is not blank, with a hash of its text as id."""
    return (
        docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n", -1)).alias("line", "text"))
        .where(F.trim("text") != "")
        .withColumn("id", F.xxhash64("text"))
    )


def shingle_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of character runs, and where those of each text begin and end.

    The shingles of text ``i`` are ``hashes[edges[2 * i]:edges[2 * i + 1]]``.
    """
    gap = SHINGLE - 1
    codes = np.frombuffer("".join([t + "\0" * gap for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + gap) - sizes - gap
    letters = codes.astype(np.uint64)
    # What fills up a short text is no character.
    letters[((begins + sizes)[:, None] + np.arange(gap)).ravel()] = 0x110000
    letters = mix(letters)
    runs = letters[:len(letters) - gap].copy()
    for i in range(1, SHINGLE):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += letters[i:i + len(runs)]
    # The last run is never a shingle of its own text, so every end is a valid place.
    return np.append(mix(runs), np.uint64(0)), np.stack([begins, begins + np.maximum(sizes - gap, 1)], axis=1).ravel()


def shingle_sets(texts: Sequence[str]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = []
    for part in slices(texts, CHARACTERS):
        hashes, edges = shingle_hashes(texts[part])
        for a, b in edges.reshape(-1, 2).tolist():
            hashes[a:b].sort()
        new = np.append(True, hashes[1:] != hashes[:-1])
        new[edges[::2]] = True
        found += [hashes[a:b][new[a:b]] for a, b in edges.reshape(-1, 2).tolist()]
    return found


def minhash(texts: Sequence[str]) -> np.ndarray:
    """One row per text: the least value of its shingles under each hash function."""
    found = []
    for part in slices(texts, CHARACTERS):
        hashes, edges = shingle_hashes(texts[part])
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        # Of random values, the one nearest to a random key by exclusive-or is a random one.
        found.append(np.stack([np.minimum.reduceat(hashes ^ key, edges)[::2] for key in _KEYS], axis=1))
    return np.concatenate(found)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """The keys of all bands of each row of samples."""
    square = samples.reshape(-1, SIDE, SIDE)
    steps = np.arange(SIDE)
    diagonals = square[:, steps[None, :], (steps[:, None] + steps[None, :]) % SIDE]
    bands = np.concatenate([square, square.transpose(0, 2, 1), diagonals], axis=1)
    keys = np.arange(3 * SIDE, dtype=np.uint64) * np.ones((len(samples), 1), np.uint64)
    for i in range(SIDE):
        keys = mix(keys * np.uint64(31) + bands[:, :, i])
    return keys.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows).ravel())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, bands`` of lines; a line that repeats in a batch is described once."""
    for batch in batches:
        ids, first = np.unique(batch["id"].to_numpy(), return_index=True)
        texts = batch["text"].take(pa.array(first)).to_pylist()
        for part in slices(texts):
            yield pa.RecordBatch.from_arrays([pa.array(ids[part]), _lists(band_keys(minhash(texts[part])))], ["id", "bands"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with the last 16 bits of all their samples, a bitmap of their shingle set and its size."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for part in slices(texts):
            samples = minhash(texts[part]).astype(np.uint16).view(np.int64)
            sets = shingle_sets(texts[part])
            sketch = np.hstack([samples, odd_sketches(sets, SET_BITS), [[len(s)] for s in sets]])
            rows = batch.slice(part.start, part.stop - part.start)
            yield pa.RecordBatch.from_arrays([rows["id"], rows["text"], _lists(sketch)], ["id", "text", "sketch"])


def line_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``doc_id, line, class_id, class_lines, kept``: one row per line that is not blank.

    ``line`` counts from 0. ``class_lines`` is the number of lines in the
    class, equal ones included.
    """
    lines = lines_of(docs, id_col, text_col)

    texts = lines.select("id", "text")

    def load(ids: DataFrame) -> DataFrame:
        found = texts.join(ids, "id").dropDuplicates(["id"])
        return stage(found.mapInArrow(_sketch, "id long, text string, sketch array<long>"), "candidate-lines")

    def plausible(a: Column, b: Column) -> Column:
        size = SIDE + SET_BITS // 64
        # Each shingle that only one line has flips a bit, so this many are not shared at least.
        unshared = F.greatest(differing_bits(a, b, range(SIDE, size)), F.abs(a[size] - b[size]))
        return (unshared * (100 + percent) <= (a[size] + b[size]) * (100 - percent)) & (
            differing_bits(a, b, range(SIDE)) <= MOST_DIFFERING
        )

    def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return confirmed(pairs, texts, shingle_sets, percent)

    linked = similar_components(texts.mapInArrow(_describe, "id long, bands array<long>"), load, plausible, confirm)
    places = lines.select("doc", "line", "id").join(linked, "id", "left").select(
        "doc", "line", F.coalesce("component", "id").alias("class_id")
    )
    places = stage(places, "line-places")
    first = F.struct("doc", "line")
    classes = places.groupBy("class_id").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("class_lines"))
    return places.join(stage(classes, "line-classes"), "class_id").select(
        F.col("doc").alias(id_col), "line", "class_id", "class_lines", first.eqNullSafe(F.col("first")).alias("kept")
    )


def drop_fuzzy_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every line that is not kept taken out of its text."""
    gone = line_classes(docs, id_col, text_col, **options).where("not kept")
    per_doc = gone.groupBy(F.col(id_col).alias("__id")).agg(F.collect_set("line").alias("__gone"))
    kept = F.filter(F.split(text_col, "\n", -1), lambda _, i: ~F.array_contains("__gone", i))
    joined = docs.join(per_doc, docs[id_col] == F.col("__id"), "left")
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text_col, text).select(docs.columns)
