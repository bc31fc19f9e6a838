"""Benchmark decontamination with a positional inverted index.

The index is stored in segments. A segment covers a run of documents and
lists, for every term, where it occurs; documents lie one after another on
one line of positions, with a gap between them that no phrase can cross.
Only terms that some query may ask for are listed, judged by a bitmap of
fixed size, so no broadcast grows with the queries.

A phrase is looked up in a segment from its rarest term there: the positions
of each further term, less the term's offset in the phrase, thin out the
possible starts. With ``slop`` above zero a term may stand that many words
away from its place, which finds near matches.

Queries are taken in blocks of a fixed number of phrases, each block against
the whole index. The hits of a block are written before the next one is read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm.words import PUNCTUATION, slices, word_hashes
from nogood.session import stage

#: Slots of the bitmap of query terms; collisions only add unused postings.
SLOTS = 1 << 20
#: Positions left free between two documents.
GAP = 256
#: Phrases held by the driver, and by a task, at once.
BLOCK = 100_000

SEGMENT = """segment long, ids array<long>, words array<int>, begins array<long>,
    terms array<long>, bounds array<int>, positions array<long>"""


def phrases(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``item, words``: every run of ``window`` consecutive words of each item.

    An item with fewer words, but not none, is one phrase.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, bounds = word_hashes(batch["text"].tolist(), PUNCTUATION)
            words, found = words.view(np.int64), []
            for item, a, b in zip(batch["item"], bounds, bounds[1:]):
                size = min(window, b - a)
                found += [(item, words[i:i + size]) for i in range(a, b - size + 1) if size]
            yield pd.DataFrame(found, columns=["item", "words"])

    source = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return source.mapInPandas(cut, "item string, words array<long>").distinct()


def build_index(docs: DataFrame, id_col: str, text_col: str, wanted: np.ndarray) -> DataFrame:
    """Write the index of ``docs``. ``wanted`` has a bit for each term slot."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        keep = np.unpackbits(wanted).astype(bool)
        for batch in batches:
            for part in slices(batch["text"].tolist(), 1 << 21):
                rows = batch.iloc[part]
                words, bounds = word_hashes(rows["text"].tolist(), PUNCTUATION)
                sizes = np.diff(bounds)
                begins = bounds[:-1] + GAP * np.arange(len(rows))
                listed = np.flatnonzero(keep[words % np.uint64(SLOTS)])
                position = listed + GAP * (np.searchsorted(bounds, listed, "right") - 1)
                order = np.argsort(words[listed], kind="stable")
                terms, first = np.unique(words[listed][order], return_index=True)
                number += 1
                yield pd.DataFrame({
                    "segment": [number],
                    "ids": [rows["id"].to_numpy()],
                    "words": [sizes.astype(np.int32)],
                    "begins": [begins],
                    "terms": [terms.view(np.int64)],
                    "bounds": [np.append(first, len(listed)).astype(np.int32)],
                    "positions": [position[order]],
                })

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stage(source.mapInPandas(segments, SEGMENT), "phrase-index")


def _starts(size: int, lists: list[np.ndarray], slop: int) -> np.ndarray:
    """Where a phrase starts, given the positions of each of its terms."""
    order = sorted(range(size), key=lambda i: len(lists[i]))
    starts = lists[order[0]] - order[0]
    for i in order[1:]:
        at, there = starts + i, lists[i]
        near = np.minimum(np.searchsorted(there, at - slop), len(there) - 1)
        starts = starts[np.abs(there[near] - at) <= slop]
        if not len(starts):
            break
    return starts


def search(index: DataFrame, queries: dict[tuple[int, ...], list[str]], slop: int = 0) -> DataFrame:
    """Look ``queries`` (phrase to item ids) up in every segment.

    One row per document: its words that lie in a match, and the items found.
    """
    by_size = defaultdict(list)
    for phrase in queries:
        by_size[len(phrase)].append(phrase)
    tables = {n: np.array(p, dtype=np.int64).view(np.uint64) for n, p in by_size.items()}
    items = {n: [queries[p] for p in ps] for n, ps in by_size.items()}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame(matches(row), columns=["segment", "at", "id", "n_words", "hits", "items"])

    def matches(row) -> list[tuple]:
        terms = np.asarray(row.terms, dtype=np.int64).view(np.uint64)
        hits, found = defaultdict(list), defaultdict(set)
        for size, table in tables.items() if len(terms) else ():
            place = np.minimum(np.searchsorted(terms, table), len(terms) - 1)
            for q in np.flatnonzero((terms[place] == table).all(axis=1)):
                lists = [row.positions[row.bounds[t]:row.bounds[t + 1]] for t in place[q]]
                starts = _starts(size, lists, slop)
                for start, doc in zip(starts, np.searchsorted(row.begins, starts, "right") - 1):
                    hits[doc].append(np.arange(start, start + size) - row.begins[doc])
                    found[doc].update(items[size][q])
        return [
            (row.segment, i, doc_id, n, np.unique(np.concatenate(hits[i])) if i in hits else [], sorted(found[i]) if i in found else [])
            for i, (doc_id, n) in enumerate(zip(row.ids, row.words))
        ]

    return index.mapInPandas(
        find, "segment long, at int, id long, n_words long, hits array<long>, items array<string>"
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """``id, n_words, n_hit, items``: how much of each document is in ``items``.

    ``n_hit`` counts the words inside any occurrence of a phrase and ``items``
    lists the items found, sorted. Words are runs of digits, letters and
    non-ASCII characters, A-Z lower-cased. Null and empty texts have no words
    and no hits. One row per row of ``docs``; items without an id mark words
    as hit but are not listed.
    """
    asked = stage(phrases(items, item_id_col, item_text_col, window), "phrases")
    slots = asked.select(F.explode("words").alias("w")).select(
        F.expr(f"cast(w & {SLOTS - 1} as int)").alias("slot")
    ).distinct()
    wanted = np.zeros(SLOTS, dtype=bool)
    wanted[[r.slot for r in slots.toLocalIterator()]] = True
    index = build_index(docs, id_col, text_col, np.packbits(wanted))
    blocks = max(1, -(-asked.count() // BLOCK))
    block_of = F.pmod(F.xxhash64("words"), F.lit(blocks))
    results = None
    for block in range(blocks):
        queries = defaultdict(list)
        for r in asked.where(block_of == block).toLocalIterator():
            queries[tuple(r.words)] += [r.item] if r.item is not None else []
        found = search(index, queries, slop)
        if block:  # the first block lists documents without hits too
            found = found.where(F.size("hits") > 0)
        found = stage(found, "phrase-hits")
        results = found if results is None else results.unionAll(found)
    return (
        results.groupBy("segment", "at", "id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .select(F.col("id").alias(id_col), "n_words", F.size("hits").cast("long").alias("n_hit"), "items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **names) -> DataFrame:
    """The rows of ``docs`` that hold no phrase of ``items``, with their own columns."""
    bad = contamination(docs, items, id_col, **names).where("n_hit > 0").select(F.col(id_col).alias("__id"))
    return docs.join(bad, docs[id_col] == F.col("__id"), "left_anti")
