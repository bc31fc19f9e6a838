"""Phrases whose words occur together far more often than their parts would.

Phrases of up to five words are counted exactly and level by level: a phrase
can only be frequent if the phrases it starts and ends with, one word shorter,
are. So every level looks only at places where two frequent phrases of the
level below overlap, and names the longer phrase by that pair of numbers,
packed in 64 bits.

Pairs are counted in counting quotient filters. Multiplying by an odd constant
permutes the packed pairs; the leading bits of the result, the quotient, say
which filter a pair belongs to, and the rest, the remainder, is kept in full.
The permutation can be undone, so the counters are exact and lead back to the
phrase. Every block of text makes its own sorted filters, and filters of one
quotient are merged across blocks. A pair is in a block's filter once, however
often it occurs there, so no phrase, word or language makes a task large.

Texts are kept as blocks of word numbers, and words of phrases never seen
often enough drop out of them. What is joined by word or phrase is one row per
block and distinct word, never one per occurrence.

A null text counts as empty, a null language as ``und``. Repeated rows count
as often as they occur; ids are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nogood.llm.words import slices
from nogood.session import stage

#: Characters of text in a block, about.
BLOCK_CHARS = 1 << 21
#: Distinct pairs per block that one merge gets, about, summed over blocks.
MERGED_PAIRS = 1 << 20
#: Tasks among which the phrases of a language are ranked first.
RANKING_PARTS = 256

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

#: A-Z in lower case, tabs as spaces, and every character that ends a piece as a line end.
_CLEAN = bytes(
    b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else ord(" ") if b == 9 else ord("\n") if chr(b) in ".,;:!?\n\v\f\r" else b
    for b in range(256)
)


class _Numbers(dict):
    """Numbers for words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def coded_blocks(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``block, lang, words, counts, codes``: texts of one language as numbers of words.

    ``codes`` has 0 between pieces, and ``i`` for the word at place ``i`` of
    ``words``, counted from 1.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch["text"].tolist(), BLOCK_CHARS):
                for lang, rows in batch.iloc[part].groupby("lang"):
                    texts = b"\n".join(t.encode("utf-8", "surrogatepass") for t in rows["text"] if t)
                    tokens = texts.translate(_CLEAN).replace(b"\n", b" \n ").split(b" ")
                    numbers = _Numbers({b"\n": 0, b"": 1})
                    codes = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
                    codes = codes[codes != 1]  # nothing between two spaces
                    codes[codes > 1] -= 1
                    words = [w.decode("utf-8", "surrogatepass") for w in list(numbers)[2:]]
                    if words:
                        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
                        yield pd.DataFrame({"block": [block], "lang": [lang], "words": [words], "counts": [counts], "codes": [codes]})
                        block += 1

    source = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    schema = "block long, lang string, words array<string>, counts array<long>, codes array<int>"
    return source.mapInPandas(run, schema)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` with a column ``id``: 1, 2, 3 and so on."""
    rows = stage(rows.withColumn("at", F.monotonically_increasing_id()), name)
    sizes = sorted(rows.groupBy(F.shiftright("at", 33).alias("task")).count().collect())  # one row per task
    before, offsets = 1, []
    for task, n in sizes:
        offsets.append((task, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(offsets, "task long, before long")
    return rows.join(F.broadcast(offsets), F.shiftright("at", 33) == F.col("task")).withColumn(
        "id", (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).cast("int")
    ).drop("at", "task", "before")


def _words_at(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words, and their numbers."""
    at = np.flatnonzero(codes)
    return at, codes[at].astype(np.uint64)


def _pairs_at(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where one phrase begins and another one word later, and both ids, packed and permuted."""
    at = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
    return at, ((ids[at].astype(np.uint64) << np.uint64(32)) | ids[at + 1].astype(np.uint64)) * np.uint64(_ODD)


def _renumbered(cells: DataFrame, found: DataFrame, keys_at) -> DataFrame:
    """``block, codes`` with the ids in ``found`` in place of the keys they name, and 0 between them."""

    def run(cells: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if cells.empty or found.empty:  # no frequent phrase is left in this block
            return pd.DataFrame(columns=["block", "codes"], dtype=object)
        codes = cells["codes"].iloc[0]
        known, ids = (np.concatenate(found[c].tolist()) for c in ("keys", "ids"))
        known = known.astype(np.int64).view(np.uint64)
        order = np.argsort(known)
        known, ids = known[order], ids[order]
        at, keys = keys_at(codes)
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[place] == keys
        new = np.zeros(len(codes), np.int32)
        new[at[hit]] = ids[place[hit]]
        new = new[(new != 0) | (np.append(0, new[:-1]) != 0)]  # one 0 parts phrases as well as many do
        return pd.DataFrame({"block": cells["block"], "codes": [new]})

    found = found.select(F.col("block").alias("within"), "keys", "ids")
    by_block = cells.groupBy("block").cogroup(found.groupBy("within"))
    return by_block.applyInPandas(run, "block long, codes array<int>")


def _frequent_pairs(cells: DataFrame, least: int, bits: int) -> DataFrame:
    """``block, keys, ids, counts``: pairs that occur ``least`` times in all blocks together.

    Rows with a block say which of them it holds. Rows without one list all,
    unpacked to ``first << 32 | second``, with their counts. ``bits`` is the
    length of the quotient.
    """
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, codes in zip(batch["block"], batch["codes"]):
                keys, counts = np.unique(_pairs_at(codes)[1], return_counts=True)
                quotient = (keys >> shift).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
                cuts = np.flatnonzero(np.diff(quotient)) + 1
                remainder = keys - (quotient.astype(np.uint64) << shift) if bits else keys
                if len(keys):
                    yield pd.DataFrame({
                        "quotient": quotient[np.append(0, cuts)],
                        "block": block,
                        "remainders": np.split(remainder.view(np.int64), cuts),
                        "counts": np.split(counts.astype(np.int32), cuts),
                    })

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        quotient = int(filters["quotient"].iloc[0])
        remainders = [r.view(np.uint64) for r in filters["remainders"]]
        keys, inverse = np.unique(np.concatenate(remainders), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, inverse, np.concatenate(filters["counts"].tolist()))
        often = totals >= least
        ids = np.where(often, (np.cumsum(often) - 1 << bits) + quotient + 1, 0)
        if ids.max() >= 1 << 31:
            raise OverflowError("more than two billion frequent phrases of one length: ask for more frequent ones")
        if bits:
            keys = keys + (np.uint64(quotient) << shift)
        rows = [(None, (keys[often] * np.uint64(_INVERSE)).view(np.int64), ids[often].astype(np.int32), totals[often])]
        ends = np.cumsum([len(r) for r in remainders])
        for block, own in zip(filters["block"], np.split(inverse, ends[:-1])):
            own = own[often[own]]
            if len(own):
                rows.append((block, keys[own].view(np.int64), ids[own].astype(np.int32), None))
        return pd.DataFrame(rows, columns=["block", "keys", "ids", "counts"]).astype({"block": "Int64"})

    filters = cells.mapInPandas(count, "quotient long, block long, remainders array<long>, counts array<int>")
    return filters.groupBy("quotient").applyInPandas(merge, "block long, keys array<long>, ids array<int>, counts array<long>")


def frequent_phrases(docs: DataFrame, least: int, longest: int = 5, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    ``size, id, lang, phrase, heads, tails, n, first, second``: ``heads`` has
    the counts of its first word, first two words and so on up to the whole
    phrase, ``tails`` those of its last words, and ``n`` is the number of
    words in the language. ``first`` and ``second`` are the ids of the phrases
    one word shorter that it starts and ends with.
    """
    blocks = stage(coded_blocks(docs, text_col, lang_col), "coded-texts")
    totals = blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (a, x) -> a + x)")).alias("n"))
    words = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", "w.words").agg(
        F.sum("w.counts").alias("a")
    )
    words = stage(numbered(words.where(F.col("a") >= least), "frequent-words"), "numbered-words")
    slots = blocks.select("block", "lang", F.posexplode("words").alias("at", "words")).join(words, ["lang", "words"])
    found = slots.groupBy("block").agg(F.collect_list(F.struct((F.col("at") + 1).cast("long").alias("key"), "id")).alias("f"))
    cells = stage(
        _renumbered(blocks.select("block", "codes"), found.select("block", F.col("f.key").alias("keys"), F.col("f.id").alias("ids")), _words_at),
        "word-ids",
    )
    nothing = F.lit(None).cast("int")
    level = words.join(totals, "lang").select(
        F.lit(1).alias("size"), "id", "lang", F.col("words").alias("phrase"), F.array("a").alias("heads"), F.array("a").alias("tails"),
        "n", nothing.alias("first"), nothing.alias("second"),
    )
    levels = [level]
    for size in range(2, longest + 1):
        occurrences = level.agg(F.sum(F.element_at("heads", -1))).first()[0]
        if not occurrences:
            break
        bits = max(0, ceil(log2(occurrences / MERGED_PAIRS)))
        pairs = stage(_frequent_pairs(cells, least, bits), "phrase-filters")
        listed = pairs.where("block is null").select(F.explode(F.arrays_zip("keys", "ids", "counts")).alias("p")).select(
            F.col("p.ids").alias("id"), F.col("p.counts").alias("a"),
            F.shiftright("p.keys", 32).cast("int").alias("first"),
            F.col("p.keys").bitwiseAND((1 << 32) - 1).cast("int").alias("second"),
        )
        start = level.select(F.col("id").alias("first"), "lang", "phrase", "heads", "n")
        end = level.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
        level = stage(
            listed.join(start, "first").join(end, "second").select(
                F.lit(size).alias("size"), "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"),
                F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"), "n", "first", "second",
            ),
            "phrases",
        )
        levels.append(level)
        if size < longest:
            cells = stage(_renumbered(cells, pairs.where("block is not null"), _pairs_at), "phrase-ids")
    return reduce(DataFrame.unionAll, levels)


def weakest_cut(size: Column, heads: Column, tails: Column, n: Column) -> Column:
    """``score, k, l, r`` of the cut in two parts that explains a phrase best.

    The score, ``1000 * a * n / (l * r)`` rounded down, says how many
    thousandths of the expected number the phrase reaches if both parts
    occurred independently.
    """
    def cut(k: Column) -> Column:
        left, right = F.element_at(heads, k), F.element_at(tails, size - k)
        whole = F.element_at(heads, -1)
        # Products of counts may pass 64 bits.
        exact = [c.cast("decimal(19,0)") for c in (whole, n, left, right)]
        return F.struct(_div(exact[0] * exact[1] * 1000, exact[2] * exact[3]).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def collocations(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``phrases`` is the result of :func:`frequent_phrases`. A phrase that is
    found only inside one longer phrase is left out. Ties go to the more
    frequent phrase, then to the smaller one in byte order.
    """
    whole = F.element_at("heads", -1)
    longer = phrases.where("size > 1").select(
        (F.col("size") - 1).alias("size"), F.explode(F.array("first", "second")).alias("id"), whole.alias("longer")
    ).groupBy("size", "id").agg(F.max("longer").alias("longer"))
    scored = (
        phrases.where("size > 1").join(longer, ["size", "id"], "left")
        .where(F.col("longer").isNull() | (F.col("longer") < whole))
        .withColumn("cut", weakest_cut(F.col("size"), F.col("heads"), F.col("tails"), F.col("n")))
        .select("lang", "phrase", whole.alias("a"), "cut.l", "cut.r", "n", "cut.score")
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    for window in (Window.partitionBy("lang", part), Window.partitionBy("lang")):
        scored = scored.withColumn("rank", F.row_number().over(window.orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
