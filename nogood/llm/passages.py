"""Fuzzy passages that repeat across documents, by collinear chaining.

Seeds are hashes of short runs of words, thinned out to the smallest in each
window, so that equal stretches choose equal seeds. A seed found in several
documents belongs to the one with the smallest id, and the others are
compared with that owner only: a passage that a third of all documents share
gives one match per seed and document, not one per pair.

A passage may be put together from pieces that different earlier documents
hold. So two shared seeds with half the least length of a passage between
their ends, or all of it, count as one long seed too, with an owner of its own:
the earliest document that holds both. Every unchanged repeat that is a few words
longer than the least length has such a pair.

The matches of a document with one owner are chained in text order. A chain
gains the words its seeds cover and pays only for the shift between both
sides, so changed words cost it nothing. Any two seeds in line make a chain.
Each chain is then aligned word by word, beyond its ends too, and the parts
of it where enough words are equal are the passages.

Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
Null and short texts have no passages; repeats inside one document are not
looked for. Ids are taken as unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm.words import PUNCTUATION, mix, slices, word_hashes
from nogood.session import stage

#: Words in a seed, and seeds in a window of which one is kept. Any equal
#: stretch of SEED + WINDOW - 1 words has a seed in common.
SEED, WINDOW = 6, 4
#: Words between two matches of a chain at most, and words beyond its ends that
#: alignment may add.
REACH, MARGIN = 96, 48
#: Words added or left out at once that alignment looks for beyond the ends.
SHIFTS = (-3, -2, -1, 1, 2, 3)


def seeds(words: np.ndarray) -> np.ndarray:
    """Positions of the smallest run of SEED words in each window."""
    n = len(words) - SEED + 1
    if n < 1:
        return np.empty(0, np.int64)
    runs = run_hashes(words)
    if n <= WINDOW:
        return np.array([int(np.argmin(runs))])
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def run_hashes(words: np.ndarray) -> np.ndarray:
    runs = np.zeros(len(words) - SEED + 1, np.uint64)
    for i in range(SEED):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(runs)]
    return mix(runs)


def by_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``doc``, cut anew so that no document is split."""
    rest = None
    for batch in batches:
        if len(batch):
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = rows["doc"].to_numpy() != rows["doc"].iloc[-1]
            yield rows[whole]
            rest = rows[~whole]
    if rest is not None:
        yield rest


def chains(here: np.ndarray, there: np.ndarray) -> list[list[int]]:
    """Chains of at least two matches, those that cover most words first.

    A chain is a flat list of its runs: start, end and start there. Matches on
    one diagonal that follow each other closely are one run.
    """
    order = np.lexsort((here, here - there))
    here, there = here[order], there[order]
    cut = np.flatnonzero((np.diff(here - there) != 0) | (np.diff(here) > SEED + WINDOW)) + 1
    first, last = np.append(0, cut), np.append(cut, len(here)) - 1
    runs = sorted(zip(here[first].tolist(), (here[last] + SEED).tolist(), there[first].tolist()))
    gain, back, near = [], [], []
    for i, (a, b, c) in enumerate(runs):
        near = [j for j in near if runs[j][1] >= a - REACH]
        most, best = 0, -1
        for j in near:
            s, e, t = runs[j]
            if e <= a and 0 <= c - (t + e - s) <= REACH:
                value = gain[j] - abs((a - c) - (s - t))
                if value > most:
                    most, best = value, j
        gain.append(b - a + most)
        back.append(best)
        near.append(i)
    found, told = [], np.zeros(max(r[1] for r in runs) - runs[0][0], bool)
    for i in sorted(range(len(runs)), key=gain.__getitem__, reverse=True):
        path = []
        while i >= 0 and not told[runs[i][0] - runs[0][0]:runs[i][1] - runs[0][0]].any():
            path.append(runs[i])
            i = back[i]
        if len(path) > 1 or path and path[0][1] - path[0][0] > SEED:
            for a, b, _ in path:
                told[a - runs[0][0]:b - runs[0][0]] = True
            found.append([x for run in reversed(path) for x in run])
    return found


def _between(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Equal words of two stretches, with the longer one's surplus left out at the best place.

    Returns them with that place and the surplus of ``x``, negative for ``y``.
    """
    n, surplus = min(len(x), len(y)), len(x) - len(y)
    head = x[:n] == y[:n]
    if not surplus:
        return head, n, 0
    tail = x[len(x) - n:] == y[len(y) - n:]
    at = int(np.argmax(np.append(0, np.cumsum(head.astype(int) - tail))))
    return np.append(head[:at], tail[at:]), at, surplus


def _beyond(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, int, int]:
    """As ``_between``, for stretches that are open at their end."""
    n = min(len(x), len(y))
    plain = x[:n] == y[:n]
    score = np.append(0, np.cumsum(2 * plain.astype(int) - 1))
    most, best = score.max(), (plain, n, 0)
    if n - int(score.argmax()) <= SEED:
        return best
    for shift in SHIFTS:
        u, v = x[max(shift, 0):], y[max(-shift, 0):]
        m = min(len(u), len(v), n)
        moved = u[:m] == v[:m]
        total = np.append(0, np.cumsum(2 * moved.astype(int) - 1))
        ahead = np.maximum.accumulate(total[::-1])[::-1]
        value = score[:m + 1] + ahead - total - abs(shift)
        at = int(value.argmax())
        if value[at] > most:
            most, best = value[at], (np.append(plain[:at], moved[at:]), at, shift)
    return best


def stretches(equal: np.ndarray, least: int, identity: float) -> list[tuple[int, int]]:
    """Parts of an alignment, at least ``least`` long, with enough equal words.

    Each gains most when an unequal word costs as much as an equal one gains.
    A part with too few equal words is cut again at the cost at which only
    parts with enough of them gain at all.
    """
    found, strict = [], identity / max(1 - identity, 1e-9)
    waiting = [(0, len(equal), 1.0)]
    while waiting:
        low, high, cost = waiting.pop()
        if high - low < least:
            continue
        total = np.append(0.0, np.cumsum(np.where(equal[low:high], 1.0, -cost)))
        end = int(np.argmax(total - np.minimum.accumulate(total)))
        start = end - int(np.argmin(total[end::-1]))
        if start == end:
            continue
        start, end = low + start, low + end
        waiting += [(low, start, cost), (end, high, cost)]
        if end - start >= least:
            if equal[start:end].mean() >= identity:
                found.append((start, end))
            elif cost < strict:
                waiting.append((start, end, strict))
    return found


def align(a: np.ndarray, b: np.ndarray, path: list[int], least: int, identity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages along a chain: start, end, start there, end there and the share of equal words."""
    runs = list(zip(path[::3], path[1::3], path[2::3]))
    s, t = runs[0][0], runs[0][2]
    head, at, surplus = _beyond(a[:s][::-1], b[:t][::-1])
    parts = [(head[::-1], len(head) - at, surplus)]
    s, t = s - len(head) - max(surplus, 0), t - len(head) - max(-surplus, 0)
    for i, (start, end, there) in enumerate(runs):
        till = there + end - start
        parts.append((a[start:end] == b[there:till], 0, 0))
        parts.append(_between(a[end:runs[i + 1][0]], b[till:runs[i + 1][2]]) if i + 1 < len(runs) else _beyond(a[end:], b[till:]))
    equal, here, there = [], [], []
    for same, at, surplus in parts:
        gap = abs(surplus)
        equal += [same[:at], np.zeros(gap, bool), same[at:]]
        both = np.ones(len(same), int)
        here += [both[:at], np.full(gap, int(surplus > 0)), both[at:]]
        there += [both[:at], np.full(gap, int(surplus < 0)), both[at:]]
    equal = np.concatenate(equal)
    here, there = (start + np.append(0, np.cumsum(np.concatenate(x))) for start, x in ((s, here), (t, there)))
    out = []
    for i, j in stretches(equal, least, identity):
        size = max(here[j] - here[i], there[j] - there[i])
        out.append((int(here[i]), int(here[j]), int(there[i]), int(there[j]), float(equal[i:j].sum() / size)))
    return out


def shared_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 40, identity: float = 0.7
) -> DataFrame:
    """``doc_id, start, length, source_id, source_start, source_length, identity``.

    One row per passage of at least ``least_words`` words that is found, with
    at least ``identity`` of its words, in a document with a smaller id.
    Positions count words from 0.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("text is not null")

    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                words, bounds = word_hashes(batch["text"].iloc[part].tolist(), PUNCTUATION)
                places = [seeds(words[a:b]) for a, b in zip(bounds, bounds[1:])]
                runs = run_hashes(np.append(words, np.zeros(SEED, np.uint64)))
                at = np.concatenate([p + a for p, a in zip(places, bounds)])
                yield pd.DataFrame({
                    "seed": runs[at].view(np.int64),
                    "doc": np.repeat(batch["doc"].iloc[part].to_numpy(), [len(p) for p in places]),
                    "at": np.concatenate(places).astype(np.int32),
                })

    found = source.mapInPandas(find_seeds, "seed long, doc long, at int")
    found = found.withColumn("span", F.lit(0))

    def share(found: DataFrame) -> DataFrame:
        owners = found.groupBy("seed").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"))
        owners = stage(owners.where("owner < last").select("seed", "owner"), "seed-owners")
        return stage(found.join(owners, "seed"), "shared-seeds")

    def match(shared: DataFrame) -> DataFrame:
        homes = shared.where("doc = owner").groupBy("seed").agg(F.min(F.struct("at", "span")).alias("home"))
        return shared.where("doc <> owner").join(stage(homes, "seed-homes"), "seed").select(
            "doc", "owner", "at", "span", F.col("home.at").alias("there"), F.col("home.span").alias("there_span")
        )

    def find_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_document(batches):
            doc, at, seed = (rows[c].to_numpy() for c in ("doc", "at", "seed"))
            seed = seed.view(np.uint64)
            # One line of positions for all documents, far apart from each other.
            place = (np.append(0, np.cumsum(np.diff(doc) != 0))[:len(doc)] << 32) + at
            for words in (least_words // 2, least_words):
                to = np.searchsorted(place, place + max(words - SEED, 1))
                first = np.flatnonzero(to < len(doc))
                first = first[doc[to[first]] == doc[first]]
                to = to[first]
                pair = mix(mix(seed[first] + np.uint64(words)) + seed[to])
                yield pd.DataFrame({"seed": pair.view(np.int64), "doc": doc[first], "at": at[first], "span": at[to] - at[first]})

    shared = share(found)
    pairs = shared.select("doc", "at", "seed").repartition("doc").sortWithinPartitions("doc", "at").mapInPandas(
        find_pairs, "seed long, doc long, at int, span int"
    )
    matches = match(shared).unionAll(match(share(stage(pairs, "seed-pairs"))))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc", "start", "end", "owner", "there", "till", "path"]

        def of(rows: pd.DataFrame) -> pd.DataFrame:
            doc, owner, at, span, there, there_span = (rows[c].to_numpy().astype(int) for c in rows)
            edges = np.flatnonzero((np.diff(doc) != 0) | (np.diff(owner) != 0)) + 1
            out = []
            for a, b in zip(np.append(0, edges), np.append(edges, len(rows))):
                if b - a > 1 or b > a and span[a]:
                    # A pair matches at both of its seeds.
                    here, home = (np.append(x[a:b], x[a:b] + y[a:b]) for x, y in ((at, span), (there, there_span)))
                    for path in chains(here, home):
                        out.append((doc[a], path[0], path[-2], owner[a], path[2], path[-1] + path[-2] - path[-3], path))
            return pd.DataFrame(out, columns=columns)

        yield from map(of, by_document(batches))

    chained = stage(
        matches.repartition("doc").sortWithinPartitions("doc", "owner").mapInPandas(
            chain, "doc long, start int, end int, owner long, there int, till int, path array<int>"
        ),
        "chains",
    )

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                words, bounds = word_hashes(batch["text"].iloc[part].tolist(), PUNCTUATION)
                short = words.astype(np.uint16)
                yield batch.iloc[part][["doc"]].assign(prints=[short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])

    needed = chained.select("doc").unionAll(chained.select(F.col("owner").alias("doc"))).distinct()
    prints = stage(
        source.mapInPandas(fingerprints, "doc long, prints binary").join(needed, "doc", "left_semi"), "word-prints"
    )

    def around(start: str, end: str) -> tuple:
        begin = F.greatest(F.col(start) - MARGIN, F.lit(0))
        return begin, F.substring("prints", 2 * begin + 1, 2 * (F.col(end) + MARGIN - begin))

    begin, cut = around("start", "end")
    both = chained.join(prints, "doc").withColumns({"a0": begin, "a": cut}).drop("prints")
    begin, cut = around("there", "till")
    both = both.join(prints.withColumnRenamed("doc", "owner"), "owner").withColumns({"b0": begin, "b": cut}).drop("prints")

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                path = (np.asarray(r.path).reshape(-1, 3) - [r.a0, r.a0, r.b0]).ravel().tolist()
                a, b = np.frombuffer(r.a, np.uint16), np.frombuffer(r.b, np.uint16)
                for s, e, t, f, same in align(a, b, path, least_words, identity):
                    out.append((r.doc, r.a0 + s, e - s, r.owner, r.b0 + t, f - t, same))
            yield pd.DataFrame(out, columns=["doc", "start", "length", "source_id", "source_start", "source_length", "identity"])

    result = both.select("doc", "owner", "path", "a0", "a", "b0", "b").mapInPandas(
        aligned,
        "doc long, start int, length int, source_id long, source_start int, source_length int, identity double",
    )
    # Two chains of one passage end in the same row.
    return result.where(F.col("length") >= least_words).distinct().withColumnRenamed("doc", id_col)
