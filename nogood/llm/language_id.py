"""Language identification by cross-parsing.

A text is read from left to right and cut into phrases, each the longest
string that also occurs in a sample of some language. A text in that
language falls into few long phrases, so the language that needs the fewest
bits (phrases times the logarithm of the sample's size, per character) wins.

Each sample becomes a suffix automaton, which knows every substring. It is
stored as one table of next states, in which a missing step already leads
where a new phrase would start; many texts then advance together, one
character per step. Texts are cut into strips to fill the rows evenly, which
adds the same few phrases to every language.

Only letters count: letters are lower-cased and everything between them is
one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.llm.words import slices

#: The sample of a language: at most so many rows, so many characters from the
#: start of each, and so many bytes of letters in all.
SAMPLE_ROWS, SAMPLE_ROW_CHARS, SAMPLE_BYTES = 200, 4000, 40_000
#: Marks a step that starts a new phrase.
NEW = 1 << 30
STRIP = 512
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def _letters(text: str) -> np.ndarray:
    """UTF-8 bytes of ``text``, with each run of ASCII non-letters as one space."""
    raw = np.frombuffer((" " + text.lower()).encode("utf-8", "surrogatepass"), np.uint8)
    raw = np.where((raw >= 0x80) | ((raw >= 97) & (raw <= 122)), raw, 32).astype(np.uint8)
    return raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The steps of each state; state 0 is the empty string."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] > length[p] + 1:
                twin = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = twin
                    p = link[p]
                link[q] = q = twin
            link[new] = q
        last = new
    return steps


class Model:
    """The automata of all languages in one table of steps."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [_letters(samples[x])[:SAMPLE_BYTES] for x in self.languages]
        self.symbol = np.zeros(256, np.int64)  # 0: a byte that no sample has
        known = np.unique(np.concatenate([np.empty(0, np.uint8), *texts]))
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.pad = len(known) + 1
        self.width = len(known) + 2
        self.bits = np.log2([len(t) + 2 for t in texts])
        self.edges = []
        for text in texts:
            steps = suffix_automaton(self.symbol[text].tolist())
            own = np.array([(s, c, t) for s, to in enumerate(steps) for c, t in to.items()], np.int32)
            self.edges.append((len(steps), own.reshape(-1, 3)))

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """All next states, and the first state of each language."""
        roots = np.cumsum([0, *(n for n, _ in self.edges)])
        table = np.empty((roots[-1], self.width), np.int32)
        for root, (n, own) in zip(roots, self.edges):
            fresh = np.full(self.width, root, np.int32)
            first = own[own[:, 0] == 0]
            fresh[first[:, 1]] = root + first[:, 2]
            part = table[root:root + n]
            part[:] = fresh | NEW
            part[own[:, 0], own[:, 1]] = root + own[:, 2]
            part[:, self.pad] = root + np.arange(n)
        return table.ravel(), roots[:-1]

    def phrases(self, texts: list[str], table: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """The number of phrases of each text in each language."""
        symbols = [self.symbol[_letters(t)] for t in texts]
        strips = np.array([-(-len(s) // STRIP) for s in symbols])
        grid = np.full(strips.sum() * STRIP, self.pad)
        for begin, s in zip((np.cumsum(strips) - strips) * STRIP, symbols):
            grid[begin:begin + len(s)] = s
        grid = np.ascontiguousarray(grid.reshape(-1, STRIP).T)
        state = np.repeat(roots[:, None], grid.shape[1], axis=1)
        count = np.ones_like(state)
        for column in grid:
            state = table[(state & (NEW - 1)) * self.width + column]
            count += state >= NEW
        return np.add.reduceat(count, np.cumsum(strips) - strips, axis=1).T


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Model:
    """Learn from a bounded sample of rows for each language.

    Rows of any length are taken in the order of a hash of their id. Of a long
    text, the first SAMPLE_ROW_CHARS characters count, with each run of ASCII
    non-letters as one.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = F.xxhash64(F.col(id_col))
    sizes = usable.groupBy(lang_col).count().collect()
    share = F.lit(0.0)
    for r in sizes:  # draws about twice the rows that are used
        share = F.when(F.col(lang_col) == r[lang_col], min(1.0, 2 * SAMPLE_ROWS / r["count"] + 1e-9)).otherwise(share)
    drawn = usable.where((F.pmod(order, F.lit(1 << 30)) / (1 << 30)) <= share)
    samples: dict[str, list[str]] = {}
    piece = F.substring(F.regexp_replace(text_col, r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", " "), 1, SAMPLE_ROW_CHARS)
    rows = drawn.select(F.col(lang_col).alias("lang"), order.alias("o"), piece.alias("text"))
    for r in sorted(rows.distinct().toLocalIterator(), key=lambda r: (r.lang, r.o, r.text)):
        samples.setdefault(r.lang, []).append(r.text)
    return Model({lang: "\n".join(texts[:SAMPLE_ROWS]) for lang, texts in samples.items()})


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row.

    ``lang_pred`` is ``und``, with score 0, for null texts, texts without a
    letter, and when the model knows no language. ``score`` is 0 when two
    languages fit equally well and nears 1 as the best one leaves the others
    behind. Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table, roots = model.tables() if model.languages else (None, None)
        for batch in batches:
            for part in slices(batch["text"].tolist(), 1 << 21):
                ids = batch["id"].iloc[part].to_numpy()
                names, scores = np.full(len(ids), UNKNOWN, object), np.zeros(len(ids))
                texts = batch["text"].iloc[part].tolist()
                known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if model.languages else []
                if known:
                    bits = model.phrases([texts[i] for i in known], table, roots) * model.bits
                    best = bits.argmin(axis=1)
                    two = np.sort(np.column_stack([bits, bits.max(axis=1)]), axis=1)[:, :2]
                    names[known] = np.array(model.languages, object)[best]
                    scores[known] = 1 - two[:, 0] / two[:, 1]
                yield pd.DataFrame({"id": ids, "lang_pred": pd.Series(names, dtype=object), "score": scores})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def has_letter(text: Column) -> Column:
    """Whether a language can be told at all; null for null texts."""
    return text.rlike(r"\p{L}")


def fold(id_col: Column, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id as text."""
    return F.crc32(id_col.cast("string")) % folds
