"""Packing tokenized documents into training sequences of bounded length.

Documents keep their order. Each partition is one stream of tokens, cut into
sequences by dynamic programming: a sequence may end after a document, after
a sentence, or (at a price) inside one, and the cuts chosen have the least
sum of padding and of penalties for cutting texts. A sequence of length L
costs ``size - L`` of padding, so the best predecessor of a cut is a sliding
minimum, kept in a monotone queue. A sequence whose length is a power of two
needs no padding.

The stream is cut in stretches of bounded length, so memory does not grow
with the partition. A null or empty text is just its end token.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm.words import slices

#: Padding tokens that a cut after a sentence, or inside one, may save at least.
SENTENCE_CUT, WORD_CUT = 4, 24
#: Tokens between possible cuts inside a sentence.
STRIDE = 48
#: Tokens planned together.
STRETCH = 1 << 19

PIECES = """id long, start long, length long, ids_crc32 long, doc_tokens long,
    sequence_id long, offset long"""


#: White space as Unicode has it, so long a run of it that matching it would exhaust the encoder's stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


class Encoder:
    """Token ids of texts, by a byte-level BPE vocabulary in tiktoken's format."""

    # How texts are split before merging; possessive, so that no match is tried twice.
    PATTERN = (
        r"'(?:[smdt]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
    )

    def __init__(self, path: str, special: dict[str, int]):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("corpus", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        size = max([*ranks.values(), *special.values()]) + 1
        self.ends, self.begins = np.zeros(size, bool), np.zeros(size, bool)
        for token, rank in ranks.items():
            self.ends[rank] = token.endswith((b".", b"!", b"?", b"\n"))
            self.begins[rank] = token.startswith((b" ", b"\n"))

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        # Only the last character of a run of white space can belong to the word after it.
        cuts = [m.end() - 1 for m in _LONG_SPACE.finditer(text) if m.end() < len(text)]
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        ids = [self.encoding.encode_to_numpy(part, allowed_special="all") for part in parts]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, encoder: Encoder, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and the penalty of each."""
    n = len(ids)
    penalty = np.full(n + 1, -1, np.int64)
    penalty[::min(STRIDE, size)] = WORD_CUT
    penalty[max(0, n - size):] = WORD_CUT  # lets the last tokens end without padding
    penalty[1:n][encoder.ends[ids[:-1]] & encoder.begins[ids[1:]]] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[[0, n]] = 0
    points = np.flatnonzero(penalty >= 0)
    return points, penalty[points]


def best_cuts(points: Sequence[int], penalties: Sequence[int], size: int) -> list[int]:
    """The ends of the cheapest sequences that cover ``points[0]`` to ``points[-1]``.

    Neighbouring points are at most ``size`` apart. Ties go to the longest
    sequence.
    """
    powers = [1 << b for b in range(size.bit_length()) if 1 << b < size]
    cost, back, index = [0], [0], {points[0]: 0}
    queue = deque([(points[0], 0)])  # cost plus position, rising
    for i in range(1, len(points)):
        p = points[i]
        while points[queue[0][1]] < p - size:
            queue.popleft()
        best, j = queue[0][0] + size - p, queue[0][1]
        for length in powers:
            k = index.get(p - length)
            if k is not None and cost[k] < best:
                best, j = cost[k], k
        best += penalties[i]
        cost.append(best)
        back.append(j)
        index[p] = i
        while queue and queue[-1][0] > best + p:
            queue.pop()
        queue.append((best + p, i))
    ends, i = [], len(points) - 1
    while i:
        ends.append(points[i])
        i = back[i]
    return ends[::-1]


def pack(
    docs: DataFrame,
    vocabulary: str,
    special: dict[str, int],
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
) -> DataFrame:
    """One row per piece of a document: where it came from and where it went.

    ``start`` and ``length`` place the piece among its document's
    ``doc_tokens`` ids (``end_id`` closes each document), ``sequence_id`` and
    ``offset`` in the packed sequences, and ``ids_crc32`` is the CRC-32 of its
    ids as little-endian 32-bit numbers. ``vocabulary`` is the path of a rank
    file and ``special`` has the ids of special tokens, whose strings are
    recognised in texts.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary, special)
        number = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int, int, np.ndarray]] = []  # id, tokens already packed, the rest

        def flush(last: bool) -> pd.DataFrame:
            nonlocal number, waiting
            ids = np.concatenate([w[2] for w in waiting])
            ends = np.cumsum([len(w[2]) for w in waiting])
            cuts = best_cuts(*(x.tolist() for x in cut_points(ids, ends, encoder, size)), size)
            if not last:  # the end of this stretch is no end of the stream
                cuts = cuts[:max(1, len(cuts) - 16)]
            rows, edges, left = [], [0, *cuts], []
            for (doc, done, own), end in zip(waiting, ends):
                begin = end - len(own)
                at = begin
                k = int(np.searchsorted(edges, begin, "right")) - 1
                while at < end and k < len(cuts):
                    stop = min(end, edges[k + 1])
                    part = ids[at:stop].astype("<u4").tobytes()
                    rows.append((doc, done + at - begin, stop - at, zlib.crc32(part), done + len(own), number + k, at - edges[k]))
                    at, k = stop, k + 1
                if at < end:
                    left.append((doc, done + at - begin, own[at - begin:]))
            number += len(cuts)
            waiting = left
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(",")])

        for batch in batches:
            for part in slices(batch["text"].tolist()):
                rows = batch.iloc[part]
                for doc, text in zip(rows["id"], rows["text"]):
                    waiting.append((doc, 0, np.append(encoder.encode(text), np.uint32(end_id))))
                if sum(len(w[2]) for w in waiting) > STRETCH:
                    yield flush(last=False)
        if waiting:
            yield flush(last=True)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(run, PIECES).withColumnRenamed("id", id_col)
