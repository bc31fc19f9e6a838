"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Word rules are given as a set of separator bytes. Every separator is ASCII,
so working on UTF-8 bytes finds the same words as working on characters.
A-Z are lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Space and the control characters tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
PUNCTUATION = bytes(b for b in range(0x80) if not chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    p = np.full(n, _BASE, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def word_hashes(texts: Sequence[str | None], separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; a null
    text has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buf = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)
    begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[buf]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(raw) + 1, np.int64)
    first = np.cumsum(sizes) - sizes
    letters = _LOWER[buf[inside]] + np.uint64(1)
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    sums = np.add.reduceat(letters * _powers(int(sizes.max()))[place], first)
    return mix(sums), np.searchsorted(starts, begins)


def slices(texts: Sequence[str | None], budget: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``budget`` characters."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t or "")
        if total >= budget:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words.

    Fewer words, but not none, count as one run.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i:i + len(runs)]
    return np.unique(mix(runs + np.uint64(size)))
