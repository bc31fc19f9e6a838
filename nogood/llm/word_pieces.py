"""Encoding texts with a SentencePiece model, and decoding ids again.

SentencePiece turns every space into a marker, puts one more in front of the
text, and then merges characters into pieces. In vocabularies whose pieces
never go on past a marker that follows another character, a text falls apart
into marked words (a run of markers and the characters up to the next one)
that cannot influence each other. Words repeat a lot, so each task keeps a
table of the distinct marked words it has met, segments each of them once, and
joins their ids back together in the order of the text. The table starts anew
when it has grown to ``TABLE_CHARS``, so memory does not grow with the corpus.

Nothing is shuffled: segmenting a word again in another task costs less than
sending every word there and back.

A null text counts as empty: it has only the begin and end ids, if asked for,
and decodes to the empty string. Every row of the input gives one row, so
repeated rows, and rows without an id, are encoded each on their own. The
model file must be readable on every machine under the given path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm.words import slices

#: Characters of distinct words that a task keeps the ids of.
TABLE_CHARS = 1 << 25
#: What SentencePiece writes for a space. It reads both alike.
MARKER = "▁"

_MARKED_WORD = re.compile(" +[^ ]*")


def load_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def check_words_are_separate(model) -> None:
    """Raise if a piece of the vocabulary could join two marked words."""
    for i in range(model.get_piece_size()):
        if MARKER in model.id_to_piece(i).lstrip(MARKER):
            raise ValueError(f"piece {model.id_to_piece(i)!r} crosses a space; texts cannot be cut at spaces")


class WordTable(dict):
    """The ids of each marked word, as little-endian 32-bit numbers."""

    def __init__(self, model, limit: int = TABLE_CHARS):
        super().__init__()
        self.model, self.limit, self.chars = model, limit, 0

    def __missing__(self, word: str) -> bytes:
        # The model adds the first marker itself, but not to an empty text.
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id(MARKER)]
        ids = np.array(ids, dtype="<u4").tobytes()
        self.chars += len(word)
        if self.chars > self.limit:
            self.clear()
            self.chars = len(word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        words = _MARKED_WORD.findall(" " + text.replace(MARKER, " "))
        return b"".join(map(self.__getitem__, words))


def encode(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    begin: bool = True,
    end: bool = True,
) -> DataFrame:
    """``id, ids``: the token ids of each text.

    ``ids`` is binary: little-endian unsigned 32-bit numbers one after
    another, as ``numpy.frombuffer(ids, "<u4")`` reads them. ``begin`` and
    ``end`` add the model's begin and end ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model(model_path)
        check_words_are_separate(model)
        table = WordTable(model)
        first = np.array([model.bos_id()] * begin, dtype="<u4").tobytes()
        last = np.array([model.eos_id()] * end, dtype="<u4").tobytes()
        for batch in batches:
            for part in slices(batch["text"].tolist(), 1 << 23):
                rows = batch.iloc[part]
                yield pd.DataFrame({"id": rows["id"], "ids": [first + table.encode(t) + last for t in rows["text"]]})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with one more column: the text that the model makes of the ids.

    Null ids give the empty string.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path)
        for batch in batches:
            yield pd.Series([model.decode(np.frombuffer(b or b"", "<u4").tolist()) for b in batch], dtype=object)

    return tokens.withColumn(text_col, texts(F.col(ids_col)))
