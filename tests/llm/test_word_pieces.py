"""Word-wise encoding gives the ids and texts that SentencePiece gives for whole texts."""

import hashlib
import os
import random

import numpy as np
import pytest

from nogood.llm import jobs, word_pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Made up: spaces in every place, markers, control characters, rare letters and random mixtures."""
    rng = random.Random(3)
    parts = ["the", "  ", " ", "▁", "\n", "\t", "Straße", "日本語", "\U0001f600", "<s>", "</s>", "é", "\x00", "　", "don't", "1234"]
    return [
        "", " ", "  a  b ", "▁a▁▁b", "x" * 50_000, " " * 5_000 + "end", "word " * 20_000,
        *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)),
    ]


def test_ids_and_texts_equal_the_library(spark, model_path, texts):
    rows = [(i, t, "clash") for i, t in enumerate([*texts, None])] + [(None, "no id", "clash"), (1, " ", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = word_pieces.load_model(model_path)
    got = word_pieces.decode(word_pieces.encode(docs, model_path), model_path).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for doc_id, text, _ in rows:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids
        assert found[doc_id].decoded == model.decode(ids)


def test_table_starts_anew_when_full(model_path, texts):
    model = word_pieces.load_model(model_path)
    small, large = word_pieces.WordTable(model, limit=50), word_pieces.WordTable(model)
    assert [small.encode(t) for t in texts] == [large.encode(t) for t in texts]
    assert len(small) < 60 < len(large)


def test_vocabulary_with_pieces_across_spaces_is_refused():
    class TwoWords:
        get_piece_size = staticmethod(lambda: 2)
        id_to_piece = staticmethod(["▁of", "▁of▁the"].__getitem__)

    with pytest.raises(ValueError, match="crosses a space"):
        word_pieces.check_words_are_separate(TwoWords)


def test_digests_of_documents(spark, odd, model_path):
    model = word_pieces.load_model(model_path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = jobs.word_piece_round_trip(spark, odd).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = model.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_empty_table(spark, model_path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert word_pieces.decode(word_pieces.encode(docs, model_path), model_path).isEmpty()
