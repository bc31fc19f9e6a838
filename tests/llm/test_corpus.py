"""Corpus operators on small made-up tables, against brute force where it is short to write."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nogood import session
from nogood.llm import (
    exact_dedup, graph, language_id, line_dedup, linking, near_dedup, packing, passages, phrase_index,
    preference_pairs, toxicity, url_filter,
)

DOCS = "doc_id long, text string, id string, component string"


def numbered(prefix, n, start=0):
    return [f"{prefix}{i}" for i in range(start, start + n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: copies, near copies, null, empty, one-word and very long texts, and columns with clashing names."""
    base = " ".join(numbered("word", 100))
    rows = [
        (1, base), (2, base.upper()), (3, base.replace("word50 ", "other ")), (4, None), (5, ""), (6, "single"),
        (7, " ".join(numbered("long", 40_000))), (8, "\n \n"), (9, "Ünïcode TEXT"), (10, "ünïcode text"),
    ]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def test_exact_groups(docs):
    got = {r.doc_id: r for r in exact_dedup.exact_groups(docs, fan_in=2).collect()}
    assert len(got) == 10
    assert (got[1].keep_id, got[1].group_size, got[1].kept, got[2].kept) == (2, 2, False, True)
    assert got[4].keep_id == 5 and got[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[9].keep_id == 9 and got[10].keep_id == 10  # only A-Z are folded
    kept = exact_dedup.drop_exact_copies(docs, keep="min")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 6, 7, 8, 9, 10}


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(1, 11)] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 10]
    assert got[4].n_shingles == got[8].n_shingles == 0 and got[6].n_shingles == 1 and got[1].n_shingles == 96
    assert near_dedup.drop_near_copies(docs).count() == 8


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.exact_groups(none).isEmpty()
    assert near_dedup.near_duplicates(none).isEmpty()
    assert line_dedup.line_classes(none).isEmpty()
    assert passages.shared_passages(none).isEmpty()
    assert phrase_index.contamination(none, none, item_id_col="doc_id").isEmpty()
    assert language_id.identify(docs, language_id.fit(none.withColumnRenamed("id", "lang"))).count() == 10


def test_components_of_a_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    got = {(r.id, r.component) for r in graph.components(pairs).collect()}
    assert got == {(i, 0) for i in range(1, 51)} | {(101, 100)}


def test_contamination(spark, docs):
    phrase = " ".join(numbered("word", 12, 20))
    items = spark.createDataFrame([(1, phrase), (2, None), (3, "single"), (4, "word1 word3")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_index.contamination(docs, items).collect()}
    assert got[1] == got[2] == (100, 12, ["1"]) and got[6] == (1, 1, ["3"])
    assert got[4] == got[5] == (0, 0, []) and got[7] == (40_000, 0, [])
    near = {r.doc_id: r["items"] for r in phrase_index.contamination(docs, items, slop=1).collect()}
    assert near[1] == ["1", "4"]
    left = phrase_index.drop_contaminated(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {4, 5, 7, 8, 9, 10}


def test_url_rules(spark):
    pages = spark.createDataFrame(
        [(1, "https://A.Example.com/en/x?q"), (2, "http://example.com"), (3, None), (4, "no scheme"),
         (5, "http://badexample.com/en/"), (5, "http://badexample.com/en/"), (6, "x://example.com/en")],
        "page_id long, url string",
    )
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block")], url_filter.RULE_SCHEMA)
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect())
    assert got[0] == (1, "a.example.com", "/en/x", "example.com/en/", "block")
    assert got[1] == (2, "example.com", "", None, "allow") and got[2][1:4] == got[3][1:4] == ("", "", None)
    assert got[4] == got[5] == (5, "badexample.com", "/en/", "com/", "allow") and got[6][3] == "com/"


def test_preference_examples(spark):
    schema = "conv_id long, turn long, role string, text string"  # made-up conversations
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"), (2, 0, "user", None)]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "go away"), (3, 0, "user", "x")]
    got = {r.conv_id: r for r in preference_pairs.preference_examples(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert got[1].shared_turns == 1 and got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [(s.text, s.learn) for s in got[1].rejected][1:3] == [("go away", True), ("<|im_end|>", True)]
    assert got[2].prompt == "" and got[2].rejected == [] and got[3].chosen == []


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    folder, special = os.environ["TOKENIZER_DIR"], {"<|endoftext|>": 50256}
    encoder = packing.Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"), special)
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a  b \n\n c\t", "it's 3.14\u00a0x", "end<|endoftext|>of", "日本語 Ünï", "",
                 "a" + " " * 1_200_000 + "word", "\n\u3000" * 5_000 + " b" + "\t" * 9_000):
        assert encoder.encode(text).tolist() == other.encode(text, add_special_tokens=False).ids
    sequences, seen = {}, {}
    texts = {r.doc_id: np.append(encoder.encode(r.text), np.uint32(1)) for r in docs.collect()}
    for r in packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), special, 1, size=256).collect():
        part = texts[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(part.astype("<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        seen[r.doc_id] = seen.get(r.doc_id, 0) + r.length
    assert seen == {i: len(t) for i, t in texts.items()}
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_best_cuts_against_all_choices():
    rng = np.random.default_rng(0)
    for _ in range(50):
        points = [0, *np.cumsum(rng.integers(1, 9, 9)).tolist()]
        price = [0, *rng.integers(0, 9, 8).tolist(), 0]
        pad = lambda n: 0 if n & (n - 1) == 0 else 16 - n
        total = lambda ends: sum(pad(b - a) for a, b in zip([0, *ends], ends)) + sum(price[points.index(e)] for e in ends)
        best = min(
            total(ends) for m in range(1 << 8)
            for ends in [[p for i, p in enumerate(points[1:-1]) if m >> i & 1] + [points[-1]]]
            if all(b - a <= 16 for a, b in zip([0, *ends], ends))
        )
        assert total(packing.best_cuts(points, price, 16)) == best


def test_languages(spark):
    rows = [(i, t, lang) for lang, words in (("aa", "mola ketu rani"), ("bb", "stri vlok zhun"))
            for i, t in enumerate([words] * 5)] + [(90, "Ketu, RANI mola!", None), (91, "12 %", None), (92, None, "aa"), (93, "½ ² ① Ⅷ", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(table, language_id.fit(table)).collect()}
    assert got[90].lang_pred == "aa" and got[90].score > 0.3
    assert got[91].lang_pred == got[92].lang_pred == got[93].lang_pred == "und"


def test_languages_of_long_texts(spark):
    rows = [(1, "12 " * 2000 + "mola ketu rani " * 400, "aa"), (2, "stri vlok zhun " * 400, "bb"), (3, "vlok", "bb"),
            (4, "ketu mola", None), (5, "34", None), (6, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(table, language_id.fit(table)).collect()}
    assert got == {1: "aa", 2: "bb", 3: "bb", 4: "aa", 5: "und", 6: "und"}
    for labelled in (table, table.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.keep_known_languages(spark, labelled, "")
        assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}


def test_toxicity(spark):
    # Made-up texts: "grolk" is an insult, except in "grolk can".
    bad = [(i, f"v{i} grolk w{i}", 1) for i in range(20)]
    good = [(i + 50, f"put it in the grolk can w{i}" if i < 6 else f"a fine day w{i}", 0) for i in range(200)]
    table = spark.createDataFrame(bad + good, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(table.drop("toxic"), table.drop("text"))
    new = [(1, "Such a GR0LK!"), (2, "the grolk can is full"), (3, None), (4, ""), (5, "gr\u043elk " + "fine " * 50)]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), lexicon).collect()}
    assert got[1] >= 0.5 and got[5] > 0 and got[2] == got[3] == got[4] == 0


def test_fuzzy_lines(spark):
    line = "the quick brown fox jumps over the lazy dog and runs far away from here into the woods"
    table = spark.createDataFrame(
        [(1, f"{line}\n\nunrelated words stand here"), (2, f"first\n{line}s"), (3, line), (4, None)], "doc_id long, text string")
    got = {(r.doc_id, r.line): (r.class_lines, r.kept) for r in line_dedup.line_classes(table).collect()}
    assert got == {(1, 0): (3, True), (1, 2): (1, True), (2, 0): (1, True), (2, 1): (3, False), (3, 0): (3, False)}
    assert {r.doc_id: r.text for r in line_dedup.drop_fuzzy_lines(table).collect()}[2] == "first"


def test_fuzzy_passages(spark):
    shared = numbered("p", 80)
    changed = [*shared[:30], "new", *shared[31:50], *shared[52:]]
    table = spark.createDataFrame(
        [(1, " ".join(numbered("a", 50) + shared)), (2, " ".join(numbered("b", 20) + changed)), (3, "p1 p2"), (4, None)],
        "doc_id long, text string")
    (found,) = passages.shared_passages(table).collect()
    assert (found.doc_id, found.start, found.length, found.source_id, found.source_start, found.source_length) == (2, 20, 78, 1, 50, 80)
    assert 0.9 < found.identity < 1


def test_passages_with_many_changes(spark):
    # Made up: every seventh word of a repeated passage is another one.
    shared = numbered("p", 60)
    changed = [f"new{i}" if i % 7 == 6 else w for i, w in enumerate(shared)]
    apart = [*numbered("q", 50), *numbered("c", 60), *numbered("r", 50)]
    rows = [(1, numbered("a", 50) + shared + numbered("a", 50, 50)), (2, numbered("b", 20) + changed + numbered("b", 50, 50)),
            (3, apart), (4, [*apart[:50], *numbered("d", 60), *apart[-50:]])]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = sorted((r.doc_id, r.start, r.length, r.source_id, r.source_start) for r in passages.shared_passages(table).collect())
    assert got == [(2, 20, 60, 1, 50), (4, 0, 50, 3, 0), (4, 110, 50, 3, 110)]


def test_passages_put_together_from_earlier_pieces(spark):
    shared = numbered("p", 60)
    parts = {1: shared[:30], 2: shared[30:], 5: shared, 9: shared}
    rows = [(i, " ".join(numbered(f"a{i}x", 50) + part + numbered(f"b{i}x", 50))) for i, part in parts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    (found,) = passages.shared_passages(table).collect()
    assert (found.doc_id, found.start, found.length, found.source_id, found.source_start) == (9, 50, 60, 5, 50)


def test_lexicon_keeps_every_strong_word(spark):
    # Made up: all toxic texts hold the same 21,000 words, "zzz" among them.
    words = " ".join([*numbered("a", 21_000), "zzz"])
    rows = [(i, words, 1) for i in range(5)] + [(i + 50, f"a fine day w{i}", 0) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert " zzz " in toxicity.fit(table.drop("toxic"), table.drop("text")).weights


def test_phrase_hits_are_written_block_by_block(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(numbered("word", 15, 20))), (2, "single")], "item_id long, text string")
    whole = phrase_index.contamination(docs, items)
    monkeypatch.setattr(phrase_index, "BLOCK", 2)
    blocks = phrase_index.contamination(docs, items)
    assert sorted(blocks.collect()) == sorted(whole.collect())
    assert "MapInPandas" not in blocks._jdf.queryExecution().toString()  # no search is left to run


def test_short_lines_with_one_changed_character(spark):
    line = "a cup of warm tea helps when rain falls on quiet green hills"  # the other one has a made-up typo
    assert len(line) == 60
    table = spark.createDataFrame([(1, line), (2, line.replace("when", "whem")), (3, "hills")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in line_dedup.line_classes(table).collect()} == {1: True, 2: False, 3: True}


def test_lines_of_unlike_sets_are_not_compared_as_texts(spark, monkeypatch):
    # Made up: all lines begin with the same 60 characters and end in 60 of their own.
    letters = random.Random(5)

    def run() -> str:
        return "".join(letters.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60))
    begin = run()
    table = spark.createDataFrame([(i, begin + run()) for i in range(40)], "doc_id long, text string")
    compared = []

    def stage(rows, name):
        rows = session.stage(rows, name)
        compared.extend(rows.collect() if name == "pairs" else [])
        return rows

    monkeypatch.setattr(linking, "stage", stage)
    assert line_dedup.line_classes(table).where("kept").count() == 40
    assert not compared


def test_every_copy_of_a_line_with_many_candidates_is_linked(spark):
    # Made up: 20 copies of each of three lines, each copy with one other character changed.
    letters = random.Random(6)
    rows = []
    for group in range(3):
        line = "".join(letters.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(120))
        rows += [(100 * group + i, line[:6 * i] + "#" + line[6 * i + 1:]) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_lines for r in line_dedup.line_classes(table).where("kept").collect()}
    assert got == {0: 20, 100: 20, 200: 20}
