"""Phrase counts and scores equal plain Python counters."""

import random
import re
from collections import Counter

import pytest

from nogood.llm import collocations, jobs


def by_hand(docs, least, top):
    """Rows of the report for ``(text, lang)`` pairs."""
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = {
            p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if a >= f[p[i:i + size]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def report(docs, least, top):
    return sorted(map(tuple, collocations.collocations(collocations.frequent_phrases(docs, least), top).collect()))


@pytest.fixture(scope="module")
def texts():
    """Made up: few words in random order, with set phrases, capitals, repeats and every kind of separator."""
    rng = random.Random(5)
    words = ["red", "Green", "blue", "ÉTÉ", "of", "the", "new york city", "a a a", "x\ty", "end.", "so,", "what?\r\n", "\x1f", "日本"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(400)]
    return [*rows, (None, "en"), ("", None), (" \n ", "fr"), ("once", "it"), ("long " * 30_000, "en")]


def test_report_equals_counting_by_hand(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(*row, "clash", 0) for row in texts], "text string, lang string, words string, block int")
    expected = by_hand(texts, 20, 50)
    assert len(expected) > 60
    assert report(docs, 20, 50) == expected
    monkeypatch.setattr(collocations, "BLOCK_CHARS", 500)  # many blocks, and filters of many quotients
    monkeypatch.setattr(collocations, "MERGED_PAIRS", 100)
    assert report(docs, 20, 50) == expected


def test_counts_past_64_bits(spark):
    big = 4_000_000_000_000
    rows = [(2, 7, "en", "a b", [3 * big, big], [2 * big, big], 9 * big, 1, 2)]
    schema = "size int, id int, lang string, phrase string, heads array<long>, tails array<long>, n long, first int, second int"
    (row,) = collocations.collocations(spark.createDataFrame(rows, schema), 5).collect()
    assert row.score == 1000 * big * 9 * big // (3 * big * 2 * big)


def test_documents(spark, odd):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.phrase_collocations(spark, odd).collect())) == by_hand(docs, 100, 2000)


def test_tables_without_frequent_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")
    assert report(docs, 2, 5) == [] and report(docs.limit(0), 2, 5) == []
