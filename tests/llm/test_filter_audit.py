"""The audit equals running the filters over plain Python lists, order by order."""

import re
from collections import Counter
from itertools import permutations

import pytest

from nogood.llm import filter_audit, jobs


def by_hand(docs, labels):
    """``{(part, order, step): counts}`` from running each order document by document."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails, parts = {}, {}
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {
            name for name, failed in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": first[text] < doc_id,
            }.items() if failed
        }
        parts.setdefault(part or "", []).append(doc_id)
    result = {}
    for part, ids in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                removed = failing & left
                redundant = len(failing - left)
                left -= removed
                shapley[name] += len(removed)
                result[part, "".join(order), step] = (
                    len(left), len(removed), redundant, sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                )
        for (p, order, step), counts in result.items():
            if p == part:
                result[p, order, step] = (*counts[:6], shapley[order[step - 1]])
    return result


def as_dict(frame):
    return {tuple(r)[:3]: tuple(r)[3:] for r in frame.collect()}


def test_interactions_of_documents(spark, odd):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    found = jobs.filter_interactions(spark, odd)
    assert as_dict(found) == by_hand(docs, labels)
    assert found.columns[:3] == ["part", "filter_order", "step"]


@pytest.fixture
def copies():
    """Made up: one text in many documents, null and empty texts, and a text of one word."""
    return [(i, "many copies", "a") for i in range(40)] + [(50, None, None), (51, "", ""), (52, "single", "a"), (53, "x " * 60, "b")]


def test_later_copies_are_found_across_parts(spark, copies, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 7)
    docs = spark.createDataFrame([(*row, 0) for row in copies], "doc_id long, text string, source string, hash int")
    assert sorted(r.id for r in filter_audit.later_copies(docs).collect()) == [*range(1, 40), 51]


def test_small_tables(spark, copies):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([(0, 1, None), (1, 1, 1), (50, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")

    def run(rows):
        docs = spark.createDataFrame(rows, schema)
        return as_dict(filter_audit.audit(filter_audit.failed_filters(docs, filter_audit.text_filters(docs.text), "E", labels), "ABCDE"))

    assert run(copies) == by_hand(copies, {0: (1, 0), 1: (1, 1), 50: (0, 1)})
    assert run([]) == {}
    without_id = run([(None, "x", "a"), (None, "x", "a")])
    assert len(without_id) == 600 and without_id["a", "EABCD", 1] == (2, 0, 0, 0, 0, 0, 0)
