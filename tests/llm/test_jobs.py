"""Corpus jobs on whole tables equal short versions that compare everything with everything."""

import hashlib
import re
import string

import pytest

from nogood.llm import jobs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").collect()
    return {r.doc_id: (r.text or "").translate(LOWER) for r in rows}


def test_exact_duplicates(spark, odd, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert set(map(tuple, jobs.exact_duplicate_documents(spark, odd).collect())) == expected


def test_near_duplicates(spark, odd, texts):
    sets, home = {}, {i: i for i in texts}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc_id] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    by_size = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for n, a in enumerate(by_size):
        for b in by_size[n + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                home[high] = low
    expected = {(i, len(sets[i]), root(i), root(i) == i) for i in texts}
    assert set(map(tuple, jobs.near_duplicate_documents(spark, odd).collect())) == expected


def test_benchmark_contamination(spark, odd, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    phrases = {}
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        own = words((r.text or "").translate(LOWER))
        for i in range(max(1, len(own) - 9) if own else 0):
            phrases.setdefault(tuple(own[i:i + 10]), set()).add(None if r.item_id is None else str(r.item_id))
    expected = set()
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(own) - size + 1):
                found = phrases.get(tuple(own[i:i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        listed = ",".join(sorted(items - {None}))
        expected.add((doc_id, len(own), len(hit), len(items - {None}), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    assert set(map(tuple, jobs.benchmark_contamination(spark, odd).collect())) == expected


def test_page_verdicts(spark, odd):
    def judged(url):
        host = path = ""
        if url and "://" in url:
            host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
            host = host.translate(LOWER)
        fitting = [r for r in jobs.PAGE_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fitting, key=lambda r: (len(r[0]), len(r[1])), default=None)
        return host, path, best and best[0] + best[1], best and best[2]

    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    got = jobs.page_verdicts(spark, odd).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule, verdict = judged(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (r.verdict, None)
