"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from shoptally.llm import ranked_search
from shoptally.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def all_scored(docs, items, wanted):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(d, c, c.total()) for d, c in counts if c]
    n_docs, all_terms = len(counts), sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item_id in {i for i, _ in items}:
        query = {t for i, text in items if i == item_id for t in terms(text)}
        scored = []
        for doc_id, c, n in counts:
            m = 50 + 50 * n * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) *
                        (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -score)
                for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("postings,item_terms,wanted", [(1_000_000, 200_000, 50), (300, 40, 5)])
def test_matches_scoring_every_document(spark, docs, texts, monkeypatch, postings, item_terms, wanted):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", item_terms)
    monkeypatch.setattr(ranked_search, "PART_BYTES", 500)
    items = [(i, text[:300]) for i, text in enumerate(texts[:12])] + [
        (20, None), (21, ""), (22, "A a É é"), (22, "same one"), (23, "nothing-has-this"), (24, "a b c d e é ß same same")]
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, score string")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = sorted(map(tuple, ranked_documents(docs, table, wanted).collect()), key=str)
    assert got == all_scored(rows, items, wanted)


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(no_docs, items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []


def test_reading_stops_early(monkeypatch):
    """A document far ahead of all others ends the search before the lists do."""
    n = 100_000
    impacts = np.r_[1_000_000, np.arange(n - 1, 0, -1)].astype(np.int64)
    lists = ranked_search.ImpactLists(np.arange(n), np.arange(n, dtype=np.int32), np.zeros(n, np.int32), impacts, 1)
    reads, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda a: reads.append(len(a)) or unique(a))
    none = np.empty(0, np.int64)
    scores, ids = lists.best(np.array([0]), none, none, 1)
    assert (scores[0], ids[0]) == (1_000_000, 0) and sum(reads) < 10
