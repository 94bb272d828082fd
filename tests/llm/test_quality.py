"""Text counts against plain counting, and cutoffs against exact binomial bounds."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from shoptally.llm import quality


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered), len(lines))


def test_counts(texts):
    for text in texts:
        assert quality.count_text(text) == plain_counts(text), text


def test_binomial_bound():
    exact = sum(math.comb(200, k) * 0.02**k * 0.98 ** (200 - k) for k in range(3))
    assert quality.at_most(2, 200, 0.02) == pytest.approx(exact)
    assert quality.at_most(0, 0, 0.02) == 1.0


@pytest.fixture(scope="module")
def labelled(spark):
    """Good texts of both languages, and bad ones full of symbols; few labels are French. Made up."""
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good if i % 4 else good.replace("word1", "word1#"), "en") for i in range(1_000)]
    rows += [(1_000 + i, good.replace(" ", "### "), "en") for i in range(100)]
    rows += [(2_000 + i, good.replace(" ", "### "), "fr") for i in range(20)] + [(3_000, "too short", None), (3_001, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "if(contains(text, '###'), 0, 1) as quality", "0 as toxic")
    return docs, labels


def test_only_certified_cutoffs_reject(labelled):
    docs, labels = labelled
    verdicts = quality.judge_quality(docs, labels)
    got = {r["doc_id"]: r for r in verdicts.collect()}
    assert all(got[i]["kept"] for i in range(1_000))
    assert not any(got[i]["kept"] for i in range(1_000, 1_100))
    assert all(got[i]["kept"] for i in range(2_000, 2_020))  # too few labels to certify a French cutoff
    assert got[3_000]["base_failed"] and got[3_001]["base_failed"] and not got[3_001]["kept"]
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


def test_odd_rows(docs, no_docs, labelled):
    verdicts = quality.judge_quality(docs, labelled[1])
    assert verdicts.count() == docs.count() and verdicts.filter("kept is null or base_failed is null").count() == 0
    assert quality.keep_good(docs, labelled[1].limit(0)).columns == docs.columns
    assert quality.judge_quality(no_docs, labelled[1]).count() == 0
