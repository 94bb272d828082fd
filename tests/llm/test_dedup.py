"""Exact and near duplicates against brute force over all rows and pairs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

from shoptally.llm import bloom, components, exact, near
from shoptally.llm.shingles import WordHashes, shingle_hashes


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 4:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(words, words[1:], words[2:], words[3:]))


def components_of(sets: list[frozenset]) -> list[int]:
    root = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= 80 * (len(one) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_exact_copies_match_grouping_by_text(docs, texts):
    got = {r["doc_id"]: r for r in exact.exact_copies(docs).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    for plain, members in groups.items():
        best = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (best, len(members), i == best)
            assert row["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()
    assert got[None]["kept"] and len(got) == len(texts) + 1


def test_dropping_exact_copies_keeps_one_whole_row_a_text(docs, texts):
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(
        r["doc_id"] for r in exact.exact_copies(docs).filter("kept and doc_id is not null").collect())
    assert kept.union(kept).transform(exact.drop_exact_copies).count() == len(ids)


def test_a_full_filter_loses_no_key(spark):
    keys = spark.range(100_000).selectExpr("xxhash64(id) as key")
    repeated = bloom.build_filter(keys.union(keys.limit(500)), "key", at_least=2, max_slots=1 << 16)
    from pyspark.sql import functions as F

    assert keys.limit(500).filter(repeated.might_contain(F.col("key"))).count() == 500


def test_a_filter_lets_few_single_keys_through(spark):
    from pyspark.sql import functions as F

    keys = spark.range(50_000).selectExpr("xxhash64(id) as key")
    repeated = bloom.build_filter(keys, "key", at_least=2)
    assert keys.filter(repeated.might_contain(F.col("key"))).count() < 1_500


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r["doc_id"]: r for r in near.near_duplicates(docs).collect()}
    sets = [shingle_set(t) for t in texts]
    for i, component in enumerate(components_of(sets)):
        row = got[i]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), component, component == i), texts[i]
    assert got[None]["component_id"] is None and got[None]["kept"]


def test_families_over_several_blocks_give_the_same_components(docs, monkeypatch):
    whole = {tuple(r) for r in near.near_duplicates(docs).collect()}
    monkeypatch.setattr(near, "BLOCK_DOCS", 2)
    assert {tuple(r) for r in near.near_duplicates(docs).collect()} == whole


def test_registers_merge_and_estimate_overlap():
    rng = np.random.default_rng(3)
    one, two = (rng.integers(0, 2**63, 3_000, dtype=np.uint64) for _ in range(2))
    two[:2_700] = one[:2_700]
    a, b, both = (near.registers(x, np.array([0])) for x in (one, two, np.union1d(one, two)))
    assert (np.maximum(a, b) == both).all()
    estimate = near.joint_estimate(a[0], b, len(one), np.array([len(two)]))
    assert abs(estimate[0] - 2_700 / 3_300) < 0.2


def test_short_texts_are_one_shingle():
    hashes, bounds = shingle_hashes(["", None, "a", "A", "a b c d e"], 4, WordHashes())
    assert list(np.diff(bounds)) == [0, 0, 1, 1, 2] and hashes[0] == hashes[1]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    found = components.connected_components(chain.union(spark.createDataFrame([(500, 400), (7, 7)], "a long, b long")))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(i, 0) for i in range(300)} | {(400, 400), (500, 400)}


def test_no_documents(no_docs):
    assert exact.exact_copies(no_docs).count() == exact.drop_exact_copies(no_docs).count() == 0
    assert near.near_duplicates(no_docs).count() == near.drop_near_duplicates(no_docs).count() == 0


def test_dropping_near_duplicates_keeps_whole_rows(docs):
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect() if r["doc_id"] is not None) == sorted(
        (False, r["doc_id"]) for r in near.near_duplicates(docs).filter("kept and doc_id is not null").collect())
    assert kept.filter("doc_id is null").count() == 1
