"""Source mixes against targets filled by hand, and shards against brute-force cuts."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoptally.llm import mixing, sharding


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def filled_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight again and again, each time fixing the sources above their limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    targets, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            return targets | {s: share * weight[s] for s in free}
        targets |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return targets


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(2)
    names = ["b"] * 600 + ["a"] * 40 + ["ä"] * 5 + [None] * 200 + ["c"] * 3
    return spark.createDataFrame([(i, "w " * rng.randint(0, 60), s) for i, s in enumerate(names)],
                                 "doc_id long, text string, source string").repartition(7)


def test_mix_meets_the_targets(sources):
    given = {r["doc_id"]: r for r in sources.collect()}
    total = defaultdict(int)
    for r in given.values():
        total[r["source"]] += words(r["text"])
    targets, taken = filled_targets(total), defaultdict(int)
    rows = mixing.mix(sources).collect()
    assert len(rows) == len(given)
    for r in rows:
        source = given[r["doc_id"]]["source"]
        assert r["size"] == words(given[r["doc_id"]]["text"]) and r["source_size"] == total[source]
        assert r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == r["copies"] * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 60 * 2 for s in targets)
    assert sorted(map(tuple, mixing.mix(sources.repartition(3)).collect())) == sorted(map(tuple, rows))
    assert sorted(map(tuple, mixing.mix(sources, seed=1).collect())) != sorted(map(tuple, rows))


def test_mixed_documents_repeat_whole_rows(docs, no_docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect() if r["copies"]}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies
    assert mixing.mixed_documents(no_docs).count() == mixing.mix(no_docs).count() == 0


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """By trying every capacity that a run of groups could set."""
    def fits(capacity: int) -> bool:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards
    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


@pytest.mark.parametrize("max_ends", [4, 50, 1 << 16])
def test_cuts_are_minimax_at_any_resolution(spark, max_ends):
    rng = random.Random(max_ends)
    sizes = [rng.randint(1, 90) for _ in range(300)]
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    groups = spark.createDataFrame([(e,) for e in ends], "end long").cache()
    cuts = sharding.minimax_cuts(groups, "end", ends[-1], 7, max_ends)
    assert cuts[-1] == ends[-1] and set(cuts) <= set(ends)
    assert max(b - a for a, b in zip([0, *cuts], cuts)) == smallest_capacity(sizes, 7)


def test_shards_keep_groups_together_and_number_slots(docs, texts, no_docs):
    rows = sharding.shard_plan(docs, 6).collect()
    assert len(rows) == len(texts) + 1
    shard_of_text, slots, sizes = {}, defaultdict(list), defaultdict(int)
    for r in rows:
        if r["doc_id"] is not None:
            data = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
            assert shard_of_text.setdefault(data, r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert set(slots) <= set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_plan(no_docs).count() == 0


def test_a_dominant_group_gets_a_shard_of_its_own(spark):
    """A third of all rows has one text; the others still spread evenly."""
    rows = spark.range(3_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("x" * 50)).otherwise(
        F.format_string("%050d", "id")).alias("text"))
    sizes = {r["shard"]: r["size"] for r in sharding.assign_shards(rows, 10).groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    assert sizes.pop(0) == 1_000 * 58
    assert len(sizes) == 9 and max(sizes.values()) - min(sizes.values()) <= 58 * 9
