"""Shards of nearly equal size that never split a group of equal texts.

Groups are lined up by their first document and cut into contiguous shards so that
the largest shard is as small as possible. The smallest capacity is found by binary
search, each trial filling shards greedily. A trial needs to know where groups end;
the driver holds those ends only at a bounded resolution and asks for finer ones
around the cuts until the answer is exact.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.ordering import with_totals_before
from shoptally.llm.staging import staged

MAX_ENDS = 1 << 16
OVERHEAD = 8  # bytes a document takes besides its text


class Ends:
    """Group ends as cells, each with its first and last end; exact once they coincide."""

    def __init__(self, cells: list[tuple[int, int]]):
        self.cells = sorted(cells)
        self.firsts = [first for first, _ in self.cells]

    def last_within(self, limit: int, optimistic: bool) -> int:
        """The last end up to ``limit``: the last one known, or the most that it could be."""
        at = bisect_right(self.firsts, limit) - 1
        if at < 0:
            return 0
        first, last = self.cells[at]
        return last if last <= limit else limit if optimistic else first

    def fill(self, capacity: int, shards: int, optimistic: bool = False) -> list[int]:
        """Where each shard ends if it takes as many groups as fit."""
        ends = [0]
        for _ in range(shards):
            ends.append(max(ends[-1], self.last_within(ends[-1] + capacity, optimistic)))
        return ends[1:]

    def smallest_capacity(self, low: int, high: int, total: int, shards: int, optimistic: bool) -> int:
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, optimistic)[-1] >= total:
                high = middle
            else:
                low = middle + 1
        return low


def minimax_cuts(groups: DataFrame, end: str, total: int, shards: int, max_ends: int = MAX_ENDS) -> list[int]:
    """The shards' last ends for the smallest feasible capacity.

    ``groups`` has the running total of sizes at each group's end. Each pass groups
    the ends near possible cuts into at most ``max_ends`` cells or so.
    """
    low, high, windows, width = 1, total, [(0, total)], 2 * total
    while True:
        merged = []
        for first, last in sorted(windows):
            if merged and first <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], last)
            else:
                merged.append([first, last])
        finer = sum(last - first for first, last in merged) // max_ends
        width = max(1, min(finer, width // 2))  # halved at least, so that the search ends
        near = F.lit(False)
        for first, last in merged:
            near = near | F.col(end).between(first, last)
        cells = (groups.filter(near).groupBy(F.floor(F.col(end) / width))
                 .agg(F.min(end).alias("first"), F.max(end).alias("last")).collect())
        ends = Ends([(c["first"], c["last"]) for c in cells])
        low = ends.smallest_capacity(low, high, total, shards, optimistic=True)
        high = ends.smallest_capacity(low, high, total, shards, optimistic=False)
        if low == high:
            return ends.fill(high, shards)
        windows = list(zip(ends.fill(low, shards), ends.fill(high, shards, optimistic=True)))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    Size is the text's UTF-8 bytes plus a fixed overhead; a null text equals an
    empty one. Equal texts share a shard. A group larger than an even share gets a
    shard of its own, and the rest is divided among the others. Slots number a
    shard's documents from 0 by doc_id. Without documents there are no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.unhex(F.sha2(text, 256)).alias("_text")), "shard-rows")
    groups = staged(rows.groupBy("_text").agg(F.sum("size").alias("_bytes"),
                                              F.coalesce(F.min("doc_id"), F.lit(-1)).alias("_first")), "shard-groups")
    total = groups.agg(F.sum("_bytes")).first()[0] or 0
    own: list[bytes] = []  # groups that fill a shard alone; there are fewer than shards
    for row in groups.orderBy(F.desc("_bytes"), "_first", "_text").limit(shards - 1).collect():
        if row["_bytes"] * (shards - len(own)) < total:
            break
        own.append(bytes(row["_text"]))
        total -= row["_bytes"]
    alone = F.lit(None).cast("int")
    for shard, digest in enumerate(own):
        alone = F.when(F.col("_text") == F.lit(digest), shard).otherwise(alone)
    others = with_totals_before(groups.filter(alone.isNull()), [], ["_first", "_text"], {"_before": "_bytes"})
    others = staged(others.withColumn("_end", F.col("_before") + F.col("_bytes")), "shard-ends")
    cuts = minimax_cuts(others, "_end", total, shards - len(own)) if total else []
    placed = others.select("_text", _shard_of(F.col("_end"), cuts, len(own)).alias("shard")).unionByName(
        groups.select("_text", alone.alias("shard")).filter("shard is not null"))
    sharded = rows.join(placed, "_text").select("doc_id", "size", "text_crc32", "shard", F.lit(1).alias("_one"))
    return with_totals_before(sharded, ["shard"], ["doc_id", "text_crc32"], {"slot": "_one"}).drop("_one")


def _shard_of(end: Column, cuts: list[int], first: int) -> Column:
    """The number of cuts that lie before a group's end, counted on from ``first``."""
    return (F.size(F.filter(F.array(*[F.lit(c) for c in cuts or [0]]).cast("array<bigint>"), lambda c: c < end))
            + first).cast("int")


def shard_plan(docs: DataFrame, shards: int = 24) -> DataFrame:
    """:func:`assign_shards` with the law it follows. Shards are cut anew for another shard
    count, so there is no shard that a document would keep or move to."""
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
