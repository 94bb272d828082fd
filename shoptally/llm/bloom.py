"""Bloom filters over 64-bit keys, built by all tasks and of bounded size.

A filter has a power of two of slots and each key has three of them. With
``at_least=2`` a slot counts as set only once two keys have used it, so a key
that occurs once is let through only where others happen to share its slots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.shingles import mix

SLOTS_PER_KEY = 16
MAX_SLOTS = 1 << 29  # 64 MB as bits; a fuller filter lets more keys through, and never loses one
_SEGMENT = 1 << 16
_FLUSH = 1 << 22


def _slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    shift = np.uint64(64 - (n_slots.bit_length() - 1))
    salts = np.array([[0x51], [0xA7C15], [0xC2B2AE3D]], np.uint64)
    return mix(keys[None, :] + salts) >> shift


class BloomFilter:
    """A filter whose bits every executor gets once; ``might_contain`` tests a bigint column."""

    def __init__(self, spark, bits: np.ndarray):
        self._bits = spark.sparkContext.broadcast(bits)

    def might_contain(self, key: Column) -> Column:
        shared = self._bits

        def test(keys: pd.Series) -> pd.Series:
            bits = shared.value
            slots = _slots(keys.to_numpy(np.int64).view(np.uint64), len(bits) * 8)
            return pd.Series(((bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0))

        return F.pandas_udf(test, "boolean")(key)


def build_filter(df: DataFrame, key: str, at_least: int = 1, max_slots: int = MAX_SLOTS) -> BloomFilter:
    """A filter of the bigint column ``key`` (without nulls).

    Each task sends the slots it has met, two bytes each and at most ``at_least``
    times; they are summed by segment. The driver gets the finished bits only.
    """
    wanted = max(_SEGMENT, df.count() * SLOTS_PER_KEY)
    n_slots = min(max_slots, 1 << (wanted - 1).bit_length())

    def met(batches):
        held, size = [], 0

        def flush():
            slots, times = np.unique(np.concatenate(held), return_counts=True)
            slots = np.repeat(slots, np.minimum(times, at_least)).astype(np.int64)
            segments, starts = np.unique(slots // _SEGMENT, return_index=True)
            offsets = [x.tobytes() for x in np.split((slots % _SEGMENT).astype("<u2"), starts[1:])]
            return pa.record_batch([pa.array(segments, pa.int32()), pa.array(offsets, pa.binary())], ["segment", "slots"])

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            held.append(_slots(keys, n_slots).ravel())
            size += held[-1].size
            if size >= _FLUSH:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    def sum_up(batches):
        counts = {}
        for batch in batches:
            for segment, slots in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = counts.setdefault(segment, np.zeros(_SEGMENT, np.uint8))
                more = np.bincount(np.frombuffer(slots, "<u2"), minlength=_SEGMENT)
                seen[:] = np.minimum(seen + more, at_least)
        if counts:
            bits = [np.packbits(c >= at_least, bitorder="little").tobytes() for c in counts.values()]
            yield pa.record_batch([pa.array(list(counts), pa.int32()), pa.array(bits, pa.binary())], ["segment", "bits"])

    segments = (df.select(key).mapInArrow(met, "segment int, slots binary").repartition("segment")
                .mapInArrow(sum_up, "segment int, bits binary"))
    bits = np.zeros(n_slots // 8, np.uint8)
    for row in segments.toLocalIterator():
        at = row["segment"] * _SEGMENT // 8
        bits[at : at + _SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return BloomFilter(df.sparkSession, bits)
