"""Near duplicates by SetSketch registers, banding and exact verification.

Each document's set of word shingles is summarised by registers: minima of
exponentially distributed hashes, truncated to an exponentially spaced scale.
Registers merge by maximum and agree about as often as two sets overlap.
Documents that share a band of registers form candidate families. Within a family,
the overlap of two sets is estimated from all registers by maximum likelihood, and
pairs that may reach the threshold are counted exactly on their full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.batches import small_parts
from shoptally.llm.bloom import build_filter
from shoptally.llm.components import connected_components
from shoptally.llm.shingles import WordHashes, mix, shingle_hashes
from shoptally.llm.staging import staged

WIDTH = 4  # words a shingle
THRESHOLD_PERCENT = 80
BANDS, ROWS = 24, 4  # a pair at the threshold shares no band once in 300,000 times
BASE = 1.001  # of the register scale
RATE = 20.0
TOP = 0xFFFF
BLOCK_DOCS, BLOCK_SHINGLES = 2_000, 1_000_000  # of a family, in one task
DEVIATIONS = 5  # of the estimate, below the threshold, up to which pairs are counted


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of registers for each run of shingle hashes that begins at ``starts``."""
    least = np.empty((len(starts), BANDS * ROWS), np.uint32)
    for i, factor in enumerate(_multipliers()):
        least[:, i] = np.minimum.reduceat(((shingles * factor) >> np.uint64(32)).astype(np.uint32), starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, TOP).astype("<u2")


def joint_estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood overlap (intersection over union) of one set with others.

    Uses how often its registers are above, below and equal to theirs, and the
    sizes of the sets.
    """
    above, below = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = others.shape[1] - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)
    first, second = u * u * (equal + below), v * v * (equal + above)
    root = np.sqrt((first - second) ** 2 + 4 * above * below * (u * v) ** 2)
    return (first + second - root) / (2 * others.shape[1] * u * v)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, set_key (equal for equal sets) and registers."""

    def run(batches):
        hashes = WordHashes()
        for batch in small_parts(batches):
            shingles, bounds = shingle_hashes(batch.column(1).to_pylist(), WIDTH, hashes)
            sizes, keys = [], []
            for a, b in zip(bounds, bounds[1:]):
                distinct = np.unique(shingles[a:b])
                sizes.append(len(distinct))
                keys.append(np.array([distinct.sum(dtype=np.uint64), mix(distinct).sum(dtype=np.uint64)]).tobytes())
            rows = np.full(len(sizes), None, object)
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                for i, row in zip(some, registers(shingles, bounds[some])):
                    rows[i] = row.tobytes()
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(rows, pa.binary())], ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, registers binary")


def families(sets: DataFrame) -> DataFrame:
    """Node and family of the sets that share a band of registers with another."""
    bands = sets.select("node", F.posexplode(F.array(*[F.substring("registers", 1 + 2 * ROWS * i, 2 * ROWS)
                                                       for i in range(BANDS)])).alias("band", "value"))
    shared = (bands.groupBy("band", "value").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    links = bands.join(shared, ["band", "value"]).filter("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return connected_components(links.distinct())


def _link_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Join the documents of one block by links at the threshold; each gets the smallest node it reaches."""
    rows = rows.sort_values(["n_shingles", "node"], ignore_index=True)
    shingles, bounds = shingle_hashes(rows["text"].tolist(), WIDTH, WordHashes())
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    sizes = np.array([len(s) for s in sets])
    distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    sketch = np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(len(rows), -1)
    share = THRESHOLD_PERCENT / 100
    least = share - DEVIATIONS * math.sqrt(share * (1 - share) / sketch.shape[1])
    group, mine = np.arange(len(rows)), np.zeros(len(distinct), bool)
    for i in range(len(rows)):
        # A set much larger than this one cannot overlap enough.
        stop = np.searchsorted(sizes, sizes[i] * 100 // THRESHOLD_PERCENT, side="right")
        others = i + 1 + np.flatnonzero(group[i + 1 : stop] != group[i])
        if len(others):
            others = others[joint_estimate(sketch[i], sketch[others], sizes[i], sizes[others]) >= least]
        if not len(others):
            continue
        own = ids[starts[i] : starts[i] + sizes[i]]
        mine[own] = True
        common = np.array([np.count_nonzero(mine[ids[starts[j] : starts[j] + sizes[j]]]) for j in others])
        mine[own] = False
        linked = others[100 * common >= THRESHOLD_PERCENT * (sizes[i] + sizes[others] - common)]
        if len(linked):
            group[np.isin(group, group[linked])] = group[i]
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"a": nodes, "b": pd.Series(nodes).groupby(group).transform("min").to_numpy()})


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Node and text of the documents named by ``nodes``; a Bloom filter keeps most others from being shuffled."""
    named = build_filter(nodes, "node")
    return (docs.select(F.col("doc_id").alias("node"), "text").filter("node is not null")
            .filter(named.might_contain(F.col("node"))).dropDuplicates(["node"]).join(nodes, "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets overlap by the threshold or more; a
    component is all that links reach, named after its smallest doc_id, and that
    document is kept. A text without words is linked with nothing. Rows without
    doc_id are linked with equal sets only; among themselves they have a null
    component_id and are kept. Rows that repeat a doc_id count as one document.
    """
    rows = staged(sketches(docs), "sketches")
    # Equal sets are one node, named after their smallest doc_id.
    sets = staged(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles", "registers")
                  .agg(F.min("doc_id").alias("node")), "sets")
    members = staged(families(sets).withColumnRenamed("component", "family").join(sets, "node"), "members")
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # Each two blocks of a family meet in one task.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (_texts_of(docs, members).join(blocks, "family").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "node", "n_shingles", "registers", "text"))
    reached = connected_components(dealt.groupBy("family", "low", "high").applyInPandas(_link_block, "a long, b long"))
    classes = sets.join(reached, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The kept document of each component, with all its columns."""
    dropped = staged(near_duplicates(docs).filter("not kept and doc_id is not null")
                     .select(F.col("doc_id").alias("_dropped")).distinct(), "near-copies")
    possible = F.coalesce(build_filter(dropped, "_dropped").might_contain(F.coalesce("doc.doc_id", F.lit(0))), F.lit(False))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("_possible", possible & F.col("doc.doc_id").isNotNull())
    # Most documents cannot be among the dropped ones and pass without a shuffle.
    checked = rows.filter("_possible").join(dropped, F.col("doc.doc_id") == F.col("_dropped"), "left_anti")
    return rows.filter("not _possible").unionByName(checked).select("doc.*")
