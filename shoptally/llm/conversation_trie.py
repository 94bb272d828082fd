"""Prefix trie of conversations: what their openings share, with totals of every subtree.

Conversations that begin with the same turns share a path from the root. A node
stands for one distinct sequence of turns and is found by a running fingerprint, so
no conversation has to fit into one task. Subtree totals come from parallel tree
contraction: each round first compresses every chain of single children into its end
(by doubling, so a chain of n nodes takes about log n joins), then rakes off all
leaves. At least half of the nodes left are leaves, so few rounds reach the root.
Expanding the compressed chains in reverse order gives every node its total.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.ordering import with_totals_before
from shoptally.llm.staging import staged

KEY = ["depth", "a", "b"]  # of a sequence of turns: its length and fingerprint
IDS_A_PART = 10_000  # of conversations that end at one node, hashed as one string


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as conv_id, position (from 0), turn_print and n_chars.

    Turns are ordered by ``turn`` (null first), then by role and text. A null role or
    text counts as empty. Rows without conv_id belong to no conversation. The print
    identifies role and text; ``n_chars`` counts the text's code points.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    print_of = F.unhex(F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 32))
    turns = (conversations.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             # Follows the order of partitions and of rows within them.
             .select("conv_id", F.monotonically_increasing_id().alias("at"), print_of.alias("turn_print"),
                     F.length("text").cast("long").alias("n_chars"), F.lit(1).cast("long").alias("one")))
    return (with_totals_before(staged(turns, "turns"), ["conv_id"], ["at"], {"position": "one"})
            .select("conv_id", "position", "turn_print", "n_chars"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the key of the sequence that ends with it, and that of the sequence before it."""
    def part(*columns) -> Column:
        return F.xxhash64(*columns).cast("decimal(38,0)")

    marked = turns.select("conv_id", "position", "n_chars", part("position", "turn_print").alias("own_a"),
                          part("turn_print", "position").alias("own_b"))
    summed = with_totals_before(marked, ["conv_id"], ["position"], {"before_a": "own_a", "before_b": "own_b"})
    before_a, before_b = (F.col(c).cast("decimal(38,0)") for c in ("before_a", "before_b"))
    return summed.select("conv_id", "n_chars", (F.col("position") + 1).alias("depth"),
                         (before_a + F.col("own_a")).cast("decimal(38,0)").alias("a"),
                         (before_b + F.col("own_b")).cast("decimal(38,0)").alias("b"),
                         before_a.alias("up_a"), before_b.alias("up_b"))


def _joined_ids(batches):
    """Sorted rows (key, conv_id) to rows (key, first id, ids joined by commas), many ids a row."""
    for batch in batches:
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = []
        for key, run in groupby(range(len(ids)), keys.__getitem__):
            run = list(run)
            rows += [(key, ids[part[0]], ",".join(str(ids[i]) for i in part))
                     for part in (run[i : i + IDS_A_PART] for i in range(0, len(run), IDS_A_PART))]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.string()))]
                              if rows else [pa.array([], t) for t in (pa.binary(), pa.int64(), pa.string())],
                              ["key", "first_id", "ids"])


def _digests(batches):
    """SHA-256 of each key's strings, joined by commas in the order of the rows."""
    def out(rows):
        return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()),
                                pa.array([r[1].hexdigest() for r in rows], pa.string())], ["key", "ends_sha256"])

    current = None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if current and current[0] == key:
                current[1].update(b",")
            else:
                done += [current] if current else []
                current = (key, hashlib.sha256())
            current[1].update(ids.encode())
        yield out(done)
    if current:
        yield out([current])


def _ends(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """Per sequence that is a whole conversation: a digest of the ids of those conversations, in ascending order.

    Ids are first joined in many tasks; the one task that hashes a popular sequence
    reads a row for thousands of ids.
    """
    none = F.lit(0).cast("decimal(38,0)")
    whole = (prefixes.select("conv_id", F.struct(*KEY).alias("last"))
             .unionByName(members.select("conv_id", F.struct(F.lit(0).cast("long").alias("depth"), none.alias("a"),
                                                             none.alias("b")).alias("last")))
             .groupBy("conv_id").agg(F.max("last").alias("last")))
    keyed = whole.select(_key_bytes("last.depth", "last.a", "last.b").alias("key"), "conv_id")
    parts = (keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
             .mapInArrow(_joined_ids, "key binary, first_id long, ids string"))
    return (parts.repartition("key").sortWithinPartitions("key", "first_id").select("key", "ids")
            .mapInArrow(_digests, "key binary, ends_sha256 string"))


def _key_bytes(depth: str, a: str, b: str) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, a, b)))


def _chain_ends(links: DataFrame) -> DataFrame:
    """Follow links (node, to, leaves, saved) to the end of their chain, summing what lies between."""
    while True:
        after = links.select(F.col("node").alias("_node"), F.col("to").alias("_to"), F.col("leaves").alias("_leaves"),
                             F.col("saved").alias("_saved"))
        links = staged(links.join(after, F.col("to") == F.col("_node"), "left").select(
            "node", F.coalesce("_to", "to").alias("to"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")],
            F.col("_node").isNotNull().alias("moved")), "chains")
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Node with ``leaves`` and ``saved`` summed over its subtree, itself included.

    ``tree`` has node, parent (null at the root), leaves and saved.
    """
    # What a node passes to its parent beyond its own total: the chain compressed above it.
    left = staged(tree.select("node", "parent", "leaves", "saved", F.lit(0).cast("long").alias("more_leaves"),
                              F.lit(0).cast("long").alias("more_saved")), "tree")
    raked, chains = [], []
    while not left.isEmpty():
        children = left.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("n"), F.min("node").alias("to"), F.min("more_leaves").alias("more_leaves"),
            F.min("more_saved").alias("more_saved"))
        single = (children.filter("n = 1").join(left.select("node", "parent", "leaves", "saved"), "node")
                  .select("node", "parent", "to", (F.col("leaves") + F.col("more_leaves")).alias("leaves"),
                          (F.col("saved") + F.col("more_saved")).alias("saved")))
        single = staged(single, "single")
        if not single.isEmpty():
            chain = _chain_ends(single.select("node", "to", "leaves", "saved"))
            chains.append((len(raked), chain))
            # The end of a chain takes the place of its top.
            tops = (single.select("node", "parent").join(single.select(F.col("node").alias("parent")), "parent", "left_anti")
                    .join(chain, "node").select(F.col("to").alias("node"), F.col("parent").alias("_parent"),
                                                F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"),
                                                F.lit(True).alias("_end")))
            left = (left.join(single.select("node"), "node", "left_anti").join(tops, "node", "left")
                    .select("node", F.when(F.col("_end"), F.col("_parent")).otherwise(F.col("parent")).alias("parent"),
                            "leaves", "saved", F.coalesce("_leaves", "more_leaves").alias("more_leaves"),
                            F.coalesce("_saved", "more_saved").alias("more_saved")))
        left = staged(left, "tree")
        inner = left.filter("parent is not null").select(F.col("parent").alias("node")).distinct()
        leaves = staged(left.join(inner, "node", "left_anti"), "leaves")
        raked.append(leaves.select("node", "leaves", "saved"))
        passed = leaves.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.sum(F.col("leaves") + F.col("more_leaves")).alias("_leaves"),
            F.sum(F.col("saved") + F.col("more_saved")).alias("_saved"))
        left = staged(left.join(inner, "node", "left_semi").join(passed, "node", "left").select(
            "node", "parent", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")],
            "more_leaves", "more_saved"), "tree")
    totals = None
    for at in reversed(range(len(raked))):
        totals = raked[at] if totals is None else totals.unionByName(raked[at])
        for _, chain in (c for c in chains if c[0] == at):
            ends = totals.select(F.col("node").alias("to"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
            totals = staged(totals.unionByName(chain.join(ends, "to").select(
                "node", (F.col("leaves") + F.col("_leaves")).alias("leaves"),
                (F.col("saved") + F.col("_saved")).alias("saved"))), "totals")
    return totals if totals is not None else tree.select("node", "leaves", "saved")


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns that conversations share or have alone.

    ``turns`` are as :func:`ordered_turns` returns them, positions without gaps;
    ``members`` names every conversation once as conv_id, turnless ones included. A
    node is named by conv_id, the smallest conversation that begins with it, and
    depth, its number of turns; the root has depth 0. ``n_convs`` conversations begin
    with it, ``n_children`` turns follow it, ``n_leaves`` longest sequences lie in its
    subtree. ``saved_tokens`` is what sharing saves there: each node's text length
    times the conversations that need no copy of it. ``ends_sha256`` is the digest of
    the ids of conversations that are exactly this sequence, ascending and joined by
    commas. Without conversations there are no rows.
    """
    prefixes = staged(_prefixes(turns), "prefixes")
    none = F.lit(0).cast("decimal(38,0)")
    root = members.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), none.alias("a"), none.alias("b"), "n_convs", "conv_id",
        F.lit(0).cast("long").alias("n_chars"), F.lit(None).cast("decimal(38,0)").alias("up_a"),
        F.lit(None).cast("decimal(38,0)").alias("up_b"))
    nodes = staged(prefixes.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("n_chars").alias("n_chars"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b")).unionByName(root), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    below = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"),
                                              F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    family = staged(nodes.join(above, ["depth", "up_a", "up_b"], "left").join(below, KEY, "left").select(
        _key_bytes(*KEY).alias("key"), "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_chars"), "family")
    node = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    totals = subtree_totals(family.select(
        node.alias("node"), parent.alias("parent"), (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")))
    totals = totals.select("node.conv_id", "node.depth", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return (family.join(totals, ["conv_id", "depth"]).join(_ends(prefixes, members), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """:func:`prefix_trie` of a table of turns (conv_id, turn, role, text)."""
    return prefix_trie(ordered_turns(conversations), conversations.filter("conv_id is not null").select("conv_id").distinct())
