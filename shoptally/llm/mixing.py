"""Mixing sources to target weights by systematic sampling.

A source's documents are all expected the same number of times: its target over its
size. Expected copies are summed along the source, shifted by one offset, and a
document is emitted once per whole number that its own stretch crosses. Documents
are lined up by size, so the words taken miss the target by little more than the
longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.ordering import with_totals_before
from shoptally.llm.staging import staged
from shoptally.llm.words import word_count

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)  # of the sources in code point order, again and again


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: its number in order, size and target, from rows of source and size.

    Targets share the total by weight. No target exceeds ``max_repeats`` times its
    source's size; what is cut off goes to the others by weight. Sources whose limit
    is small for their weight fill up first, so the level that the others reach is
    the highest over all ways to end that list. There are few sources, one row each.
    """
    everything = Window.orderBy("_fill", "source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("_fill", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("_fill", "source_no").rowsBetween(0, Window.unboundedFollowing)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("_weight", F.element_at(weights, (F.col("source_no") - 1) % len(WEIGHTS) + 1))
               .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("_fill", F.col("_limit") / F.col("_weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    levels = sources.withColumn("_level", left / F.sum("_weight").over(onward))
    level = F.max("_level").over(everything)
    return (levels.withColumn("target", F.least("_limit", level * F.col("_weight")))
            .select("source", "source_no", "source_size", "target"))


def mix(docs: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies and taken (words).

    A null source is a source of its own, last in order. A text without words has
    size 0 and takes nothing away, however often it is drawn. Rows that repeat a
    doc_id are drawn one by one. The same rows and seed give the same mix.
    """
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = staged(source_targets(sizes, max_repeats), "mix-targets")
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", F.lit(1).alias("_one"))
    placed = with_totals_before(rows, ["source_no"], ["size", "doc_id"], {"_before": "_one"})
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(each * (F.col("_before") + 1) + offset) - F.floor(each * F.col("_before") + offset)
    return (placed.withColumn("copies", F.least(crossed, F.ceil(each)))  # rounding must not add a copy
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it was drawn, with all its columns.

    Rows that share a doc_id follow the one drawn most often. The numbers of copies
    grow with the documents, so they are joined by a shuffle and never broadcast.
    """
    copies = mix(docs, seed).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    return (docs.select(F.struct("*").alias("doc"))
            .join(copies.filter("_copies > 0").hint("merge"), F.col("doc.doc_id").eqNullSafe(F.col("_id")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("doc.*"))
