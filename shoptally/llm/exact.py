"""Exact duplicates, found with two passes over a Bloom filter.

The first pass marks the filter with each text's hash. In the second, a hash that
nobody else can share passes straight through; only rows with possibly repeated
hashes are shuffled and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.bloom import BloomFilter, build_filter
from shoptally.llm.staging import staged

def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def _fingerprints(docs: DataFrame) -> tuple[DataFrame, BloomFilter]:
    prints = staged(docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("_chars"),
                                _digest(F.col("text")).alias("_digest")).withColumn("_key", F.xxhash64("_digest")), "fingerprints")
    return prints, build_filter(prints, "_key", at_least=2)


def _groups(possible: DataFrame) -> DataFrame:
    """Per text of the rows that passed the filter: how many rows have it and which one stays."""
    best = F.max(F.struct("_chars", (-F.col("doc_id")).alias("_negated")))
    return (possible.groupBy("_digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("_best"))
            .select("_digest", "group_size", (-F.col("_best._negated")).alias("keep_id")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they match after all ASCII white space is deleted; a null
    text is empty, and all empty texts are equal. The row with the most characters,
    then the smallest doc_id, stays; of equally long ones, a row without doc_id stays
    only if none has one. Rows that repeat a doc_id share its verdict.
    """
    prints, repeated = _fingerprints(docs)
    marked = prints.withColumn("_possible", repeated.might_contain(F.col("_key")))
    alone = marked.filter(~F.col("_possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "_digest")
    possible = marked.filter("_possible")
    shared = possible.join(_groups(possible), "_digest").select("doc_id", "keep_id", "group_size", "_digest")
    return alone.unionByName(shared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that :func:`exact_copies` keeps, with all their columns, one row per text.

    Texts that occur once never leave their task.
    """
    prints, repeated = _fingerprints(docs)
    groups = _groups(prints.filter(repeated.might_contain(F.col("_key"))))
    marked = (docs.select(F.struct("*").alias("doc"), _digest(F.col("text")).alias("_digest"))
              .withColumn("_possible", repeated.might_contain(F.xxhash64("_digest"))))
    alone = marked.filter(~F.col("_possible"))
    stays = groups.select(F.col("_digest").alias("_text"), F.col("keep_id").alias("_keep"))
    best = (marked.filter("_possible")
            .join(stays, (F.col("_digest") == F.col("_text")) & F.col("doc.doc_id").eqNullSafe(F.col("_keep")),
                  "left_semi")
            .dropDuplicates(["_digest"]))
    return alone.unionByName(best).select("doc.*")
