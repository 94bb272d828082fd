"""Ranked lexical search: the best documents for each item of a query set.

Documents are dealt into blocks. In a block each term has an impact list, its
documents by falling contribution to a score. An item's lists are read in step. Every
document met is looked up in all of the item's lists at once, which marks positions
further down as seen. The contributions at the last position before the first unseen
one, summed over the lists, bound the score of all documents not met yet. Reading
stops when the bound lies strictly below the worst of the best documents so far, as
an equal score with a smaller id would still win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.staging import staged
from shoptally.operators.topk import top_k_per_group

BEST = 50
BLOCK_POSTINGS = 1_000_000  # of documents that are searched at once
BLOCK_TERMS = 200_000  # of items that are searched in one pass over the documents
PART_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max

# A term is a run of digits, letters and everything beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text in order, in lists of bounded length."""
    plain = (text or b"").translate(_TERM_BYTES)
    start = 0
    while start < len(plain):
        cut = plain.find(b" ", start + PART_BYTES)
        end = cut if cut >= 0 else len(plain)
        yield plain[start:end].split()
        start = end


def item_blocks(items: DataFrame) -> Iterator[dict]:
    """Items (item_id to its set of terms) in groups that fit into one broadcast.

    Rows that repeat an item_id are one item with the terms of all of them.
    """
    block, size = {}, 0
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    for item_id, text in texts.toLocalIterator():
        terms = {term for part in terms_of(text.encode()) for term in part}
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = {}, 0
        block[item_id] = terms
        size += len(terms)
    if block:
        yield block


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, n_terms, and how often the numbered terms occur in it."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches):
        number = known.value.get
        for batch in batches:
            lengths, terms, counts, bounds = [], [], [], [0]
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                n, found = 0, []
                for part in terms_of(text):
                    n += len(part)
                    ids = np.fromiter(map(number, part, repeat(-1)), np.int32, len(part))
                    found.append(ids[ids >= 0])
                which, times = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
                lengths.append(n)
                terms.append(np.asarray(which, np.int32))
                counts.append(np.asarray(times, np.int64))
                bounds.append(bounds[-1] + len(which))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(c)))
                     for c in (terms, counts)] if lengths else [pa.array([], pa.list_(t)) for t in (pa.int32(), pa.int64())]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                  ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class ImpactLists:
    """The impact lists of one block of documents."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.doc_ids = doc_ids
        by_impact = np.lexsort((docs, -impacts, terms))
        self.starts = np.searchsorted(terms[by_impact], np.arange(n_terms + 1))
        self.docs, self.impacts = docs[by_impact], impacts[by_impact]
        # The same postings by document, for direct access, with their positions in the impact list.
        by_doc = np.lexsort((self.docs, terms[by_impact]))
        self.doc_order, self.places = self.docs[by_doc], by_doc

    def best(self, item: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``wanted`` best scores and ids for an item's terms, among those given and this block's."""
        spans = [(self.starts[t], self.starts[t + 1]) for t in item if self.starts[t] < self.starts[t + 1]]
        seen = [np.zeros(b - a + 1, bool) for a, b in spans]  # the last one is never seen
        first_unseen = [0] * len(spans)
        met = np.zeros(len(self.doc_ids), bool)
        depth, step = 0, wanted
        while any(depth < b - a for a, b in spans):
            read = np.unique(np.concatenate([self.docs[a + depth : min(a + depth + step, b)] for a, b in spans]))
            fresh = read[~met[read]]
            met[fresh] = True
            total = np.zeros(len(fresh), np.int64)
            bound = 0
            for i, (a, b) in enumerate(spans):
                at = a + np.searchsorted(self.doc_order[a:b], fresh)
                has = at < b
                has[has] = self.doc_order[at[has]] == fresh[has]
                places = self.places[at[has]]
                total[has] += self.impacts[places]
                seen[i][places - a] = True
                first_unseen[i] += int(np.argmin(seen[i][first_unseen[i] :]))
                if first_unseen[i] < b - a:
                    bound += int(self.impacts[a + max(first_unseen[i] - 1, 0)])
            scores, ids = np.concatenate([scores, total[total > 0]]), np.concatenate([ids, self.doc_ids[fresh[total > 0]]])
            if len(scores) > wanted:
                # Only what reaches the last wanted score is sorted.
                reach = np.partition(scores, -wanted)[-wanted]
                scores, ids = scores[scores >= reach], ids[scores >= reach]
            order = np.lexsort((ids, -scores))[:wanted]
            scores, ids = scores[order], ids[order]
            if len(scores) == wanted and bound < scores[-1]:
                break
            depth, step = depth + step, step * 2
        return scores, ids


def _search(counted: DataFrame, items: list[tuple[object, np.ndarray]], weights: np.ndarray, n_docs: int, all_terms: int,
            wanted: int) -> DataFrame:
    """The best documents of each partition for each item."""
    query = counted.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches):
        items, weights = query.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(items)

        def search(rows):
            doc_ids, lengths, terms, counts, sizes = (np.concatenate(c) for c in zip(*rows))
            m = 50 + 50 * lengths * n_docs // all_terms
            docs = np.repeat(np.arange(len(doc_ids), dtype=np.int32), sizes)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m[docs]))
            lists = ImpactLists(doc_ids, docs, terms, impacts, len(weights))
            for i, (_, item) in enumerate(items):
                best[i] = lists.best(item, *best[i], wanted)

        rows, held = [], 0
        for batch in batches:
            terms, counts = batch.column(2), batch.column(3)
            rows.append((batch.column(0).fill_null(NO_ID).to_numpy(), batch.column(1).to_numpy(),
                         terms.flatten().to_numpy(), counts.flatten().to_numpy(),
                         terms.value_lengths().to_numpy()))
            held += len(rows[-1][2])
            if held >= BLOCK_POSTINGS:
                search(rows)
                rows, held = [], 0
        if rows:
            search(rows)
        for (item_id, _), (scores, ids) in zip(items, best):
            if len(scores):
                yield pa.record_batch([pa.array([item_id] * len(scores), pa.int64()), pa.array(ids, mask=ids == NO_ID),
                                       pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.filter("size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, wanted: int = BEST) -> DataFrame:
    """Each item's ``wanted`` highest-scoring documents: item_id, rank (from 1), doc_id and score.

    A document's score sums, over the item's different terms, the term's weight (rare
    terms weigh more) times its frequency, saturating and relative to the document's
    length. Only scores above 0 count; equal scores rank by doc_id, rows without one
    last. Rows that repeat a doc_id rank one by one. Items or documents without terms,
    or null texts, have no rows. Items that do not fit into one broadcast are searched
    in groups, each in a pass over all documents.
    """
    found = []
    for block in item_blocks(items):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        counted = staged(term_counts(docs, numbers), "term-counts")
        n_docs, all_terms = counted.filter("n_terms > 0").agg(
            F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n_docs or not numbers:
            continue
        weights = np.zeros(len(numbers), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        wants = [(item_id, np.array(sorted(numbers[t] for t in terms), np.int32)) for item_id, terms in block.items() if terms]
        found.append(_search(counted, wants, weights, n_docs, all_terms, wanted))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return (top_k_per_group(best, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], wanted)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
