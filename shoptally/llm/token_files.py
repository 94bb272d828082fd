"""Token ids in ORC files, in ascending document order.

ORC packs the ids with its integer run-length encoding and keeps row indexes for
every stripe. A Bloom filter on ``doc_id`` joins them, so a reader splits a file by
stripes and skips what cannot hold the documents it looks for.
"""

from __future__ import annotations

import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptally.llm.staging import new_folder

END_ID = 1  # closes every document
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
_CACHED_WORDS = 500_000


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordEncoder:
    """Encodes texts word by word and remembers the words, for a tokenizer that drops white space.

    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.letters = byte_letters()
        self.words: dict[str, np.ndarray] = {}

    def encode_word(self, word: str) -> np.ndarray:
        """Ids of a word without ASCII white space."""
        if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            # Nothing to normalise or split: the word goes to the vocabulary as it is.
            piece = word if word.isascii() else "".join(self.letters[b] for b in word.encode("utf-8"))
            return np.array([t.id for t in self.tokenizer.model.tokenize(piece)], np.int32)
        if word[-1:] in (",", ".") and unicodedata.normalize("NFC", word[-2:-1].lower())[-1:].isalpha():
            # A letter that the tokenizer turns into one with a combining mark would join the punctuation.
            return np.concatenate((self.ids_of(word[:-1]), self.ids_of(word[-1])))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32)

    def ids_of(self, word: str) -> np.ndarray:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= _CACHED_WORDS:
                self.words.clear()
            ids = self.words[word] = self.encode_word(word)
        return ids

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, with the end id. Each distinct word of the batch is looked up once."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        found = pc.dictionary_encode(split.flatten())
        ids = [self.ids_of(w) if w else np.empty(0, np.int32) for w in found.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = np.cumsum(sizes) - sizes
        values = np.concatenate([*ids, [END_ID]]).astype(np.int32)
        # Every text is its words followed by the end id, which stands last among the values.
        counts = np.diff(split.offsets.to_numpy())
        ends = np.cumsum(counts)
        words = np.insert(found.indices.to_numpy().astype(np.int64), ends, len(ids))
        sizes, starts = np.append(sizes, 1), np.append(starts, len(values) - 1)
        lengths = sizes[words]
        stops = np.cumsum(lengths)
        at = np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts[words] - (stops - lengths), lengths)
        bounds = np.concatenate(([0], stops[ends + np.arange(len(ends))])) if len(ends) else np.array([0])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[at], pa.int32()))


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode every text and write doc_id, part, before (ids earlier in the part) and ids as ORC.

    Parts follow each other in ascending doc_id, rows without one first. A null
    text has the end id only.
    """
    spark = docs.sparkSession
    # A Python worker keeps a broadcast value, and so the words it has met, from task to task.
    kept = spark.sparkContext.broadcast({"json": spark.read.text(tokenizer_path, wholetext=True).first()[0]})

    def encode(batches):
        if "encoder" not in kept.value:
            kept.value["encoder"] = WordEncoder(kept.value["json"])
        encoder, before = kept.value["encoder"], 0
        for batch in batches:
            ids = encoder.encode_batch(batch.column(1))
            bounds = ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(before + bounds[:-1]), ids], ["doc_id", "before", "ids"])
            before += int(bounds[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, before long, ids array<int>")
     .select("doc_id", F.spark_partition_id().alias("part"), "before", "ids")
     .write.options(**ORC_OPTIONS).orc(path))


def token_index(spark, path: str) -> DataFrame:
    """What the files hold, per document: doc_id, start over all files, n_tokens and ids_crc32."""

    def checksums(batches):
        for batch in batches:
            ids = batch.column(3)
            bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                                  ["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    files = spark.read.orc(path)
    rows = files.select("doc_id", "part", "before", "ids").mapInArrow(
        checksums, "doc_id long, part int, before long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.max(F.col("before") + F.size("ids")).alias("_size"))
             .select("part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    return rows.join(parts, "part").select("doc_id", (F.col("_offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encode_to_files(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files to the shared folder and index them."""
    path = new_folder(docs, "tokens")
    write_token_files(docs, tokenizer_path, path)
    return token_index(docs.sparkSession, path)
