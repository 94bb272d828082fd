"""Byte-level BPE with a local rank file: texts to token ids and back to bytes."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.batches import small_parts

# The split pattern that the rank files were trained with.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# No match of the split pattern runs across the start of white space that follows a
# letter or digit, so a text can be cut there without changing its tokens.
_SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?=[ \n])")
PART_CHARS = 1 << 17
# The pattern's look-ahead overflows the library's stack on white space longer than some 100,000 characters.
LONG_SPACE = 50_000
_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}+")


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """A rank file (one base64 token and its rank a line) from any store that Spark reads."""
    lines = spark.read.text(path).filter("value <> ''").toLocalIterator()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines)}


def safe_parts(text: str, size: int = PART_CHARS):
    """Cut a text into parts of about ``size`` characters that can be encoded one by one."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; strings of special tokens are ordinary text."""
    parts, start = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
        # The run is one match of the pattern, but for its last character if more text follows.
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_ordinary(part) for part in safe_parts(text[start : run.start()])]
        parts.append(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    parts += [encoding.encode_ordinary(part) for part in safe_parts(text[start:])]
    return np.array([i for part in parts for i in part] if len(parts) > 1 else parts[0], "<u4")


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per document: doc_id, ids (little-endian unsigned 32-bit) and decoded bytes.

    A null or empty text has no ids. Rows are independent, so repeated rows and rows
    without doc_id are encoded like any other.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))

    def run(batches):
        encoding = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        for batch in small_parts(batches):
            ids = [encode(encoding, text or "") for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in ids], pa.binary()),
                                   pa.array([encoding.decode_bytes(x.tolist()) for x in ids], pa.binary())],
                                  ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 of its ids and of its decoded bytes."""
    return encode_documents(docs, ranks_path).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
