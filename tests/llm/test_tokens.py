"""Token files and byte-level BPE against the plain tokenizers."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shoptally.llm import bpe, token_files
from shoptally.llm.queries import tokenizer_file


def test_token_files_hold_the_ids_of_every_text_in_order(docs, texts, scratch):
    path = os.path.join(scratch, "token-files")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.encode_special_tokens = True
    got = {r["doc_id"]: r for r in token_files.token_index(docs.sparkSession, path).collect()}
    start = got[None]["n_tokens"]  # a row without doc_id comes first
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids)), text
        assert got[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    one = docs.sparkSession.read.orc(path).filter("doc_id = 3")
    assert one.count() == 1 and "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,3)]" in one._jdf.queryExecution().toString()


def test_random_words_have_the_tokenizer_s_ids():
    """Capitals whose lower case ends in a combining mark among them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    rng = random.Random(2)
    words = ["YENİ,", "GİBİ.", "İ.", "İ,İ."] + [
        "".join(chr(rng.choice((rng.randint(0x21, 0x17F), rng.randint(0x300, 0x36F), rng.randint(0x370, 0x1FFF), 0x130)))
                for _ in range(rng.randint(1, 6))) + rng.choice(("", ",", ".", "..")) for _ in range(20_000)]
    wrong = [w for w in words if encoder.encode_word(w.lower() if w.isascii() else w).tolist() != plain.encode(w, add_special_tokens=False).ids]
    assert wrong == []


@pytest.mark.parametrize("before,after", [("", ""), ("a", "b"), ("a.", " b"), ("\n", "!")])
@pytest.mark.parametrize("space", [" ", "\n", " \t", "\u3000"])
def test_very_long_white_space(space, before, after):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f)}
    encoding = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = before + space * 60_000 + after
    if len(text) < 100_000:  # what the library still encodes itself
        assert bpe.encode(encoding, text).tolist() == encoding.encode_ordinary(text)
    longer = before + space * 1_000_000 + after
    assert encoding.decode(bpe.encode(encoding, longer).tolist()) == longer


def test_byte_tokens_match_one_plain_call_a_text(docs, texts):
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: r for r in bpe.token_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    for i, text in enumerate(texts):
        ids = np.array(plain.encode_ordinary(text or ""), "<u4")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_cutting_a_long_text_changes_no_token(texts):
    long = max((t for t in texts if t), key=len)
    assert "".join(bpe.safe_parts(long, 1_000)) == long and len(list(bpe.safe_parts(long, 1_000))) > 50


def test_no_documents(no_docs, scratch):
    assert token_files.encode_to_files(no_docs, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert bpe.token_digests(no_docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
