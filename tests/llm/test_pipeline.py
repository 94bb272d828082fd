"""The whole corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def test_only_good_documents_come_out_once(spark, tmp_path):
    def words(name, n=90):
        return " ".join(f"{name}{i}" for i in range(n))

    texts = {1: words("a"), 2: words("a").replace(" ", "\n"), 3: words("a") + " end", 4: words("b"), 5: "too short",
             6: "again and again " * 40, 7: None, 8: words("é", 3_000)}
    rows = [(i, text, "en", "site") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (5, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = sorted((r["doc_id"], r["decoded_sha256"]) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert found == [(i, hashlib.sha256(texts[i].encode()).hexdigest()) for i in (1, 4, 8)]
