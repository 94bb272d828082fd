"""A small table of documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, _digest string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(7)
    base = [sentence(rng, rng.randint(4, 160)) + "." for _ in range(120)]
    out: list[str | None] = list(base)
    for text in base[:40]:  # copies and near copies
        words = text.split(" ")
        out += [text, text.replace(" ", "\n", 2) + " "]
        for _ in range(3):
            changed = list(words)
            for _ in range(rng.randint(1, 4)):
                changed[rng.randrange(len(changed))] = "changed"
            out.append(" ".join(changed))
    out += [None, None, "", " \n\t", "one", "one", "two words", "a b c", "A B C", "a b c d", "x y z\x1cq", "é É",
            "don't stop, it's.,fine... THE END", "<|endoftext|> 12 345", "퟿ \U0001f600\U0001f600", "same " * 300,
            "line one\nline one\nline two\n\n\n", "# * $ % & | < >" * 20, sentence(rng, 30_000), "n" * 5_000 + " " * 3_000 + "m"]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Extra columns clash with names that operators return or use; one row has no doc_id."""
    rows = [(i, t, ("en", "fr", None)[i % 3], ("s1", "s2", "ä", None)[i % 7 % 4], 0, "x", "y") for i, t in enumerate(texts)]
    rows.append((None, "a text without id, found once", "en", "s1", None, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
