"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule measures one defect of a text. For every stratum (a language), cutoffs
are tried from the mildest on against labelled documents: a cutoff is certified
while an exact binomial test shows that it rejects at most the allowed share of
good documents. Testing in a fixed order needs no correction within a rule; the
error level is divided over all rules and strata. Of the certified cutoffs, the one
that best separates bad from good documents is used; without any, the rule rests.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.staging import staged

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

# Symbols a word, and shares of words and lines that repeat, with the cutoffs to try from the mildest on.
RULES = {
    "symbols": (0.8, 0.6, 0.4, 0.3, 0.2, 0.1),
    "repeated_words": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2),
    "repeated_lines": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
}
MAX_FALSE_REJECTION = 0.05  # of a stratum's good documents, over all rules together
ERROR_LEVEL = 0.05  # chance that any certified cutoff of any stratum exceeds its limit
GOOD_PER_BAD = 20  # bad documents that one lost good document must bring


def count_text(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows, lines.

    Only lines with a word count.
    """
    raw = (text or "").encode("utf-8")
    words = raw.split()
    chars = len(text or "") - sum(raw.count(c) for c in SPACES)
    symbols = sum(raw.count(c) for c in SYMBOLS)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = 0  # words before this position are counted
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines)


def text_counts(text: Column) -> Column:
    """The counts of :func:`count_text` as a struct; a null text counts as empty."""

    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])

    return F.pandas_udf(count, COUNTS)(text)


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))


def defects() -> dict[str, Column]:
    words, lines = (F.greatest(F.col(f"counts.{c}"), F.lit(1)) for c in ("n_words", "n_lines"))
    return {"symbols": F.col("counts.n_symbols") / words,
            "repeated_words": F.col("counts.n_repeat_words") / words,
            "repeated_lines": F.col("counts.n_dup_lines") / lines}


def at_most(rejected: int, good: int, share: float) -> float:
    """Chance of ``rejected`` or fewer of ``good`` documents if the true share were ``share``."""
    if good == 0:
        return 1.0
    k = np.arange(rejected + 1)
    log_ways = math.lgamma(good + 1) - np.array([math.lgamma(i + 1) + math.lgamma(good - i + 1) for i in k])
    return float(min(1.0, np.exp(log_ways + k * math.log(share) + (good - k) * math.log1p(-share)).sum()))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error_level: float = ERROR_LEVEL) -> dict[tuple[str | None, str], float]:
    """The cutoff per (stratum, rule), from all labelled documents that pass the base rules.

    ``measured`` has doc_id, stratum and counts; ``labels`` has doc_id and quality,
    1 for good. Only one row per stratum comes to the driver.
    """
    known = (measured.filter(~base_failed())
             .join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id"))
    good = F.col("quality") == 1
    beyond = [F.count_if(which & (value >= cutoff)).alias(f"{name}_{i}_{kind}")
              for name, value in defects().items() for i, cutoff in enumerate(RULES[name])
              for kind, which in (("good", good), ("bad", ~good))]
    strata = known.groupBy("stratum").agg(F.count_if(good).alias("good"), *beyond).collect()
    level = error_level / max(1, len(strata) * len(RULES))
    chosen = {}
    for row in strata:
        for name, cutoffs in RULES.items():
            best = 0
            for i, cutoff in enumerate(cutoffs):
                lost, caught = row[f"{name}_{i}_good"], row[f"{name}_{i}_bad"]
                if at_most(lost, row["good"], max_false_rejection / len(RULES)) > level:
                    break
                if caught - GOOD_PER_BAD * lost > best:
                    best = caught - GOOD_PER_BAD * lost
                    chosen[row["stratum"], name] = cutoff
    return chosen


def passes(cutoffs: dict[tuple[str | None, str], float]) -> Column:
    """True unless a base rule or a certified cutoff of the row's stratum rejects it."""
    rejected = base_failed()
    for name, value in defects().items():
        for (stratum, rule), cutoff in sorted(cutoffs.items(), key=str):
            if rule == name:
                rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (value >= cutoff))
    return ~rejected


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, the text counts, base_failed and kept.

    Null texts count as empty and so fail. A null language is a stratum of its own.
    Documents without a label are judged by the cutoffs of their stratum.
    """
    measured = staged(docs.select("doc_id", F.col("lang").alias("stratum"), text_counts(F.col("text")).alias("counts")),
                      "text-counts")
    cutoffs = choose_cutoffs(measured, labels)
    return measured.select("doc_id", "counts.*", base_failed().alias("base_failed"), passes(cutoffs).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    def measure(*more: Column) -> DataFrame:
        return docs.select("doc_id", F.col("lang").alias("stratum"), *more, text_counts(F.col("text")).alias("counts"))

    # Texts are counted twice, which is cheaper than to shuffle them or keep them beside their counts.
    cutoffs = choose_cutoffs(staged(measure(), "text-counts"), labels)
    return measure(F.struct("*").alias("doc")).filter(passes(cutoffs)).select("doc.*")
