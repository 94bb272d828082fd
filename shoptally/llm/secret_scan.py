"""Secret scans that open only the texts a trigram index cannot rule out.

Each rule's regular expression yields the trigrams that every match must contain, as
alternatives of sets. An inverted index lists the documents of each trigram; a
document is a candidate for a rule if it is on all lists of one alternative.
Candidates are verified with the expression itself. Rules without a mandatory
trigram scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.staging import staged

MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]+", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every match holds entirely; None if there is no such set."""
    ends = _follow(_parser.parse(pattern), {(frozenset(), "")})
    sets = {grams for grams, _ in ends}
    return None if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def _follow(tokens, states: set) -> set:
    """Extend each (trigrams so far, last two characters) by what the tokens must match."""
    for kind, value in tokens:
        if kind is sre.LITERAL:
            states = _append(states, chr(value))
        elif kind is sre.IN and len(value) <= 4 and all(k is sre.LITERAL for k, _ in value):
            states = set().union(*(_append(states, chr(c)) for _, c in value))
        elif kind is sre.BRANCH:
            states = set().union(*(_follow(branch, states) for branch in value[1]))
        elif kind is sre.SUBPATTERN:
            states = _follow(value[-1], states)
        elif kind is sre.MAX_REPEAT:
            least, most, repeated = value
            if (least, most) == (0, 1):
                states = states | _follow(repeated, states)
            else:
                for _ in range(min(least, 3)):
                    states = _follow(repeated, states)
                if most > min(least, 3):
                    states = {(grams, "") for grams, _ in states}
        elif kind is not sre.AT:
            states = {(grams, "") for grams, _ in states}
        states = {(g, t) for g, t in states if not any(o < g and u == t for o, u in states)}
        if len(states) > MAX_ALTERNATIVES:
            states = {(frozenset.intersection(*(g for g, _ in states)), "")}
    return states


def _append(states: set, char: str) -> set:
    return {(grams | {tail + char.lower()} if len(tail) == 2 else grams, (tail + char.lower())[-2:])
            for grams, tail in states}


def trigram_index(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: one row of gram and doc_id per document that holds it."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in grams]))
    return staged(folded.select("doc_id", F.explode(held).alias("gram")), "trigrams")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """The kinds that each document may hold, by intersecting the lists of each alternative."""
    spark = index.sparkSession
    wanted = spark.createDataFrame([(gram, kind, i, len(grams)) for kind, query in queries.items()
                                    for i, grams in enumerate(query) for gram in sorted(grams)],
                                   "gram string, kind string, alternative int, needed int")
    return (index.distinct().join(F.broadcast(wanted), "gram").groupBy("doc_id", "kind", "alternative", "needed").count()
            .filter(F.col("count") == F.col("needed")).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


MATCHES_A_PART = 500


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is named there."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _spans(text: Column, order: int, rule: Rule) -> Column:
    """Start, rule number and end of each match. The text between matches gives their places.

    Places are summed up in parts of a few hundred matches, each from 0 and then moved
    by the length of the parts before it, so that work does not grow with the square
    of the number of matches.
    """
    pattern = F.lit(rule.pattern)
    cut = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                       F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    kind = "array<struct<start:int,rule:int,end:int>>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"))).cast(kind)
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.min_length, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def parts(matches: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(MATCHES_A_PART))
        return F.transform(starts, lambda i: F.aggregate(F.slice(matches, i, MATCHES_A_PART), none, add))

    def joined(summed: Column) -> Column:
        ends = F.aggregate(summed, F.array(F.lit(0)), lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + part["at"])))
        moved = F.transform(F.arrays_zip(summed.alias("part"), F.slice(ends, 1, F.size(summed)).alias("by")), lambda p: F.transform(
            p["part"]["spans"], lambda s: F.struct((s["start"] + p["by"]).alias("start"), s["rule"].alias("rule"),
                                                   (s["end"] + p["by"]).alias("end"))))
        return F.flatten(moved)

    return _once(_once(cut, parts), joined)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and spans, each with start, end (exclusive) and rule number.

    Places count characters; spans are sorted by start, then rule. A null text has
    none. Rows that share a doc_id share candidates, but each is verified by itself.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    index = trigram_index(docs, sorted({g for query in indexed.values() for grams in query for g in grams}))
    possible = staged(candidates(index, indexed).withColumnRenamed("doc_id", "_id"), "candidates")
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        open_text = F.array_contains("kinds", rule.kind) if rule.kind in indexed else text.rlike(rule.pattern)
        found.append(F.when(open_text, _spans(text, order, rule)).otherwise(none))
    return (docs.select("doc_id", "text").join(possible, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", F.array_sort(F.concat(*found)).alias("spans")))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of assignments, access keys and hex strings, a digest of those
    spans, and all spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(rule.kind) for rule in RULES])
    count = lambda order: F.size(F.filter("spans", lambda s: s["rule"] == order)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["rule"] < 3)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
