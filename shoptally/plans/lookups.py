"""Till lookups answered in bulk: barcode scans and product searches.

Scans and searches come from the request log. A cashier always looks up at
their own staff branch; other roles use the branch named in the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.text import trim_space
from shoptally.operators.dedupe import latest_per_key
from shoptally.operators.topk import top_k_per_group
from shoptally.plans.catalog import active_stock, live_variants
from shoptally.session import staged
from shoptally.sources.requests import request_log, typed_requests
from shoptally.sources.tables import Tables

CASHIER = 3
SEARCH_LIMIT = 50


def acting_users(t: Tables) -> DataFrame:
    return t.staff.select(F.col("id").alias("user_id"), F.col("role_id").alias("user_role"),
                          F.col("branch_id").alias("user_branch"))


def lookup_branch(body_branch: Column) -> Column:
    """The branch a lookup runs at: a cashier's own branch, else the body's."""
    return F.when(F.col("user_role") == F.lit(CASHIER), F.col("user_branch")).otherwise(body_branch)


def resolve_barcodes(t: Tables) -> DataFrame:
    """Resolve every scan request to a live variant, its price and its stock at
    the scanning branch.

    status is 'invalid' (body not an object with a text barcode), 'not_found'
    or 'found'. The barcode is compared exactly after trimming white space.
    Stock comes from the variant's row at that branch whatever its flag (the
    highest id when repeated), or without a branch from its lowest-branch row.
    """
    scans = (typed_requests(request_log(t, ["scan"]), "scan")
             .join(acting_users(t), "user_id", "left")
             .select("seq", (F.col("is_object") & F.col("b_barcode").isNotNull()).alias("valid"),
                     trim_space(F.col("b_barcode")).alias("code"), lookup_branch(F.col("b_branch_id")).alias("at")))
    live = live_variants(t).filter(F.col("barcode").isNotNull())
    by_code = (live.groupBy("barcode")
               .agg(F.min_by(F.struct("variant_id", "product_id", "product_name", "sku", "size", "color", "price"),
                             F.col("variant_id")).alias("_v"))
               .select(F.col("barcode").alias("code"), "_v.*"))
    inv = latest_per_key(t.inventory.select("id", "variant_id", "branch_id", "stock_qty"),
                         ["variant_id", "branch_id"], [F.col("id")], keep_null_keys=False)
    at_branch = inv.select("variant_id", F.col("branch_id").alias("at"), F.col("stock_qty").alias("_q_at"))
    lowest = (inv.groupBy("variant_id").agg(F.min_by("stock_qty", F.col("branch_id")).alias("_q_low")))
    found = (scans.filter("valid").join(by_code, "code")
             .join(at_branch, ["variant_id", "at"], "left")
             .join(lowest, "variant_id", "left")
             .withColumn("stock_qty", F.when(F.col("at").isNotNull(), F.coalesce("_q_at", F.lit(0)))
                         .otherwise(F.coalesce("_q_low", F.lit(0))).cast("int")))
    cols = ["product_id", "product_name", "variant_id", "sku", "size", "color", "code", "price", "stock_qty"]
    return (scans.select("seq", "valid").join(found.select("seq", *cols), "seq", "left")
            .select("seq", F.when(~F.col("valid"), F.lit("invalid")).when(F.col("variant_id").isNull(),
                                                                          F.lit("not_found"))
                    .otherwise(F.lit("found")).alias("status"),
                    "product_id", F.col("product_name").alias("name"), "variant_id", "sku", "size", "color",
                    F.col("code").alias("barcode"), "price", "stock_qty"))


def _grams(text: Column) -> Column:
    """The empty text, all characters and all two-character runs of a text (NULL counts as empty)."""
    text = F.coalesce(text, F.lit(""))
    n = F.length(text)

    def runs(size: int) -> Column:
        return F.when(n >= size, F.transform(F.sequence(F.lit(1), n - (size - 1)), lambda i: F.substr(text, i, F.lit(size)))) \
            .otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(F.array(F.lit("")), runs(1), runs(2)))


def _like_pattern(q: Column) -> Column:
    """``%q%`` with a backslash in ``q`` taken literally; % and _ stay wildcards."""
    return F.concat(F.lit("%"), F.regexp_replace(q, r"\\", r"\\\\"), F.lit("%"))


def matching_variants(searches: DataFrame, variants: DataFrame) -> DataFrame:
    """(q, variant_id) for each different search text ``q`` and each variant whose
    name, SKU or barcode contains it, ignoring case, with % and _ as wildcards.

    An n-gram index join: a match must contain every run of the pattern's
    literal characters, so each text joins, on its rarest such character or pair
    of characters, only the variants holding it, and the pattern test runs on
    those. A text of wildcards alone joins on the empty run, which all hold.
    """
    texts = variants.select("variant_id", F.lower("product_name").alias("t1"), F.lower("sku").alias("t2"),
                            F.lower("barcode").alias("t3"))
    index = texts.select("*", F.explode(F.array_distinct(F.concat(*[_grams(F.col(c)) for c in ("t1", "t2", "t3")]))).alias("gram"))
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    asked = searches.select("q").distinct()
    literal = F.filter(_grams(F.lower("q")), lambda g: ~g.rlike(r"[%_\\]"))
    keyed = (asked.select("q", F.explode(literal).alias("gram")).join(freq, "gram", "left")
             .groupBy("q").agg(F.min_by("gram", F.struct(F.coalesce("_df", F.lit(0)), F.col("gram"))).alias("gram"))
             .withColumn("lit", F.lower("q")).withColumn("pat", _like_pattern(F.col("lit")))
             .withColumn("wild", F.col("lit").rlike(r"[%_]")))

    def found(text: str):
        # Texts without wildcards need no pattern: a plain substring test.
        return F.coalesce(F.when(F.col("wild"), F.like(F.col(text), F.col("pat")))
                          .otherwise(F.col(text).contains(F.col("lit"))), F.lit(False))
    return keyed.join(index, "gram").filter(found("t1") | found("t2") | found("t3")).select("q", "variant_id")


HEAD_VARIANTS = 10_000  # of the catalog, by name, in which common texts find all their answers


def search_products(t: Tables, limit: int = SEARCH_LIMIT, head: int = HEAD_VARIANTS) -> DataFrame:
    """Answer every product search request with its first matching live variants.

    Texts under two characters after trimming give no rows; matching uses the
    untrimmed text. With a branch, each active stock row there gives a row;
    without, each active stock row anywhere does, and an unstocked variant
    appears once. Ranked by product name, variant id and stock row id (NULLs
    first), ``rank`` 1..limit.

    Tills repeat their searches, so each different text and branch is answered
    once and the answer is joined to its requests. A text that matches much of a
    large catalog has its answer among the first ``head`` variants by name; only texts
    without ``limit`` rows there are looked up in all of it, and those match few.
    """
    reqs = (typed_requests(request_log(t, ["search"]), "search")
            .join(acting_users(t), "user_id", "left")
            .select("seq", F.lower("b_q").alias("q"), lookup_branch(F.col("b_branch_id")).alias("at"))
            .filter(F.length(trim_space(F.col("q"))) >= 2))
    live = live_variants(t)
    questions = reqs.select("q", "at").distinct()
    if live.limit(head + 1).count() <= head:
        answers = _answers(t, questions, live, limit)
    else:
        first = staged(_answers(t, questions, live.orderBy("product_name", "variant_id").limit(head), limit), "answers")
        full = first.filter(F.col("rank") == limit).select(F.col("q").alias("_q"), F.col("at").alias("_at"))
        same = (F.col("q") == F.col("_q")) & F.col("at").eqNullSafe(F.col("_at"))
        answers = first.join(full, same, "left_semi").unionByName(_answers(t, questions.join(full, same, "left_anti"), live, limit))
    answers = answers.withColumnsRenamed({"q": "_q", "at": "_at"})
    return (reqs.join(answers, (F.col("q") == F.col("_q")) & F.col("at").eqNullSafe(F.col("_at")))
            .select("seq", F.col("rank").cast("int"), "product_id", F.col("product_name").alias("name"),
                    "variant_id", "sku", "barcode", "price",
                    F.coalesce("stock_qty", F.lit(0)).cast("int").alias("stock_qty"),
                    F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock"),
                    F.col("inventory_id").isNotNull().alias("is_active_here")))


def _answers(t: Tables, questions: DataFrame, live: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` rows for each question (text ``q``, branch ``at`` or null) among the ``live`` variants."""
    stock = active_stock(t).select(F.col("id").alias("inventory_id"), "variant_id", "branch_id", "stock_qty")
    # Rows rank by product name and variant first, so only a question's first `limit`
    # variants that yield a row can reach its first `limit` rows: cut there before
    # pairing variants with their stock rows.
    stocked = stock.select("variant_id", F.col("branch_id").alias("at"), F.lit(True).alias("_here")).distinct()
    cand = (matching_variants(questions, live).join(questions, "q")
            .join(stocked, ["variant_id", "at"], "left").filter(F.col("at").isNull() | F.col("_here"))
            .join(live.select("variant_id", "product_name"), "variant_id"))
    by_name = [F.asc("product_name"), F.asc("variant_id")]
    first = top_k_per_group(cand, ["q", "at"], by_name, limit, "_vr").select("q", "at", F.col("variant_id").alias("_v"))
    totals = stock.groupBy("variant_id").agg(F.sum(F.coalesce("stock_qty", F.lit(0))).alias("total_stock"))
    rows = (first.join(stock, (F.col("_v") == F.col("variant_id")) & (F.col("at").isNull() | (F.col("at") == F.col("branch_id"))), "left")
            .select("q", "at", F.col("_v").alias("variant_id"), "inventory_id", "stock_qty")
            .join(live, "variant_id").join(totals, "variant_id", "left"))
    return top_k_per_group(rows, ["q", "at"], [*by_name, F.asc_nulls_first("inventory_id")], limit)
