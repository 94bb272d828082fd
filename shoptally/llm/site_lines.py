"""Lines that a site repeats on its pages: menus, notices and footers.

A line's frequency is the share of its host's pages that hold it. Lines above the
boilerplate ratio are dropped from that host's pages.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.plain_text import html_to_text
from shoptally.llm.staging import staged

MAX_RATIO = 0.1
LARGE_HOSTS = 1_000  # hosts with this fraction of all pages; there are no more than so many
MIN_PAGES = 2  # a line on one page alone repeats nothing, however small the site


def drop_site_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per page: page_id, host, n_lines, n_dropped and text (the lines that stay).

    Rows are pages of their own even if they repeat. Without a host in its URL, a
    page keeps all lines; a null page has none.
    """

    def lines_of(html: pd.Series) -> pd.Series:
        return html.map(lambda page: html_to_text(page).split("\n"))

    # A site's boilerplate has at most (lines a page / ratio) distinct lines, so it fits one row.
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = staged(pages.select("page_id", F.when(host != "", host).alias("host"),
                               F.filter(F.pandas_udf(lines_of, "array<string>")("html"), lambda x: x != "").alias("lines")),
                  "page-lines")
    known = rows.filter("host is not null")
    totals = known.groupBy("host").agg(F.count(F.lit(1)).alias("_pages"))
    counts = (known.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("_line"))
              .groupBy("host", "_line").agg(F.count(F.lit(1)).alias("_on")).filter(F.col("_on") >= min_pages))
    repeated = (counts.join(totals, "host").filter(F.col("_on") > max_ratio * F.col("_pages"))
                .groupBy("host").agg(F.collect_list("_line").alias("_repeated")))
    hosts = totals.join(repeated, "host", "left").withColumn("_repeated", F.coalesce("_repeated", F.array().cast("array<bigint>")))
    # Pages of large hosts stay where they are; only those of small hosts are shuffled by host.
    large = hosts.filter(F.col("_pages") * LARGE_HOSTS >= (totals.agg(F.sum("_pages")).first()[0] or 0)).drop("_pages")
    looked_up = rows.join(F.broadcast(large), "host", "left")
    settled = F.col("host").isNull() | F.col("_repeated").isNotNull()
    marked = looked_up.filter(settled).unionByName(
        looked_up.filter(~settled).drop("_repeated").join(hosts.drop("_pages"), "host", "left"))
    kept = F.when(F.col("_repeated").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("_repeated", F.xxhash64(x))))
    return marked.withColumn("_kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("_kept")).alias("n_dropped"),
        F.array_join("_kept", "\n").alias("text"))
