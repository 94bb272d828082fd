"""shoptally: retail point-of-sale analytics on Spark.

Reports revenue and profit net of refunds by local business day, product,
category and branch; answers catalog, stock and sales-history queries;
processes checkout, return, stock and master-data requests in bulk; keeps an
inventory ledger with moving weighted-average cost in batch or as a stream;
and validates and repairs the underlying tables.

Every operation is a function over DataFrames built on Spark SQL and
Structured Streaming.
"""

from shoptally.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
