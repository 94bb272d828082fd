"""Writing job outputs: appended facts, new snapshots and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

FACT_TABLES = {"receipts", "receipt_lines", "refunds", "refund_lines", "stock_movements", "stock_transfers",
               "movements", "transfers"}


def write_tables(frames: dict[str, DataFrame], path: str, partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each named DataFrame under ``path/name``.

    Fact tables (sales, refunds, movements, transfers) are appended, so a run
    adds rows next to earlier runs'; snapshot tables are replaced. Columns in
    ``partition_by`` name the partition columns per table. Returns the paths.
    """
    out = {}
    for name, df in frames.items():
        target = f"{path}/{name}"
        writer = df.write.mode("append" if name in FACT_TABLES else "overwrite")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(target)
        out[name] = target
    return out
