"""Which rows each staff member may see, by policy, role and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.sources.tables import Tables

ALL, OWN, NONE = "all", "own", "none"
ROLES = (1, 2, 3)  # owner, manager, cashier

# Each policy's table and how much of it the three roles see: all rows, those of their own branch, or none.
POLICIES = {
    "reports": ("receipts", ALL, OWN, NONE),
    "branch_comparison": ("receipts", ALL, NONE, NONE),
    "branch_stats": ("receipts", ALL, OWN, ALL),
    "sales_history": ("receipts", ALL, OWN, OWN),
    "receipt_lookup": ("receipts", ALL, ALL, OWN),
    "process_returns": ("receipts", NONE, NONE, OWN),
    "return_history": ("refunds", ALL, OWN, OWN),
    "stock": ("inventory", ALL, OWN, NONE),
    "stock_list": ("inventory", ALL, ALL, NONE),
    "catalog_lookup": ("inventory", ALL, ALL, OWN),
    "movements": ("stock_movements", ALL, OWN, NONE),
}


def scope_of(policy: str, role_id: int | None) -> str:
    """'all', 'own' or 'none'; a null or unknown role sees nothing."""
    return POLICIES[policy][1 + ROLES.index(role_id)] if role_id in ROLES else NONE


def scope_rows(rows: DataFrame, policy: str, role_id: int | None, branch_id: int | None) -> DataFrame:
    """The rows of any table with a branch_id that one person may see under a policy.

    The branch becomes a plain filter, which reaches the scan. Whoever is limited to a
    branch but has none sees nothing.
    """
    scope = scope_of(policy, role_id)
    if scope == ALL:
        return rows
    if scope == OWN and branch_id is not None:
        return rows.filter(F.col("branch_id") == F.lit(branch_id))
    return rows.filter(F.lit(False))


def grants(spark) -> DataFrame:
    """The policies as a table: policy, table_name, role_id and scope."""
    return spark.createDataFrame([(policy, table, role, scope) for policy, (table, *scopes) in POLICIES.items()
                                  for role, scope in zip(ROLES, scopes)],
                                 "policy string, table_name string, role_id long, scope string")


def access_review(t: Tables) -> DataFrame:
    """One row per staff member and policy: scope and the number of rows it opens to them.

    Rows are counted once per table and branch; people join the counts, never the rows.
    """
    counts = None
    for table in sorted({table for table, *_ in POLICIES.values()}):
        n = t.table(table).groupBy("branch_id").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(table))
        counts = n if counts is None else counts.unionByName(n)
    whole = counts.groupBy("table_name").agg(F.sum("n").alias("all_rows"))
    rules = grants(t.spark)
    people = t.staff.select(F.col("id").alias("staff_id"), "role_id", "branch_id")
    policies = rules.select("policy", "table_name").distinct()
    listed = people.join(F.broadcast(policies)).join(F.broadcast(rules), ["policy", "table_name", "role_id"], "left")
    scope = F.coalesce("scope", F.lit(NONE))
    visible = F.when(scope == ALL, F.coalesce("all_rows", F.lit(0))).when(scope == OWN, F.coalesce("n", F.lit(0))).otherwise(0)
    return (listed.join(whole, "table_name", "left").join(counts, ["table_name", "branch_id"], "left")
            .select("staff_id", "policy", scope.alias("scope"), visible.cast("long").alias("visible_rows")))
