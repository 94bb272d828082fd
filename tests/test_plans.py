"""Plan checks: read queries stay on the JVM and their time filters reach the scan."""

from __future__ import annotations

import pytest

from shoptally import jobs
from tests.conftest import data_dir

READ_QUERIES = ["daily_summary", "revenue_by_period", "top_products", "profit_summary", "profit_trend",
                "profit_by_branch", "branch_comparison", "inventory_list", "variants_with_stock", "sales_history",
                "returnable_items", "cash_drawer_reconciliation", "resolve_barcodes", "search_products"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_QUERIES)
def test_no_python_in_read_queries(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["daily_summary", "revenue_by_period", "profit_summary", "date_range_daily"])
def test_time_filters_reach_the_scan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in plan
