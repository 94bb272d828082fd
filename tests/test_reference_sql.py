"""Each query with reference SQL returns what that SQL returns on DuckDB."""

from __future__ import annotations

import pytest

from shoptally import jobs
from shoptally.plans.oracle import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, duck, name):
    actual = getattr(jobs, name)(spark, data_dir()).toPandas()
    expected = duck.execute(reference_sql(name)).fetchdf()
    assert list(actual.columns) == [c for c in expected.columns]
    assert_same_rows(actual, expected)
