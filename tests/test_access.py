"""Row scoping under every policy."""

from __future__ import annotations

import pytest

from shoptally.plans.access import POLICIES, access_review, scope_rows
from tests.builders import tables


@pytest.mark.parametrize("policy", POLICIES)
def test_reviews_count_what_scoping_shows(spark, policy):
    people = [(1, 1, None), (2, 2, 1), (3, 3, 2), (4, 3, None), (5, 4, 1), (6, None, 1), (7, 2, 9)]
    branches = [1, 1, 2, None]
    t = tables(spark, staff=[{"id": i, "username": f"u{i}", "role_id": r, "branch_id": b} for i, r, b in people],
               **{name: [{"id": i, "branch_id": b} for i, b in enumerate(branches)] for name in {table for table, *_ in POLICIES.values()}})
    review = {r["staff_id"]: (r["scope"], r["visible_rows"]) for r in access_review(t).filter(f"policy = '{policy}'").collect()}
    table, *scopes = POLICIES[policy]
    for i, role, branch in people:
        scope = scopes[role - 1] if role in (1, 2, 3) else "none"
        seen = {"all": 4, "own": branches.count(branch) if branch else 0, "none": 0}[scope]
        assert review[i] == (scope, seen)
        assert scope_rows(t.table(table), policy, role, branch).count() == seen
