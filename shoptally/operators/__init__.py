"""Reusable relational operators: deduplication, per-group top-k, dense numbering
and running sums that split hot keys."""
