"""Reference SQL kept beside the queries, for checking them on DuckDB.

Each ``sql/NAME.sql`` states, over views named like the tables, what query
NAME returns with the standard year-end parameters.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("shoptally.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("shoptally.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
