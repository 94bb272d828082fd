"""Small table bundles built from rows written in the tests."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from shoptally.sources.schemas import SCHEMAS
from shoptally.sources.tables import Tables


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def tables(spark, **rows) -> Tables:
    """A bundle where each named table holds the given rows (dicts) and every
    other table is empty, all with the declared schemas."""
    frames = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        ordered = [tuple(r.get(f.name) for f in schema.fields) for r in data]
        frames[name] = spark.createDataFrame(ordered, schema)
    return Tables(spark, None, frames)
