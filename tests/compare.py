"""Order-insensitive comparison of query results, with nested values canonicalised."""

from __future__ import annotations

import datetime
import decimal
import json
import numbers

import numpy as np
import pandas as pd


def canon(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return {k: canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return [canon(x) for x in v]
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(" ").replace(" 00:00:00", "")
    if isinstance(v, (decimal.Decimal, numbers.Number)):
        return f"{float(v):.4f}"
    return str(v)[:26].replace(" 00:00:00", "")


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [json.dumps(canon(v), sort_keys=True) for v in df[c]] for c in df.columns})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = expected[list(actual.columns)]
    a, b = normalise(actual), normalise(expected)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"].head(20)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differing rows:\n{diff.to_string()}")
