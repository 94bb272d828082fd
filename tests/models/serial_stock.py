"""A plain serial replay of the stock requests in the sample log, one request at a time."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd


def blend(q, a, n, c):
    if c is None:
        return a
    if a is None or q <= 0:
        return c
    num, den = q * a + n * c, q + n
    return (2 * num + den) // (2 * den)


def run(root: str) -> dict[int, tuple]:
    log = pd.read_parquet(f"{root}/pos_requests.parquet").drop_duplicates("seq")
    log = log[log.kind.isin(["receive", "adjust", "transfer"])].sort_values("seq")
    staff = pd.read_parquet(f"{root}/staff.parquet").set_index("id")
    inv = pd.read_parquet(f"{root}/inventory.parquet").dropna(subset=["variant_id", "branch_id"]).sort_values("id")
    state = {}
    for r in inv.itertuples():
        cost = None if r.avg_cost is None or pd.isna(r.avg_cost) else int(Decimal(str(r.avg_cost)) * 100)
        state[(int(r.variant_id), int(r.branch_id))] = [0 if pd.isna(r.stock_qty) else int(r.stock_qty), cost]
    out = {}
    for r in log.itertuples():
        try:
            b = json.loads(r.body)
        except ValueError:
            out[r.seq] = ("rejected", "malformed", None, None)
            continue
        if not isinstance(b, dict):
            out[r.seq] = ("rejected", "malformed", None, None)
            continue
        u = staff.loc[r.user_id] if r.user_id in staff.index else None
        at = b.get("from_branch_id") if r.kind == "transfer" else b.get("branch_id")
        role = None if u is None else u.role_id
        ok_role = role == 1 or (role == 2 and not pd.isna(u.branch_id) and u.branch_id == at)
        if not ok_role:
            out[r.seq] = ("rejected", "forbidden", None, None)
            continue
        v = b["variant_id"]
        if r.kind == "receive":
            n, c = b["quantity"], b.get("unit_cost")
            if n <= 0 or (c is not None and c < 0):
                out[r.seq] = ("rejected", "bad_quantity", None, None)
                continue
            c = None if c is None else int(Decimal(str(c)) * 100)
            q, a = state.get((v, at), [0, None])
            state[(v, at)] = [q + n, blend(q, a, n, c)]
            out[r.seq] = ("ok", None, q + n, state[(v, at)][1])
        elif r.kind == "adjust":
            n = b["new_qty"]
            if n < 0:
                out[r.seq] = ("rejected", "bad_quantity", None, None)
                continue
            q, a = state.get((v, at), [0, None])
            state[(v, at)] = [n, a]
            out[r.seq] = ("ok", None, n, a)
        else:
            n, d = b["quantity"], b["to_branch_id"]
            if n <= 0:
                out[r.seq] = ("rejected", "bad_quantity", None, None)
                continue
            if d == at:
                out[r.seq] = ("rejected", "same_branch", None, None)
                continue
            q, a = state.get((v, at), [0, None])
            if q < n:
                out[r.seq] = ("rejected", "insufficient_stock", None, None)
                continue
            state[(v, at)] = [q - n, a]
            dq, da = state.get((v, d), [0, None])
            state[(v, d)] = [dq + n, blend(dq, da, n, a)]
            out[r.seq] = ("ok", None, dq + n, state[(v, d)][1])
    return out
