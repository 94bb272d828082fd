"""A plain serial checkout over the sample tables, one request at a time, for comparison."""
import json, sys
from decimal import Decimal, ROUND_HALF_UP
import pandas as pd

def run(root):
    rd = lambda n: pd.read_parquet(f"{root}/{n}.parquet")
    req = rd("pos_requests").drop_duplicates("seq")
    req = req[req.kind == "checkout"].sort_values("seq")
    staff = rd("staff").set_index("id")
    pv = rd("product_variants"); pr = rd("products").set_index("id")
    act = pv[pv.is_active == True].sort_values("id")
    price = {}
    for r in act.itertuples():
        if r.sku in price: continue
        bp = pr.base_price.get(r.product_id) if r.product_id in pr.index else None
        p = r.variant_price if r.variant_price is not None and not pd.isna(r.variant_price) else bp
        price[r.sku] = (r.id, p)
    disc = rd("discounts"); disc = disc[disc.is_active == True].set_index("id")
    inv = rd("inventory").dropna(subset=["variant_id", "branch_id"]).sort_values("id")
    stock = {}
    for r in inv.itertuples():
        stock[(int(r.variant_id), int(r.branch_id))] = 0 if pd.isna(r.stock_qty) else int(r.stock_qty)
    out = {}
    q2 = Decimal("0.01")
    for r in req.itertuples():
        def rej(reason): out[r.seq] = reason
        try:
            b = json.loads(r.body)
        except Exception:
            rej("malformed"); continue
        if not isinstance(b, dict): rej("malformed"); continue
        u = staff.loc[r.user_id] if r.user_id in staff.index else None
        if u is None or u.role_id != 3: rej("forbidden"); continue
        cart = b.get("cart")
        if not cart: rej("empty_cart"); continue
        if b.get("branch_id") is None or pd.isna(u.branch_id): rej("no_branch"); continue
        branch = int(u.branch_id)
        ok = all(isinstance(l, dict) and isinstance(l.get("sku"), str) and type(l.get("quantity")) is int and 1 <= l["quantity"] <= 9999 for l in cart)
        if not ok: rej("bad_line"); continue
        m = b.get("payment_method")
        if m is not None and m not in ("cash", "card"): rej("bad_method"); continue
        if any(l["sku"] not in price for l in cart): rej("unknown_sku"); continue
        sub = sum(Decimal(str(price[l["sku"]][1])) * l["quantity"] for l in cart)
        did = b.get("discount_id")
        d = Decimal(0)
        if did is not None:
            if did not in disc.index: rej("bad_discount"); continue
            dr = disc.loc[did]
            mn = Decimal(str(dr.min_amount)) if dr.min_amount is not None and not pd.isna(dr.min_amount) else Decimal(0)
            if sub < mn: rej("below_minimum"); continue
            v = Decimal(str(dr.value))
            d = sub * v / 100 if dr.type == "percentage" else min(v, sub)
        total = max(Decimal(0), sub - d)
        t = b.get("amount_tendered")
        tender = Decimal(str(t)) if t not in (None, 0) else total
        if m == "cash" and tender < total: rej("short_tender"); continue
        need = {}
        for l in cart:
            k = (price[l["sku"]][0], branch); need[k] = need.get(k, 0) + l["quantity"]
        if any(stock.get(k, 0) < q for k, q in need.items()): rej("insufficient_stock"); continue
        for k, q in need.items(): stock[k] = stock.get(k, 0) - q
        out[r.seq] = None
    return out

