"""Brute-force model of the order batch job: batches taken one at a time
in arrival order, each checked with plain pandas against the state that the
batches applied before it left."""
import pandas as pd
STATUSES = {"Pending", "Shipped", "Delivered", "Cancelled"}

def simulate_folder(folder):
    tables = {t: pd.read_parquet(f"{folder}/{t}.parquet")
              for t in ("order_intake", "line_intake", "purchases", "purchase_lines", "products", "buyers")}
    return simulate(**tables)


def simulate(order_intake, line_intake, purchases, purchase_lines, products, buyers):
    oi, li, pur, pl, prod, buy = order_intake, line_intake, purchases, purchase_lines, products, buyers
    customers = set(buy.customer_id.dropna())
    order_ids = set(pur.order_id.dropna()); item_ids = set(pl.item_id.dropna())
    stock = dict(zip(prod.product_id, prod.stock_qty.astype("int64")))
    first = pd.concat([oi[["batch_id","received_at"]], li[["batch_id","received_at"]]]).groupby("batch_id").received_at.min()
    order = sorted(first.index, key=lambda b: (first[b], b))
    og = {b: g for b, g in oi.groupby("batch_id")}; lg = {b: g for b, g in li.groupby("batch_id")}
    out, viol = [], []
    for b in order:
        o = og.get(b, oi.iloc[0:0]); l = lg.get(b, li.iloc[0:0])
        v = {}
        def add(rule, n):
            if n: v[rule] = v.get(rule, 0) + int(n)
        add("order_not_null", o[["order_id","customer_id","order_date","status","total_amount"]].isna().any(axis=1).sum())
        add("customer", (o.customer_id.notna() & ~o.customer_id.isin(customers)).sum())
        add("status", (o.status.notna() & ~o.status.isin(STATUSES)).sum())
        add("total", (o.total_amount.notna() & (o.total_amount < 0)).sum())
        cnt = o.order_id.value_counts()
        add("order_key", (o.order_id.notna() & (o.order_id.isin(order_ids) | o.order_id.map(cnt).gt(1))).sum())
        add("line_not_null", l[["item_id","order_id","product_id","quantity","unit_price"]].isna().any(axis=1).sum())
        icnt = l.item_id.value_counts()
        add("line_key", (l.item_id.notna() & (l.item_id.isin(item_ids) | l.item_id.map(icnt).gt(1))).sum())
        batch_orders = set(o.order_id.dropna())
        add("line_order", (l.order_id.notna() & ~l.order_id.isin(order_ids) & ~l.order_id.isin(batch_orders)).sum())
        add("product", (l.product_id.notna() & ~l.product_id.isin(stock.keys())).sum())
        add("quantity", (l.quantity.notna() & (l.quantity <= 0)).sum())
        add("price", (l.unit_price.notna() & (l.unit_price <= 0)).sum())
        add("discount", (l.discount_pct.notna() & ((l.discount_pct < 0) | (l.discount_pct > 100))).sum())
        known = l[l.product_id.isin(stock.keys()) & l.quantity.notna()]
        dem = known.groupby("product_id").quantity.sum()
        add("stock", sum(1 for p, q in dem.items() if stock[p] - q < 0))
        applied = not v
        if applied:
            order_ids |= set(o.order_id); item_ids |= set(l.item_id)
            for p, q in dem.items(): stock[p] -= int(q)
        out.append((b, applied, len(o) if applied else 0, len(l) if applied else 0, int(l.quantity.sum()) if applied else 0))
        for r, n in v.items(): viol.append((b, r, n))
    return out, viol, stock
