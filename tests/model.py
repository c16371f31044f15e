"""A small single-process model of the reconciliation, used only to check the Spark jobs.

It follows the written rules directly with pandas and the standard library's
``difflib``: no similarity bounds, no pruning, every pair scored.
"""

from __future__ import annotations

import difflib
import math
import re

import numpy as np
import pandas as pd

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DEAL = re.compile(r"([0-9]+)\+([0-9]+)")


def clean(s):
    return None if s is None else s.strip().upper()


def number(s):
    if s is None:
        return 0.0
    t = s.strip()
    if not NUMBER.fullmatch(t):
        return 0.0
    v = float(t)
    return v + 0.0 if math.isfinite(v) else 0.0


def deal(s):
    if s is None:
        return 1, 0
    m = DEAL.fullmatch(s.strip())
    if not m:
        return 1, 0
    p, f = int(m.group(1)), int(m.group(2))
    if p <= 0 or p >= 2**63 or f >= 2**63:
        return 1, 0
    return p, f


def r4(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(np.rint(x * 1e4) / 1e4) + 0.0


def current_lines(lines: pd.DataFrame, loads: pd.DataFrame) -> pd.DataFrame:
    latest = loads.sort_values(["source_file", "loaded_at", "load_id"]).groupby("source_file").tail(1)
    cur = lines[lines["load_id"].isin(set(latest["load_id"]))]
    return cur.drop_duplicates("line_id")


def resolve(sales_names, cost_names, cutoff=0.75):
    cost_set = set(cost_names)
    out = {}
    for s in sales_names:
        if s is None:
            out[s] = (None, "unmatched", None, None)
        elif s in cost_set:
            out[s] = (s, "exact", 1.0, "100%")
        else:
            m = difflib.get_close_matches(s, sorted(cost_set), n=1, cutoff=cutoff)
            if m:
                shown = difflib.SequenceMatcher(None, s, m[0]).ratio()
                score = difflib.SequenceMatcher(None, m[0], s).ratio()
                out[s] = (m[0], "fuzzy", score, f"{shown:.0%}")
            else:
                out[s] = (None, "unmatched", None, None)
    return out


def detail(cost_raw: pd.DataFrame, sales_raw: pd.DataFrame):
    cost = pd.DataFrame({
        "cost_row_id": cost_raw["cost_row_id"],
        "product_name": [clean(x) for x in cost_raw["product_name"]],
        "purchase_price": [number(x) for x in cost_raw["purchase_price"]],
        "deal": [deal(x) for x in cost_raw["purchase_deal"]],
    })
    sales = pd.DataFrame({
        "line_id": sales_raw["line_id"],
        "party_name": sales_raw["party_name"],
        "clean": [clean(x) for x in sales_raw["product_name"]],
        "quantity": [number(x) for x in sales_raw["quantity"]],
        "free_qty": [number(x) for x in sales_raw["free_qty"]],
        "selling_price": [number(x) for x in sales_raw["selling_price"]],
    })
    res = resolve(set(sales["clean"]), [n for n in cost["product_name"] if n is not None])
    sales["product_name"] = [res[c][0] if res[c][0] is not None else c for c in sales["clean"]]
    by_name = {}
    for row in cost.itertuples(index=False):
        if row.product_name is not None:
            by_name.setdefault(row.product_name, []).append(row)
    rows = []
    for s in sales.itertuples(index=False):
        if res[s.clean][1] == "unmatched":
            continue
        for c in by_name.get(s.product_name, []):
            paid, free = c.deal
            ec = (c.purchase_price * paid) / (paid + free)
            ect = ec * 1.05
            q = float(math.trunc(s.quantity))
            if s.free_qty == 0 or q == 0:
                esp = s.selling_price
            elif q + s.free_qty == 0:
                esp = None
            else:
                esp = (s.selling_price * q) / (q + s.free_qty)
            espt = None if esp is None else esp * 1.05
            req = ect * 1.10
            if espt is None:
                adj = tot = None
                strips = 0.0
            else:
                adj = max(req - espt, 0.0)
                tot = adj * s.quantity
                strips = tot / ec if (ec > 0 and tot > 0) else 0.0
            rows.append((s.line_id, c.cost_row_id, s.party_name, s.product_name, s.quantity, s.free_qty,
                         s.selling_price, r4(ec), r4(ect), r4(esp), r4(espt), r4(req), r4(adj), r4(tot),
                         r4(strips)))
    cols = ["line_id", "cost_row_id", "party_name", "product_name", "quantity", "free_qty", "selling_price",
            "ec", "ec_with_tax", "esp", "esp_with_tax", "required_sp", "adj_per_unit", "total_adjustment",
            "adj_qty_strips"]
    return pd.DataFrame(rows, columns=cols), res
