"""Reports over late and repeated uploads, doubts and missing costs, against the single-process model."""

from __future__ import annotations

import os
from collections import defaultdict
from difflib import SequenceMatcher

import pandas as pd
import pytest

from shortfall.operators.nearest_names import nearest_names
from shortfall.plans import jobs
from tests import model


def _load(path, name):
    return pd.read_parquet(os.path.join(path, f"{name}.parquet")).astype(object).where(lambda d: d.notna(), None)


class Books:
    """All tables of a folder, and every line of every load priced once by the model."""

    def __init__(self, path):
        self.path = path
        self.cost, self.lines = _load(path, "cost_entries"), _load(path, "invoice_lines").drop_duplicates("line_id")
        self.loads, self.notes = _load(path, "sales_loads"), _load(path, "sent_notes")
        priced, self.resolution = model.detail(self.cost, self.lines)
        extra = self.lines[["line_id", "load_id", "invoice_no", "invoice_date"]]
        self.detail = [row for row in priced.merge(extra, on="line_id").to_dict("records")]
        self.current = self.current_at(None)

    def current_at(self, moment):
        known = [load for load in self.loads.itertuples() if moment is None or load.loaded_at <= moment]
        latest = {}
        for load in sorted(known, key=lambda load: (load.loaded_at, load.load_id)):
            latest[load.source_file] = load.load_id
        return set(latest.values())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def books(request, data_root):
    return Books(os.path.join(data_root, request.param))


def month(moment):
    return pd.Timestamp(moment).date().replace(day=1)


def tenths(x):
    """Whole ten-thousandths, 0 for an undefined amount."""
    return 0 if x is None or x != x else round(x * 1e4)


def sums(rows):
    return sum(tenths(r["total_adjustment"]) for r in rows), sum(tenths(r["adj_qty_strips"]) for r in rows)


def test_claim_development(spark, books):
    want = {}
    for closing in sorted({month(t) for t in books.loads["loaded_at"]}):
        end = pd.Timestamp(closing) + pd.offsets.MonthBegin(1) - pd.Timedelta(1, "us")
        known = books.current_at(end.tz_localize(books.loads["loaded_at"].iloc[0].tz))
        groups = defaultdict(list)
        for row in books.detail:
            if row["load_id"] in known:
                groups[month(row["invoice_date"])].append(row)
        for invoice_month in groups.keys() | {m for m, _ in want}:
            rows = groups[invoice_month]
            before = [v[2] for (m, c), v in want.items() if m == invoice_month]
            money, strips = sums(rows)
            want[invoice_month, closing] = (
                len(rows), sum(tenths(r["total_adjustment"]) > 0 for r in rows), money, strips, money - before[-1] if before else 0)
    found = {(r.invoice_month, r.closing_month): (r.lines, r.lines_with_adj, tenths(r.total_adjustment), tenths(r.total_strips), tenths(r.change))
             for r in jobs.claim_development(spark, books.path).collect()}
    assert found == want


def test_claim_restatements(spark, books):
    want = {}
    for file, loads in books.loads.groupby("source_file"):
        newest = [load.load_id for load in sorted(loads.itertuples(), key=lambda load: (load.loaded_at, load.load_id))][-2:]
        if len(newest) == 2:
            sides = defaultdict(lambda: ([], []))
            for row in books.detail:
                if row["load_id"] in newest:
                    sides[row["invoice_no"], row["party_name"]][newest.index(row["load_id"])].append(row)
            for key, (old, new) in sides.items():
                if sums(old) != sums(new):
                    want[file, *key] = (*sums(old), *sums(new))
    found = {}
    for r in jobs.claim_restatements(spark, books.path).collect():
        amounts = [tenths(x) for x in r[3:]]
        found[r.source_file, r.invoice_no, r.party_name] = (amounts[0], amounts[3], amounts[1], amounts[4])
        assert (amounts[2], amounts[5]) == (amounts[1] - amounts[0], amounts[4] - amounts[3])
    assert found == want


def test_claims_awaiting_note(spark, books):
    last = {}
    for note in sorted(books.notes.itertuples(), key=lambda n: (n.sent_at, n.note_id)):
        if note.party_name is not None:
            last[note.party_name, month(note.month)] = note.sent_at
    rows = defaultdict(list)
    for row in books.detail:
        rows[row["party_name"], month(row["invoice_date"])].append(row)
    want = {}
    for key, sent in last.items():
        then = books.current_at(sent)
        for invoice in sorted({r["invoice_no"] for r in rows[key]}):
            mine = [r for r in rows[key] if r["invoice_no"] == invoice]
            now, before = sums([r for r in mine if r["load_id"] in books.current]), sums([r for r in mine if r["load_id"] in then])
            if now != before:
                want.setdefault(key, []).append((invoice, now[0] - before[0], now[1] - before[1]))
    found = {}
    for r in jobs.claims_awaiting_note(spark, books.path).collect():
        found[r.party_name, r.month] = [(i.invoice_no, tenths(i.adjustment_change), tenths(i.strips_change)) for i in r.invoices]
        assert tenths(r.adjustment_change) == sum(i[1] for i in found[r.party_name, r.month])
        assert tenths(r.strips_change) == sum(i[2] for i in found[r.party_name, r.month])
    assert found == want


def test_doubtful_claims(spark, books):
    declared = {load.load_id: load.declared_rows for load in books.loads.itertuples()}
    arrived = books.lines.groupby("load_id").size().to_dict()
    raw = {line.line_id: line for line in books.lines.itertuples()}
    names = pd.Series([model.clean(n) for n in books.cost["product_name"]]).value_counts()
    want = defaultdict(list)
    for row in books.detail:
        line = raw[row["line_id"]]
        if row["load_id"] in books.current and row["party_name"] is not None and tenths(row["total_adjustment"]) > 0:
            price = line.selling_price
            readable = price is not None and model.NUMBER.fullmatch(price.strip()) and abs(float(price)) != float("inf")
            doubts = {
                "name_corrected": books.resolution[model.clean(line.product_name)][1] == "fuzzy", "price_unreadable": not readable,
                "cost_repeated": names[row["product_name"]] > 1, "load_incomplete": declared[row["load_id"]] != arrived[row["load_id"]],
            }
            want[row["party_name"], ",".join(d for d, holds in doubts.items() if holds)].append(row)
    found = {(r.party_name, r.doubts): (r.lines, tenths(r.total_adjustment), tenths(r.total_strips))
             for r in jobs.doubtful_claims(spark, books.path).collect()}
    assert found == {key: (len(rows), *sums(rows)) for key, rows in want.items()}


def test_free_goods_claims(spark, books):
    cost = {c.cost_row_id: c for c in books.cost.itertuples()}
    want = defaultdict(lambda: [0.0, 0, 0])
    for row in books.detail:
        if row["load_id"] not in books.current or row["party_name"] is None:
            continue
        parts = want[row["party_name"]]
        if row["total_adjustment"] is not None and row["total_adjustment"] == row["total_adjustment"]:
            paid, free = model.deal(cost[row["cost_row_id"]].purchase_deal)
            required = model.number(cost[row["cost_row_id"]].purchase_price) * paid / (paid + free) * 1.05 * 1.10
            by_price = tenths(model.r4(max(required - row["selling_price"] * 1.05, 0.0) * row["quantity"]))
            parts[0] += row["free_qty"]
            parts[1] += by_price
            parts[2] += tenths(row["total_adjustment"]) - by_price
    found = {r.party_name: [r.free_units, tenths(r.price_adjustment), tenths(r.free_goods_adjustment)]
             for r in jobs.free_goods_claims(spark, books.path).collect()}
    assert found.keys() == want.keys()
    for party, parts in want.items():
        assert found[party][0] == pytest.approx(parts[0]) and found[party][1:] == parts[1:]


def test_missing_cost_worklist(spark, books):
    cost_names = sorted({model.clean(n) for n in books.cost["product_name"]} - {None})
    sold = defaultdict(list)
    for line in books.lines.itertuples():
        name = model.clean(line.product_name)
        if line.load_id in books.current and books.resolution[name][1] == "unmatched":
            sold[name].append(line)
    want = {}
    for name, lines in sold.items():
        value = sum(tenths(model.r4(model.number(x.quantity) * model.number(x.selling_price))) for x in lines)
        score, near = max((SequenceMatcher(None, c, name).ratio(), c) for c in cost_names) if name is not None else (0, None)
        want[name] = (len(lines), len({x.party_name for x in lines} - {None}), value, near if score else None, score or None)
    rows = jobs.missing_cost_worklist(spark, books.path).collect()
    assert {r.product_name: (r.lines, r.parties, tenths(r.sales_value), r.nearest_cost_name, r.score) for r in rows} == want
    assert [r.sales_value for r in rows] == sorted((r.sales_value for r in rows), reverse=True)


def test_nearest_names_without_anything_in_common(spark):
    """Names are made up; ties go to the greatest one."""
    names = spark.createDataFrame([("ABCD",), ("ZZZ",), ("A",), ("",)], "name string")
    cost = spark.createDataFrame([("ABXY",), ("ABWV",), ("QQ",), ("ZQQQQQQQ",)], "name string")
    found = {r.name: (r.nearest, r.score) for r in nearest_names(names, cost).collect()}
    assert found == {"ABCD": ("ABXY", 0.5), "ZZZ": ("ZQQQQQQQ", 2 / 11), "A": ("ABXY", 0.4)}
