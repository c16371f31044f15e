"""Reports on names, costs and claims, and whole runs, against the single-process model."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from shortfall.plans import jobs
from tests import model
from tests.books import Books, tenths


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def books(request, data_root):
    return Books(os.path.join(data_root, request.param))


def grouped(rows, *columns):
    """Rows, rows with a claim, money and stock units by the given columns."""
    out = defaultdict(lambda: [0, 0, 0, 0])
    for row in rows:
        group = out[tuple(row[c] for c in columns)]
        money = tenths(row["total_adjustment"])
        for i, amount in enumerate((1, money > 0, money, tenths(row["adj_qty_strips"]))):
            group[i] += amount
    return dict(out)


def found(rows, *columns):
    return {tuple(r[c] for c in columns): [r.lines, r.lines_with_adj, tenths(r.total_adjustment), tenths(r.total_strips)] for r in rows}


def test_claims_by_party_product_and_branch(spark, books):
    parties = [row for row in books.detail if row["party_name"] is not None]
    key = ("party_name", "product_name")
    assert found(jobs.party_product_claims(spark, books.path).collect(), *key) == grouped(parties, *key)
    branch = dict(zip(books.loads["load_id"], books.loads["branch_code"]))
    rows = [{**row, "branch_code": branch[row["load_id"]]} for row in books.detail]
    assert found(jobs.claims_by_branch(spark, books.path).collect(), "branch_code") == grouped(rows, "branch_code")


def test_lines_with_their_costs(spark, books):
    cost = {c.cost_row_id: c for c in books.cost.itertuples()}
    pairs = [(row["line_id"], row["cost_row_id"]) for row in books.detail]
    joined = jobs.sales_with_cost(spark, books.path).collect()
    assert sorted((r.line_id, r.cost_row_id) for r in joined) == sorted(pairs)
    assert all(r.purchase_price == model.number(cost[r.cost_row_id].purchase_price) for r in joined)
    amounts = ("adj_per_unit", "total_adjustment", "adj_qty_strips")
    short = {(r.line_id, r.cost_row_id): [r[a] for a in amounts] for r in jobs.line_shortfall_job(spark, books.path).collect()}
    assert short == {(row["line_id"], row["cost_row_id"]): [None if row[a] != row[a] else row[a] for a in amounts] for row in books.detail}
    free = {(r.line_id, r.cost_row_id): r.raw_purchase_price for r in jobs.zero_cost_lines(spark, books.path).collect()}
    assert free == {(row["line_id"], row["cost_row_id"]): cost[row["cost_row_id"]].purchase_price for row in books.detail if row["ec"] == 0}


def test_names_to_review(spark, books):
    sold = Counter(model.clean(name) for name in books.lines["product_name"])
    claims, corrected = defaultdict(int), Counter()
    names = {line.line_id: model.clean(line.product_name) for line in books.lines.itertuples()}
    for row in books.detail:
        claims[names[row["line_id"]]] += tenths(row["total_adjustment"])
    for name, lines in sold.items():
        corrected[books.resolution[name][0]] += lines

    def numbers(name):
        return " ".join(re.findall("[0-9]+", name))

    fixes = {r.sales_name: (r.cost_name, r.sales_numbers, r.cost_numbers, r.lines, tenths(r.total_adjustment))
             for r in jobs.strength_mismatch_corrections(spark, books.path).collect()}
    assert fixes == {name: (to[0], numbers(name), numbers(to[0]), sold[name], claims[name]) for name, to in books.resolution.items()
                     if to[1] == "fuzzy" and numbers(name) != numbers(to[0])}

    prices = defaultdict(list)
    for row in books.cost.itertuples():
        prices[model.clean(row.product_name)].append(model.number(row.purchase_price))
    repeated = {r.product_name: (r.cost_rows, r.prices, r.affected_lines, r.extra_detail_rows) for r in jobs.duplicate_cost_names(spark, books.path).collect()}
    assert repeated == {name: (len(p), sorted(p), corrected[name], corrected[name] * (len(p) - 1))
                        for name, p in prices.items() if name is not None and len(p) > 1}

    spellings = defaultdict(Counter)
    for party in books.lines["party_name"]:
        if party is not None:
            spellings[model.clean(party)][party] += 1
    variants = {r.party_key: (r.variants, r.lines) for r in jobs.party_name_variants(spark, books.path).collect()}
    assert variants == {key: (sorted(names), sum(names.values())) for key, names in spellings.items() if len(names) > 1}


def test_families_of_spellings(spark, books):
    """Every name has the least name that it reaches over similar pairs."""
    listed = {model.clean(n) for n in books.cost["product_name"]} - {None}
    label = {name: name for name in listed | {n for n in books.resolution if n is not None}}
    pairs = [(r.sales_name, r.cost_name) for r in jobs.fuzzy_candidates_job(spark, books.path).collect()]
    changed = True
    while changed:
        changed = False
        for pair in pairs:
            least = min(label[n] for n in pair)
            for name in pair:
                changed |= label[name] != least
                label[name] = least
    sizes = Counter(label.values())
    rows = jobs.name_variant_clusters(spark, books.path).collect()
    assert {r.name: (r.cluster_id, r.cluster_size, r.on_cost_list) for r in rows} == {n: (c, sizes[c], n in listed) for n, c in label.items()}
    assert len(rows) == len(label)


def test_whole_runs_and_replays_end_in_the_same_detail(spark, books):
    columns = [c for c in books.detail[0] if c not in ("load_id", "invoice_no", "invoice_date")]
    want = sorted(repr([None if row[c] != row[c] else row[c] for c in columns]) for row in books.detail)
    for job in (jobs.margin_claim_run, jobs.claim_table_merge):
        assert sorted(repr([r[c] for c in columns]) for r in job(spark, books.path).collect()) == want
    names = {r.sales_name: (r.cost_name, r.status) for r in jobs.name_map_upsert(spark, books.path).collect()}
    assert names == {name: to[:2] for name, to in books.resolution.items()}
