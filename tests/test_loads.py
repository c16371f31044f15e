"""Uploads: duplicate deliveries, revised files, late and unknown loads, and their persistent tables."""

from __future__ import annotations

import datetime as dt

import pytest

from shortfall.operators.loads import current_lines, dedupe_lines, load_completeness, revision_diff
from shortfall.streaming import ingest
from shortfall.streaming.tables import read_versioned
from shortfall.streaming.upserts import merge_sales_loads

T = dt.datetime
LOADS = [  # made-up upload log
    (1, "a.xlsx", "B01", T(2026, 1, 5), 3),
    (2, "a.xlsx", "B01", T(2026, 2, 1), 2),  # revision of a.xlsx: current
    (3, "b.xlsx", "B02", T(2026, 1, 9), 2),
    (4, "c.xlsx", "B03", T(2026, 3, 1), 1),
    (5, "c.xlsx", "B03", T(2026, 3, 1), 0),  # same time, greater id: current, delivered nothing
]
LOAD_SCHEMA = "load_id bigint, source_file string, branch_code string, loaded_at timestamp, declared_rows bigint"
LINES = [  # made-up sales lines: (line_id, load_id, file, row, party, product, qty)
    (10, 1, "a.xlsx", 2, "P", "X", "1", "0", "1"),
    (11, 1, "a.xlsx", 3, "P", "Y", "2", "0", "1"),
    (12, 1, "a.xlsx", 4, "P", "Z", "3", "0", "1"),
    (20, 2, "a.xlsx", 2, "P", "X", "1", "0", "1"),
    (21, 2, "a.xlsx", 3, "P", "Y", "5", "0", "1"),
    (21, 2, "a.xlsx", 3, "P", "Y", "5", "0", "1"),  # delivered twice
    (30, 3, "b.xlsx", 2, "Q", "X", "1", "0", "1"),
    (31, 3, "b.xlsx", 3, "Q", "X", "1", "0", "1"),
    (40, 4, "c.xlsx", 2, "R", "X", "1", "0", "1"),
    (90, 9, "d.xlsx", 2, "S", "X", "1", "0", "1"),  # unknown load
]
LINE_SCHEMA = (
    "line_id bigint, load_id bigint, source_file string, source_row int, party_name string, "
    "product_name string, quantity string, free_qty string, selling_price string"
)


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA), spark.createDataFrame(LOADS, LOAD_SCHEMA)


def test_current_lines(frames):
    lines, loads = frames
    assert sorted(r.line_id for r in current_lines(lines, loads).collect()) == [20, 21, 30, 31]


def test_completeness(frames):
    lines, loads = frames
    got = {r.load_id: (r.arrived_rows, r.complete, r.is_current, r.duplicate_deliveries)
           for r in load_completeness(lines, loads).collect()}
    assert got == {
        1: (3, True, False, 0), 2: (2, True, True, 1), 3: (2, True, True, 0),
        4: (1, True, False, 0), 5: (0, True, True, 0),
    }


def test_revision_diff(frames):
    lines, loads = frames
    got = {r.source_file: tuple(r)[1:] for r in revision_diff(lines, loads).collect()}
    assert got == {"a.xlsx": (2, 1, 0, 1, 1, 1), "c.xlsx": (5, 4, 0, 1, 0, 0)}


@pytest.mark.parametrize("order", [[[1], [2], [3, 4, 5]], [[3, 4, 5], [2], [1]], [[1, 2, 3, 4, 5]]])
def test_merge_is_order_free_and_idempotent(spark, frames, tmp_path, order):
    lines, loads = frames
    table = str(tmp_path / "sales")
    for ids in order + [order[0]]:  # the first batch is applied again at the end
        batch_loads = loads.where(loads.load_id.isin(ids))
        merge_sales_loads(spark, table, lines.where(lines.load_id.isin(ids)), batch_loads)
    got = sorted(r.line_id for r in read_versioned(spark, table).collect())
    assert got == [20, 21, 30, 31]


def test_upload_spanning_batches(spark, frames, tmp_path):
    lines, loads = frames
    table = str(tmp_path / "sales")
    two = loads.where(loads.load_id == 2)
    merge_sales_loads(spark, table, lines.where(lines.line_id == 20), two)
    merge_sales_loads(spark, table, lines.where(lines.line_id == 21), two)
    assert sorted(r.line_id for r in read_versioned(spark, table).collect()) == [20, 21]


def test_claims_reprice_when_cost_list_changes(spark, frames, tmp_path):
    from shortfall.streaming.upserts import merge_claims, read_claims

    lines, loads = frames
    table = str(tmp_path / "claims")
    # made-up cost list for the made-up lines
    cost_a = spark.createDataFrame([(1, "X", "10", None), (2, "Y", "20", None)],
                                   "cost_row_id bigint, product_name string, purchase_price string, purchase_deal string")
    cost_b = spark.createDataFrame([(1, "X", "30", None), (2, "Y", "20", None)], cost_a.schema)
    first = loads.where(loads.load_id.isin(2))
    merge_claims(spark, table, cost_a, lines.where(lines.load_id == 2), first)
    assert {r.line_id: r.ec for r in read_claims(spark, table).collect()} == {20: 10.0, 21: 20.0}
    second = loads.where(loads.load_id == 3)
    with pytest.raises(ValueError):
        merge_claims(spark, table, cost_b, lines.where(lines.load_id == 3), second)
    current = lines.where(lines.load_id == 2)
    merge_claims(spark, table, cost_b, lines.where(lines.load_id == 3), loads, current_sales=current)
    got = {r.line_id: r.ec for r in read_claims(spark, table).collect()}
    assert got == {20: 30.0, 21: 20.0, 30: 30.0, 31: 30.0}


def test_scan_tasks_hold_no_lines_to_find_copies(spark, capsys):
    rows = spark.createDataFrame([(1, "P"), (1, "P"), (2, "P")], "line_id long, party_name string")
    once = dedupe_lines(rows)
    once.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
    assert sorted(map(tuple, once.collect())) == [(1, "P"), (2, "P")]


def test_landed_lines_are_dealt_out_before_copies_are_dropped(spark, monkeypatch, tmp_path, capsys):
    handled = []
    monkeypatch.setattr(ingest, "by_day", lambda rows: handled.append(rows) or rows)
    schema = "line_id long, party_name string, loaded_at timestamp"
    lines = spark.createDataFrame([(i, "P", dt.datetime(2026, 3, 1)) for i in (1, 1, 2)], schema)
    lines.write.parquet(str(tmp_path / "landing"))
    table = ingest.ingest_lines(spark, *[str(tmp_path / d) for d in ("landing", "table", "progress")], lines.schema)
    handled[0].explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
    assert sorted(r.line_id for r in table.collect()) == [1, 2]
