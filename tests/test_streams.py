"""Streams hand on each upload once, whatever lands when and however often they stop. All lines are made up."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from shortfall.session import checkpoint_dir
from shortfall.streaming import party_claims
from shortfall.streaming.load_alerts import track_load_alerts

LINES = ("line_id long, load_id long, source_file string, loaded_at timestamp, party_name string, product_name string, "
         "quantity string, free_qty string, selling_price string")
LOADS = "load_id long, source_file string, loaded_at timestamp, declared_rows long"


def at(day, second=0):
    return dt.datetime(2026, 1, day, 12, 0, second)


@pytest.fixture
def folder(spark):
    return f"{checkpoint_dir(spark)}/streams/{uuid.uuid4().hex}"


class Landing:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.cost = spark.createDataFrame([(1, "PILL", "10", "")], "cost_row_id long, product_name string, purchase_price string, purchase_deal string")
        self.lines([])
        self.loads([])

    def lines(self, rows):
        """Lands a file of ``line_id, load_id, source_file, day, party_name, quantity`` rows."""
        rows = [(i, load, file, at(day, 3), party, "PILL", quantity, "0", "5") for i, load, file, day, party, quantity in rows]
        self.spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{self.folder}/lines")

    def loads(self, rows):
        self.spark.createDataFrame([(i, file, at(day), declared) for i, file, day, declared in rows], LOADS).coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/loads")

    def alerts(self, until=None):
        found = track_load_alerts(
            self.spark, f"{self.folder}/lines", f"{self.folder}/loads", f"{self.folder}/alert_state", f"{self.folder}/alert_ckpt",
            self.spark.read.parquet(f"{self.folder}/lines").schema, self.spark.read.parquet(f"{self.folder}/loads").schema, landed_until=until)
        return sorted((r.load_id, r.declared_rows, r.arrived_rows) for r in found.collect())

    def totals(self, until=None):
        found = party_claims.stream_party_claims(
            self.spark, f"{self.folder}/lines", f"{self.folder}/claims", f"{self.folder}/claims_ckpt",
            self.spark.read.parquet(f"{self.folder}/lines").schema, self.cost, self.spark.read.parquet(f"{self.folder}/loads"), landed_until=until)
        return {r.party_name: (r.lines, r.total_qty) for r in found.collect()}

    def log(self):
        return [(r.load_id, r.party_name, r.lines, r.total_qty) for r in party_claims.totals_by_load(self.spark, f"{self.folder}/claims").collect()]


def test_alerts_come_once_and_after_the_lines(spark, folder):
    landing = Landing(spark, folder)
    assert landing.alerts() == []
    landing.loads([(1, "a", 1, 2), (2, "b", 2, 1), (3, "c", 3, 2)])
    landing.lines([(10, 1, "a", 1, "P", "1")])
    assert landing.alerts() == []  # the other line of upload 1 may still come
    landing.lines([(11, 1, "a", 1, "P", "1"), (20, 2, "b", 2, "P", "1"), (21, 2, "b", 2, "P", "1"), (30, 3, "c", 3, "P", "1")])
    assert landing.alerts() == [(2, 1, 2)]
    landing.lines([(10, 1, "a", 1, "P", "1"), (20, 2, "b", 2, "P", "1")])  # delivered again
    assert landing.alerts() == [(2, 1, 2)]
    landing.loads([(4, "d", 4, 1)])
    assert landing.alerts(until=at(5)) == [(2, 1, 2), (3, 2, 1), (4, 1, 0)]
    landing.lines([(12, 1, "a", 1, "P", "1"), (22, 2, "b", 2, "P", "1")])  # new lines after all: upload 1 is wrong now, 2 was told
    assert landing.alerts(until=at(5)) == [(1, 2, 3), (2, 1, 2), (3, 2, 1), (4, 1, 0)]
    assert landing.alerts(until=at(5)) == [(1, 2, 3), (2, 1, 2), (3, 2, 1), (4, 1, 0)]


def test_totals_per_upload_follow_revisions_late_lines_and_restarts(spark, folder):
    landing = Landing(spark, folder)
    landing.loads([(1, "a", 1, 1), (2, "b", 2, 1)])
    landing.lines([(10, 1, "a", 1, "P", "1"), (20, 2, "b", 2, "P", "2"), (21, 2, "b", 2, "Q", "3")])
    landing.lines([(10, 1, "a", 1, "P", "1"), (30, 3, "a", 3, "P", "7")])  # upload 3 has no record yet
    assert landing.totals() == {"P": (2, 3.0), "Q": (1, 3.0)}
    assert sorted(landing.log()) == [(1, "P", 1, 1.0), (2, "P", 2, 3.0), (2, "Q", 1, 3.0)]
    landing.loads([(3, "a", 3, 1), (4, "b", 4, 0)])  # upload 4 withdraws all lines of its file
    assert landing.totals(until=at(5)) == {"P": (1, 7.0)}
    want = [(1, "P", 1, 1.0), (2, "P", 2, 3.0), (2, "Q", 1, 3.0), (3, "P", 2, 9.0), (4, "P", 1, 7.0), (4, "Q", 0, 0.0)]
    assert sorted(landing.log()) == want
    assert landing.totals(until=at(5)) == {"P": (1, 7.0)} and sorted(landing.log()) == want
    landing.lines([(31, 3, "a", 3, "P", "1"), (11, 1, "a", 1, "P", "9")])  # late lines of a current and of a replaced upload
    assert landing.totals(until=at(5)) == {"P": (2, 8.0)}
    assert Counter(landing.log()) - Counter(want) == Counter([(3, "P", 2, 8.0)])


def test_a_stopped_pass_is_written_again(spark, folder, monkeypatch):
    landing = Landing(spark, folder)
    landing.loads([(1, "a", 1, 1)])
    landing.lines([(10, 1, "a", 1, "P", "1")])
    whole = party_claims.write_part

    def stop(rows, path, part, value):
        whole(rows, path, part, value)
        if path.endswith("totals_by_load"):
            raise KeyboardInterrupt

    monkeypatch.setattr(party_claims, "write_part", stop)
    with pytest.raises(KeyboardInterrupt):
        landing.totals(until=at(5))
    monkeypatch.setattr(party_claims, "write_part", whole)
    assert landing.totals(until=at(5)) == {"P": (1, 1.0)}
    assert landing.log() == [(1, "P", 1, 1.0)]


def test_changes_read_the_stored_sums_once(spark, folder):
    """Upload 3 replaces upload 1 of an earlier pass, and upload 2 is new; C has nothing to do with them."""
    zeros = (0, 0.0, Decimal(0), Decimal(0), 0.0, 0.0)
    party_claims.write_part(spark.createDataFrame(
        [("A", 1, 5, *zeros), ("B", 1, 1, *zeros), ("C", 9, 1, *zeros)], party_claims._SUMS_SCHEMA.removesuffix(", pass int")), folder, "pass", 0)
    party_claims.write_part(spark.createDataFrame(
        [("A", 3, 7, *zeros), ("A", 2, 2, *zeros)], party_claims._SUMS_SCHEMA.removesuffix(", pass int")), folder, "pass", 1)
    applied = spark.createDataFrame(
        [(at(2), 2, 1, None), (at(3), 3, 1, (1, 0))], "loaded_at timestamp, load_id long, pass int, replaced struct<load_id: long, pass: int>")
    changes = party_claims._changes(applied, spark.read.schema(party_claims._SUMS_SCHEMA).parquet(folder))
    assert sorted((r.load_id, r.party_name, r.lines) for r in changes.collect()) == [(2, "A", 2), (3, "A", 2), (3, "B", -1)]
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Relation [party_name") == 1
