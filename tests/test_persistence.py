"""Persistent tables lose nothing: repricing, late load records, empty revisions, stops, the name map."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from shortfall.functions.numbers import exact_mean, exact_sum
from shortfall.operators.components import connected
from shortfall.operators.conform import conform_cost
from shortfall.session import checkpoint_dir
from shortfall.streaming import upserts
from shortfall.streaming.tables import read_versioned

LINES = ("line_id long, load_id long, source_file string, party_name string, product_name string, "
         "quantity string, free_qty string, selling_price string")


def day(n):
    return dt.datetime(2026, 1, n)


@pytest.fixture
def folder(spark):
    return f"{checkpoint_dir(spark)}/persistence/{uuid.uuid4().hex}"


def lines(spark, *rows):
    return spark.createDataFrame([(i, load, f, party, "PILL", "1", "0", "5") for i, load, f, party in rows], LINES)


def loads(spark, *rows):
    return spark.createDataFrame([(i, f, day(d)) for i, f, d in rows], "load_id long, source_file string, loaded_at timestamp")


def cost(spark, price="10"):
    return spark.createDataFrame([(1, "PILL", price, "")], "cost_row_id long, product_name string, purchase_price string, purchase_deal string")


def test_huge_numbers_do_not_stop_a_sum(spark):
    df = spark.createDataFrame([(8901234567890123.0,), (0.25,), (None,)], "x double")
    assert df.agg(exact_sum(F.col("x"))).first()[0] == 8901234567890123.25
    assert df.agg(exact_mean(F.col("x"))).first()[0] == 8901234567890123.25 / 2
    more = df.union(spark.createDataFrame([(1e300,), (float("inf"),)], "x double"))
    assert more.agg(exact_sum(F.col("x"))).first()[0] == float("inf")
    assert df.where("x < 0").agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).first()[:] == (0.0, None)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = connected(chain.union(spark.createDataFrame([(9001, 9000)], chain.schema)))
    assert {(r.label, r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 3001), (9000, 2)}


def test_a_cost_change_reprices_lines_of_earlier_uploads(spark, folder):
    log = loads(spark, (1, "a", 1), (2, "b", 2))
    first, second = lines(spark, (10, 1, "a", "P")), lines(spark, (20, 2, "b", "P"))
    upserts.merge_claims(spark, folder, cost(spark), first, log.where("load_id = 1"), map_root=f"{folder}-map")
    with pytest.raises(ValueError):
        upserts.merge_claims(spark, folder, cost(spark, "20"), second, log.where("load_id = 2"), map_root=f"{folder}-map", current_sales=first)
    assert {r.line_id for r in upserts.read_claims(spark, folder).collect()} == {10}
    upserts.merge_claims(spark, folder, cost(spark, "20"), second, log.where("load_id = 2"), map_root=f"{folder}-map",
                         current_sales=first, load_log=log)
    assert {(r.line_id, r.ec) for r in upserts.read_claims(spark, folder).collect()} == {(10, 20.0), (20, 20.0)}


def test_a_merge_that_stops_half_way_changes_nothing(spark, folder):
    upserts.merge_sales_loads(spark, folder, lines(spark, (10, 1, "a", "P")), loads(spark, (1, "a", 1)))
    before = read_versioned(spark, folder).collect()
    spark.range(1).write.parquet(f"{folder}/rows/version=stopped/file_bucket=1")
    assert read_versioned(spark, folder).collect() == before
    upserts.merge_sales_loads(spark, folder, lines(spark, (11, 2, "a", "P")), loads(spark, (2, "a", 2)))
    assert [r.line_id for r in read_versioned(spark, folder).collect()] == [11]


def test_the_name_map_keeps_names_of_other_batches(spark, folder):
    listed = conform_cost(cost(spark))

    def ask(name):
        names = spark.createDataFrame([(name,)], "product_name string")
        return [r.sales_name for r in upserts.update_name_map(spark, names, listed, root=folder).collect()]

    assert ask("PILLS") == ["PILLS"]
    assert ask("OTHER") == ["OTHER"]
    versions = spark.read.parquet(f"{upserts._map_dir(spark, listed, 0.75, folder)}/_versions")
    assert versions.count() == 2
    assert ask("PILLS") == ["PILLS"] and ask("OTHER") == ["OTHER"]
    assert spark.read.parquet(*versions.inputFiles()).count() == 2


def test_the_name_map_can_drop_names_that_are_gone(spark, folder):
    listed = conform_cost(cost(spark))

    def stored(*names):
        rows = spark.createDataFrame([(n,) for n in names], "product_name string")
        asked = upserts.update_name_map(spark, rows, listed, root=folder, drop_others=True)
        assert {r.sales_name for r in asked.collect()} == set(names)
        pointer = spark.read.parquet(f"{upserts._map_dir(spark, listed, 0.75, folder)}/_versions")
        newest = pointer.orderBy(F.desc("written_at")).first().v
        return {r.sales_name for r in spark.read.parquet(f"{upserts._map_dir(spark, listed, 0.75, folder)}/{newest}").collect()}

    assert stored("PILLS", "OTHER", None) == {"PILLS", "OTHER", None}
    assert stored("PILLS", None) == {"PILLS", None}
    assert stored("PILLS", "NEW") == {"PILLS", "NEW"}


def test_the_name_map_stores_names_of_current_uploads_not_their_lines(spark, folder):
    log = loads(spark, (1, "a", 1), (2, "b", 2), (3, "a", 3))
    sold = lines(spark, (10, 1, "a", "P"), (20, 2, "b", "P"), (21, 2, "b", "Q"), (30, 3, "a", "P")).withColumn(
        "product_name", F.when(F.col("load_id") == 1, "GONE").when(F.col("load_id") == 2, " pill").otherwise("PILLS"))
    found = upserts.replay_name_map(spark, f"{folder}/names", f"{folder}/map", sold, log, cost(spark), batches=2)
    assert {(r.sales_name, r.status) for r in found.collect()} == {("PILL", "exact"), ("PILLS", "fuzzy")}
    stored = read_versioned(spark, f"{folder}/names")
    assert sorted((r.load_id, r.product_name) for r in stored.collect()) == [(2, "PILL"), (3, "PILLS")]


def test_a_merge_deals_out_only_the_rows_it_adds(spark, folder, monkeypatch, capsys):
    upserts.merge_sales_loads(spark, folder, lines(spark, (10, 1, "a", "P"), (20, 2, "b", "P")), loads(spark, (1, "a", 1), (2, "b", 1)))
    write = DataFrameWriter.parquet

    def explained(self, path, *args, **options):
        if "/rows/version=" in path:
            self._df.explain()
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    upserts.merge_sales_loads(spark, folder, lines(spark, (30, 3, "a", "Q"), (30, 3, "a", "Q")), loads(spark, (3, "a", 2)))
    assert sorted((r.line_id, r.party_name) for r in read_versioned(spark, folder).collect()) == [(20, "P"), (30, "Q")]
    dealt = [x for x in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in x]
    assert dealt and not any("party_name" in x for x in dealt)
