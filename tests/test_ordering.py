"""Dense positions computed across many range partitions equal a plain sorted numbering."""

from __future__ import annotations

import random


from shortfall.operators.ordering import with_positions


def test_positions_across_partitions(spark):
    rng = random.Random(3)
    kinds = ["party", "product", "x"]
    values = {(k, f"{rng.random():.12f}") for k in kinds for _ in range(700)}
    df = spark.createDataFrame(sorted(values), "kind string, value string").repartition(13)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = {(r.kind, r.value): r.position for r in with_positions(df, "kind", "value").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    want = {}
    for k in kinds:
        for i, v in enumerate(sorted(v for kk, v in values if kk == k), start=1):
            want[(k, v)] = i
    assert got == want
