"""Incremental maintenance: the current sales table, the claims table and the name map.

Each job can be run once per arriving batch of uploads; ``replay`` helpers
apply a whole load log in arrival order, which is also how a table is
rebuilt after its inputs were corrected.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.similarity import DEFAULT_CUTOFF
from shortfall.functions.text import clean_key
from shortfall.operators.conform import conform_cost
from shortfall.operators.matching import name_resolution
from shortfall.operators.pricing import DETAIL_COLUMNS
from shortfall.session import checkpoint_dir, materialize
from shortfall.streaming.tables import (
    VERSION_COLUMNS,
    _exists,
    arrival_windows,
    loads_in_window,
    merge_file_versions,
    read_versioned,
    with_load_versions,
)


def _versions(loads: DataFrame) -> DataFrame:
    return loads.select("source_file", "load_id", F.col("loaded_at").alias("load_loaded_at"))


def merge_sales_loads(spark: SparkSession, table_dir: str, lines: DataFrame, loads: DataFrame) -> None:
    """Merge the given uploads' lines into the current sales table (each ``line_id`` once)."""
    batch = with_load_versions(lines, loads)  # the merge drops repeated deliveries
    merge_file_versions(spark, table_dir, batch, _versions(loads))


def replay_sales_loads(
    spark: SparkSession, table_dir: str, lines: DataFrame, loads: DataFrame, batches: int = 4
) -> DataFrame:
    """Apply every upload in arrival order; returns the current sales table."""
    for window in arrival_windows(loads, batches):
        batch_loads = loads_in_window(loads, window)
        batch_lines = lines.join(batch_loads.select("load_id"), "load_id", "left_semi")
        merge_sales_loads(spark, table_dir, batch_lines, batch_loads)
    return read_versioned(spark, table_dir).drop("file_bucket", "load_loaded_at")


# Name map -------------------------------------------------------------------


def cost_names_fingerprint(cost: DataFrame) -> int:
    """An order-independent fingerprint of the distinct cleaned cost names."""
    names = cost.where(F.col("product_name").isNotNull()).select("product_name").distinct()
    row = names.agg(F.bit_xor(F.xxhash64("product_name")).alias("x"), F.count(F.lit(1)).alias("n")).first()
    return hash((row.x or 0, row.n))


def _map_dir(spark: SparkSession, cost: DataFrame, cutoff: float, root: str | None) -> str:
    base = root or f"{checkpoint_dir(spark)}/name_maps"
    return f"{base}/{cost_names_fingerprint(cost) & 0xFFFFFFFFFFFF:x}_{int(round(cutoff * 1e6))}"


def update_name_map(
    spark: SparkSession,
    sales_names: DataFrame,
    cost: DataFrame,
    cutoff: float = DEFAULT_CUTOFF,
    root: str | None = None,
    drop_others: bool = False,
) -> DataFrame:
    """Resolve the given distinct sales names, scoring only names the stored map lacks.

    The map lives in a folder keyed by the cost list's fingerprint (and the
    cutoff), so a changed cost list starts a new map and every name is scored
    again. The map keeps every name it has met, as runs over other lines may
    share it; with ``drop_others``, it keeps only the names asked for. The result
    has those asked for. Versions are written whole, then a pointer names the
    current one, so a crash never leaves a half-written map in use. Without a
    change, nothing is written.
    """
    folder = _map_dir(spark, cost, cutoff, root)
    pointer = f"{folder}/_versions"
    names = sales_names.select(F.col("product_name").alias("sales_name")).distinct()
    stored = None
    if _exists(spark, pointer):
        version = spark.read.parquet(pointer).orderBy(F.desc("written_at"), F.desc("v")).first()
        if version is not None and _exists(spark, f"{folder}/{version.v}"):
            stored = spark.read.parquet(f"{folder}/{version.v}")
    same_name = F.col("sales_name").eqNullSafe(F.col("asked"))
    asked = names.withColumnRenamed("sales_name", "asked")
    if stored is None:
        resolved = name_resolution(names.select(F.col("sales_name").alias("product_name")), cost, cutoff)
    else:
        new = materialize(asked.join(stored.select("sales_name"), same_name, "left_anti"))
        known = stored.join(asked, same_name, "left_semi")
        gone = drop_others and not stored.join(asked, same_name, "left_anti").isEmpty()
        if new.isEmpty() and not gone:
            return known
        fresh = name_resolution(new.select(F.col("asked").alias("product_name")), cost, cutoff)
        resolved = (known if drop_others else stored).unionByName(fresh)
    version = f"v{uuid.uuid4().hex}"
    resolved.write.parquet(f"{folder}/{version}")
    # Pointer entries are only ever appended (one small file each), so runs
    # sharing the map never overwrite each other; readers take the newest.
    spark.createDataFrame([(version, time.time_ns())], "v string, written_at long").write.mode(
        "append"
    ).parquet(pointer)
    return spark.read.parquet(f"{folder}/{version}").join(asked, same_name, "left_semi")


def merge_sales_names(spark: SparkSession, table_dir: str, lines: DataFrame, loads: DataFrame) -> None:
    """Merge the cleaned product names of the given uploads into a table that has each once for the current upload of its file."""
    names = with_load_versions(lines, loads).select(*VERSION_COLUMNS, clean_key(F.col("product_name")).alias("product_name")).distinct()
    merge_file_versions(spark, table_dir, names, _versions(loads))


def replay_name_map(
    spark: SparkSession, names_dir: str, map_root: str, lines: DataFrame, loads: DataFrame, cost_raw: DataFrame,
    batches: int = 4, cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Keep the name map current while uploads arrive; returns the final map.

    The names of the current uploads are kept in ``names_dir``, not their lines.
    """
    cost = conform_cost(cost_raw)
    result = None
    for window in arrival_windows(loads, batches):
        batch_loads = loads_in_window(loads, window)
        batch_lines = lines.join(batch_loads.select("load_id"), "load_id", "left_semi")
        merge_sales_names(spark, names_dir, batch_lines, batch_loads)
        names = read_versioned(spark, names_dir).select("product_name").distinct()
        result = update_name_map(spark, names, cost, cutoff, map_root, drop_others=True)
    return result


# Claims table -----------------------------------------------------------------


def cost_rows_fingerprint(cost_raw: DataFrame) -> int:
    """An order-independent fingerprint of every cost row (any price, deal or name change alters it)."""
    cols = [c for c in ("cost_row_id", "product_name", "purchase_price", "purchase_deal") if c in cost_raw.columns]
    row = cost_raw.agg(F.bit_xor(F.xxhash64(*cols)).alias("x"), F.count(F.lit(1)).alias("n")).first()
    return hash((row.x or 0, row.n)) & 0xFFFFFFFFFFFF


def _claims_version(spark: SparkSession, table_dir: str):
    pointer = f"{table_dir}/_current"
    if not _exists(spark, pointer):
        return None
    return spark.read.parquet(pointer).orderBy(F.desc("written_at")).first()


def read_claims(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current claims table (detail columns plus upload versions)."""
    version = _claims_version(spark, table_dir)
    return None if version is None else read_versioned(spark, f"{table_dir}/{version.v}")


def _price_and_merge(spark, folder, cost_raw, lines, loads, cutoff, map_root) -> None:
    from shortfall.plans.reconcile import reconcile

    batch = with_load_versions(lines, loads)  # repeated deliveries get the same claims, and the merge drops these
    run = reconcile(cost_raw, batch, cutoff=cutoff, carry=VERSION_COLUMNS, map_root=map_root)
    merge_file_versions(
        spark, folder, run.detail_wide.select(*DETAIL_COLUMNS, *VERSION_COLUMNS), _versions(loads)
    )


def merge_claims(
    spark: SparkSession, table_dir: str, cost_raw: DataFrame, lines: DataFrame, loads: DataFrame,
    cutoff: float = DEFAULT_CUTOFF, map_root: str | None = None, current_sales: DataFrame | None = None,
    load_log: DataFrame | None = None,
) -> None:
    """Price the given uploads' lines and merge them into the claims table.

    Claims of a file's earlier uploads are deleted. Name resolution reads the
    persistent name map, so only names never seen under this cost list are
    scored. The table remembers a fingerprint of the cost list it was priced
    with; when the cost list changes, every current line (``current_sales``,
    for example the current sales table) is repriced into a new version of the
    table before the batch is merged, and a pointer switches to it. ``load_log``
    then has to list the uploads of all these lines (default: ``loads``).
    """
    fingerprint = cost_rows_fingerprint(cost_raw)
    current = _claims_version(spark, table_dir)
    if current is None or current.fp != fingerprint:
        if current is not None and current_sales is None:
            raise ValueError("the cost list changed: pass the current sales lines so every claim is repriced")
        version = f"v{uuid.uuid4().hex}"
        if current is not None:
            log = loads if load_log is None else load_log
            if not current_sales.join(log, "load_id", "left_anti").isEmpty():
                raise ValueError("current sales lines come from uploads that the load log lacks")
            _price_and_merge(spark, f"{table_dir}/{version}", cost_raw, current_sales, log, cutoff, map_root)
        spark.createDataFrame(
            [(version, fingerprint, time.time_ns())], "v string, fp long, written_at long"
        ).write.mode("append").parquet(f"{table_dir}/_current")
        current = _claims_version(spark, table_dir)
    _price_and_merge(spark, f"{table_dir}/{current.v}", cost_raw, lines, loads, cutoff, map_root)


def replay_claims(
    spark: SparkSession, table_dir: str, cost_raw: DataFrame, lines: DataFrame, loads: DataFrame,
    batches: int = 4, cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge every upload's claims in arrival order; returns the claims table (detail columns)."""
    for window in arrival_windows(loads, batches):
        batch_loads = loads_in_window(loads, window)
        batch_lines = lines.join(batch_loads.select("load_id"), "load_id", "left_semi")
        merge_claims(spark, table_dir, cost_raw, batch_lines, batch_loads, cutoff)
    return read_claims(spark, table_dir).select(*DETAIL_COLUMNS)
