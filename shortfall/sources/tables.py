"""Readers for the reconciliation's input tables.

Tables are Parquet datasets named after the table inside a data folder
(``<folder>/<table>.parquet``). Reads are lazy: Catalyst prunes columns and
pushes filters into the scan, so a job reading two columns of the sales lines
never decodes the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

COST_TABLE = "cost_entries"
LOADS_TABLE = "sales_loads"
LINES_TABLE = "invoice_lines"
WORKBOOKS_TABLE = "workbook_files"
NOTES_TABLE = "sent_notes"

# Columns each input must carry before any job starts.
REQUIRED_COST_COLUMNS = ("product_name", "purchase_price")
REQUIRED_SALES_COLUMNS = ("party_name", "product_name", "quantity", "free_qty", "selling_price")


class MissingColumnsError(ValueError):
    """An input lacks required columns; raised before any Spark job runs."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stripped_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names; case is kept."""
    stripped = [c.strip() for c in df.columns]
    return df.toDF(*stripped) if stripped != df.columns else df


def require_columns(df: DataFrame, table: str, required: Iterable[str]) -> DataFrame:
    """Fail fast, listing every required column the table lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cost list, sales lines and load log, checked cost first, then sales."""
    cost = require_columns(
        stripped_headers(read_table(spark, data_dir, COST_TABLE)), COST_TABLE, REQUIRED_COST_COLUMNS
    )
    lines = require_columns(
        stripped_headers(read_table(spark, data_dir, LINES_TABLE)),
        LINES_TABLE,
        REQUIRED_SALES_COLUMNS,
    )
    loads = read_table(spark, data_dir, LOADS_TABLE)
    return cost, lines, loads
