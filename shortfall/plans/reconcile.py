"""The reconciliation run as one lazy plan.

``reconcile`` takes raw cost rows and raw current sales lines, and returns
every intermediate of the run as a DataFrame: conformed inputs, the name
resolution and the priced detail. Nothing runs until an action; reports are
separate lazy branches off ``detail``, which a caller may persist when
several reports are needed at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.pricing import DEFAULT_MARKUP, DEFAULT_TAX_RATE
from shortfall.functions.similarity import DEFAULT_CUTOFF
from shortfall.functions.text import clean_key
from shortfall.operators.conform import conform_cost, conform_sales
from shortfall.operators.loads import current_lines, current_loads, dedupe_lines
from shortfall.operators.matching import corrections_from_resolution, unmatched_from_resolution
from shortfall.operators.pricing import DETAIL_COLUMNS, price_lines, price_table
from shortfall.session import materialize
from shortfall.sources.tables import REQUIRED_SALES_COLUMNS, read_inputs


@dataclass(frozen=True)
class Reconciliation:
    """All DataFrames of one run; every field is lazy."""

    cost_raw: DataFrame
    sales_raw: DataFrame
    cost: DataFrame
    sales: DataFrame
    resolution: DataFrame
    detail_wide: DataFrame

    @property
    def detail(self) -> DataFrame:
        """The priced detail with exactly its published columns."""
        return self.detail_wide.select(*DETAIL_COLUMNS)

    @property
    def corrections(self) -> DataFrame:
        return corrections_from_resolution(self.resolution)

    @property
    def unmatched(self) -> DataFrame:
        return unmatched_from_resolution(self.resolution)


def reconcile(
    cost_raw: DataFrame,
    sales_raw: DataFrame,
    *,
    cutoff: float = DEFAULT_CUTOFF,
    tax_rate: float = DEFAULT_TAX_RATE,
    markup: float = DEFAULT_MARKUP,
    carry: Sequence[str] = (),
    cost_id: str = "cost_row_id",
    line_id: str = "line_id",
    map_root: str | None = None,
    names: DataFrame | None = None,
) -> Reconciliation:
    """Validate, clean, resolve names and price every line.

    Required columns are checked cost first, then sales, before any job runs.
    ``carry`` names raw sales columns (such as ``invoice_date``) to keep on
    the wide detail for reports that group by them. ``names`` may supply the
    distinct cleaned sales names (column ``product_name``) from a cheaper
    source than the conformed lines.
    """
    cost = conform_cost(cost_raw, id_col=cost_id)
    sales = conform_sales(sales_raw, id_col=line_id, carry=carry)
    resolution = resolve(names if names is not None else sales, cost, cutoff, map_root)
    table = price_table(resolution, cost, tax_rate=tax_rate, markup=markup)
    detail = price_lines(sales, table, tax_rate=tax_rate)
    return Reconciliation(cost_raw, sales_raw, cost, sales, resolution, detail)


def resolve(
    sales: DataFrame, cost: DataFrame, cutoff: float = DEFAULT_CUTOFF, map_root: str | None = None
) -> DataFrame:
    """Resolve the distinct sales names of a run through the persistent name map.

    The sales lines are scanned once to find their distinct cleaned names,
    which are written to the shared checkpoint folder. Names already in the
    name map kept for this cost list are taken from it; only the others go
    through the similarity join. The result is itself a written table, so the
    pricing join and every match report reuse one computation.
    """
    from shortfall.streaming.upserts import update_name_map

    names = materialize(sales.select("product_name").distinct())
    return update_name_map(cost.sparkSession, names, cost, cutoff, map_root)


def reconcile_tables(spark: SparkSession, data_dir: str, **params) -> Reconciliation:
    """The run over a data folder: the cost list and the current sales lines."""
    cost_raw, lines, loads = read_inputs(spark, data_dir)
    wanted = ["line_id", *REQUIRED_SALES_COLUMNS, *params.get("carry", ())]
    return reconcile(cost_raw, current_lines(lines, loads, wanted), names=current_names(lines, loads), **params)


def reconcile_loads(
    cost_raw: DataFrame, lines: DataFrame, load_ids: DataFrame, carry: Sequence[str] = (), **params
) -> Reconciliation:
    """The run over the lines of chosen loads, current or not; the wide detail carries ``load_id``.

    Names that only superseded loads have are resolved too.
    """
    carry = ("load_id", *carry)
    chosen = lines.join(load_ids.select("load_id").distinct(), "load_id", "left_semi")
    names = chosen.select(clean_key(F.col("product_name")).alias("product_name")).distinct()
    sales = dedupe_lines(chosen, ["line_id", *REQUIRED_SALES_COLUMNS, *carry])
    return reconcile(cost_raw, sales, names=names, carry=carry, **params)


def current_names(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Distinct cleaned product names of the current loads' lines.

    Repeated deliveries cannot change the set of names, so this skips the
    per-line deduplication: only partially aggregated names cross the
    network, not the lines.
    """
    keep = current_loads(loads).select("load_id")
    return (
        lines.join(keep, "load_id", "left_semi")
        .select(clean_key(F.col("product_name")).alias("product_name"))
        .distinct()
    )
