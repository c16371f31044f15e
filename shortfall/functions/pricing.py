"""Line-pricing formulas as Column expressions.

Each formula keeps its order of operations, since reordering floating-point
arithmetic can change a rounded result. Nothing here is rounded; rounding
happens once, at the end, in the detail projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tax applied to both the effective cost and the effective selling price.
DEFAULT_TAX_RATE = 0.05
# Required selling price as a multiple of the taxed effective cost (a 10% markup).
DEFAULT_MARKUP = 1.10


def effective_cost(price: Column, paid: Column, free: Column) -> Column:
    """Purchase price spread over paid and free units: ``price*paid/(paid+free)``.

    The unit sum is formed exactly (as a decimal) before turning into a double,
    and falls back to the plain price when it is not positive.
    """
    units = (paid.cast("decimal(20,0)") + free.cast("decimal(20,0)")).cast("double")
    return F.when(units > 0, (price * paid.cast("double")) / units).otherwise(price)


def with_tax(c: Column, tax_rate: float = DEFAULT_TAX_RATE) -> Column:
    return c * F.lit(1 + tax_rate)


def required_price(ec_with_tax: Column, markup: float = DEFAULT_MARKUP) -> Column:
    return ec_with_tax * F.lit(markup)


def truncate_toward_zero(x: Column) -> Column:
    """Whole part of a double, kept as a double so large values cannot overflow."""
    return x - (x % F.lit(1.0))


def effective_selling_price(price: Column, quantity: Column, free_qty: Column) -> Column:
    """Selling price spread over sold and free units.

    With ``q`` the quantity truncated toward zero: the plain price when no
    free units were given or ``q`` is 0; undefined (null) when ``q`` and the
    free units cancel; otherwise ``price*q/(q+free)``.
    """
    q = truncate_toward_zero(quantity)
    units = q + free_qty
    return (
        F.when((free_qty == 0) | (q == 0), price)
        .when(units == 0, F.lit(None).cast("double"))
        .otherwise((price * q) / units)
    )


def unit_shortfall(required_sp: Column, esp_with_tax: Column) -> Column:
    """How far the taxed selling price fell short of the required price, floored at 0."""
    d = required_sp - esp_with_tax
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def line_adjustment(adj_per_unit: Column, quantity: Column) -> Column:
    """Money claim of a line: unit shortfall times the untruncated quantity (negative on returns)."""
    return adj_per_unit * quantity


def adjustment_strips(total_adjustment: Column, ec: Column) -> Column:
    """Claim in stock units at untaxed effective cost; 0 unless both are positive."""
    return F.when((ec > 0) & (total_adjustment > 0), total_adjustment / ec).otherwise(F.lit(0.0))
