"""Lenient number coercion, rounding and order-independent sums.

Sheet cells arrive as text. A cell counts as a number only when it is a plain
decimal: optional sign, digits with an optional point, or a point and digits,
then an optional exponent, with outer white space allowed. Everything else
(``1,200``, ``₹5``, ``NaN``, ``inf``, ``10d``, ``0x1p3``, values that overflow
to infinity) reads as 0, so a bad price or quantity never drops a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortfall.functions.text import is_blank, strip_outer

# Plain decimal number after stripping outer white space.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Fixed-point scale of every rounded money or quantity figure: 4 decimals.
SCALE = 10000.0

# From here on, doubles have no decimals left and sums of them are not exact anyway.
HUGE = 1e22


def parsed_number(c: Column) -> Column:
    """The value of a plain-number text, else null (also null for overflow to infinity)."""
    s = strip_outer(c)
    v = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v + F.lit(0.0))


def is_plain_number(c: Column) -> Column:
    """True when the text reads as a finite plain number."""
    return parsed_number(c).isNotNull()


def coerce_number(c: Column) -> Column:
    """Lenient coercion: the number's value, or 0.0 when missing or unreadable."""
    return F.coalesce(parsed_number(c), F.lit(0.0))


def number_problem(c: Column) -> Column:
    """'missing' for null or blank text, 'invalid' for other non-numbers, else null."""
    return F.when(is_blank(c), F.lit("missing")).when(~is_plain_number(c), F.lit("invalid"))


def round4(c: Column) -> Column:
    """Round to 4 decimals, half to even, the way NumPy does (``rint(x*1e4)/1e4``).

    Adding 0.0 turns a negative zero into a positive one.
    """
    return F.rint(c * F.lit(SCALE)) / F.lit(SCALE) + F.lit(0.0)


def ten_thousandths(c: Column) -> Column:
    """A 4-decimal value as an exact whole number of ten-thousandths; null for a huge value."""
    return F.when(~is_huge(c), F.rint(c * F.lit(SCALE))).cast("decimal(28,0)")


def is_huge(c: Column) -> Column:
    """True for values too large to be summed exactly, infinite ones included."""
    return ~(F.abs(c) < F.lit(HUGE))


def huge_part(c: Column) -> Column:
    """The value if it is huge, else 0: what sums of ``ten_thousandths`` leave out."""
    return F.when(is_huge(c), c).otherwise(F.lit(0.0))


def exact_sum(c: Column) -> Column:
    """Sum of 4-decimal values that does not depend on partitioning or order.

    The rounded values are summed as whole ten-thousandths in decimals and
    scaled back once; nulls are skipped and an empty sum is 0. Huge values
    (``HUGE`` and more, such as products of mistyped numbers) are added as
    doubles, so one of them cannot stop a report.
    """
    exact = F.coalesce(F.sum(ten_thousandths(c)), F.lit(0)).cast("double") / F.lit(SCALE)
    return exact + F.coalesce(F.sum(huge_part(c)), F.lit(0.0))


def exact_sum_where(cond: Column, c: Column) -> Column:
    """``exact_sum`` over the rows where ``cond`` holds."""
    return exact_sum(F.when(cond, c))


def exact_mean(c: Column) -> Column:
    """Unweighted mean of 4-decimal values, nulls skipped; null when all are null."""
    return F.when(F.count(c) > 0, exact_sum(c) / F.nullif(F.count(c), F.lit(0)))
