"""Free-goods deal terms such as ``10+2`` (pay for 10 units, receive 2 more free)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortfall.functions.text import is_blank, strip_outer

# A deal after stripping outer white space: ASCII digits, '+', ASCII digits.
DEAL_PATTERN = r"^([0-9]+)\+([0-9]+)$"


def _deal_parts(c: Column) -> tuple[Column, Column, Column]:
    s = strip_outer(c)
    ok = F.coalesce(s.rlike(DEAL_PATTERN), F.lit(False))
    paid = F.when(ok, F.regexp_extract(s, DEAL_PATTERN, 1).try_cast("long"))
    free = F.when(ok, F.regexp_extract(s, DEAL_PATTERN, 2).try_cast("long"))
    return ok, paid, free


def is_deal(c: Column) -> Column:
    """True when the text is a real deal: digits '+' digits, fitting 64 bits, paid above 0."""
    _, paid, free = _deal_parts(c)
    return F.coalesce((paid > 0) & free.isNotNull(), F.lit(False))


def deal_paid(c: Column) -> Column:
    """Units paid for under the deal; 1 when there is no usable deal."""
    _, paid, _ = _deal_parts(c)
    return F.when(is_deal(c), paid).otherwise(F.lit(1).cast("long"))


def deal_free(c: Column) -> Column:
    """Free units under the deal; 0 when there is no usable deal."""
    _, _, free = _deal_parts(c)
    return F.when(is_deal(c), free).otherwise(F.lit(0).cast("long"))


def deal_status(c: Column) -> Column:
    """'none' for null or blank text, 'deal' for a usable deal, otherwise 'ignored'."""
    return (
        F.when(is_blank(c), F.lit("none"))
        .when(is_deal(c), F.lit("deal"))
        .otherwise(F.lit("ignored"))
    )
