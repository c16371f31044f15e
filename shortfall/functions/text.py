"""Text cleaning expressions for product keys and party names.

Every function returns a JVM-side ``Column`` expression, so cleaning runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.strip()`` removes: every code point whose
# ``isspace()`` is true (ASCII controls 9-13, the separators 0x1C-0x1F, space,
# NEL, no-break space, Ogham space, the U+2000 spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing white space; inner spaces stay; null stays null.

    Uses ``trim`` with an explicit character set, which runs in generated
    code, rather than a Unicode-aware regular expression.
    """
    return F.trim(c.cast("string"), F.lit(WHITESPACE))


def clean_key(c: Column) -> Column:
    """Product (or party) key: outer white space stripped, then full Unicode upper case.

    Inner spaces, double spaces and punctuation are kept, so ``"beta  syrup"``
    and ``"BETA SYRUP"`` stay different keys. ``ß`` upper-cases to ``SS``.
    """
    return F.upper(strip_outer(c))


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or only white space."""
    return F.coalesce(strip_outer(c) == F.lit(""), F.lit(True))


def code_points(c: Column) -> Column:
    """The string as an array of single code points (surrogate pairs kept whole)."""
    return F.regexp_extract_all(c, F.lit("(?s)."), 0)


def digit_runs(c: Column) -> Column:
    """Maximal runs of ASCII digits, in order, joined by single spaces ('' when none)."""
    return F.array_join(F.regexp_extract_all(c, F.lit("[0-9]+"), 0), " ")
