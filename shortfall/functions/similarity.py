"""Name similarity: the gestalt (Ratcliff/Obershelp) ratio and cheap upper bounds on it.

``ratio(a, b) = 2M / (len(a) + len(b))`` where ``M`` is the number of
characters in matching blocks: the longest common substring (earliest in
``a``, then in ``b``), applied again to the pieces left and right of it. When
``b`` has 200 or more characters, characters that make up more than 1% of
``b`` cannot start a match. The score is asymmetric, which is why callers say
which name goes first.

The exact score equals that of the standard library's ``difflib``. Common
substrings are found by searching for whole pieces of text, which takes a fraction
of the time of comparing characters, above all for long names. It runs in an
Arrow-batched pandas UDF, and only for pairs that survive two native upper
bounds (length and character overlap), so almost no pair reaches Python.
"""

from __future__ import annotations

import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shortfall.functions.text import code_points

# Ship the scoring function to Python workers by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default acceptance threshold for an automatic name correction (inclusive).
DEFAULT_CUTOFF = 0.75


# Stands for characters that cannot start a match. No text that Spark holds has it.
_NO_START = "\udfff"


def match_starts(b: str) -> str:
    """``b`` with each character blanked that is too frequent to start a match, as ``ratio`` needs it."""
    if len(b) < 200:
        return b
    most = len(b) // 100 + 1
    return b.translate({ord(c): _NO_START for c, n in Counter(b).items() if n > most})


def _longest_common(a: str, b: str) -> tuple[int, int, int]:
    """Places in ``a`` and ``b`` and length of their longest common substring, earliest in ``a``, then in ``b``."""
    at = size = i = 0
    while i + size < len(a):
        while i + size < len(a) and a[i:i + size + 1] in b:
            at, size = i, size + 1
        i += 1
    return at, b.find(a[at:at + size]), size


def ratio(a: str, b: str, starts: str, least: float = 0.0) -> float:
    """The gestalt ratio of ``a`` and ``b``, where ``starts`` is ``match_starts(b)``; 0 if it is found to be below ``least``."""
    total, matched, plain = len(a) + len(b), 0, starts is b
    if not total:
        return 1.0
    pieces, room = [(a, b, starts)], min(len(a), len(b))
    while pieces:
        a, b, starts = pieces.pop()
        room -= min(len(a), len(b))
        i, j, size = _longest_common(a, starts)
        if not plain:
            while i and j and a[i - 1] == b[j - 1]:
                i, j, size = i - 1, j - 1, size + 1
            while i + size < len(a) and j + size < len(b) and a[i + size] == b[j + size]:
                size += 1
        if size:
            matched += size
            for rest in ((a[:i], b[:j], starts[:j]), (a[i + size:], b[j + size:], starts[j + size:])):
                if rest[0] and rest[1]:
                    pieces.append(rest)
                    room += min(len(rest[0]), len(rest[1]))
        if 2.0 * (matched + room) / total < least:
            return 0.0
    return 2.0 * matched / total


def _gestalt_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact gestalt ratio of each (a, b) pair; null when either side is null.

    Pairs are visited grouped by ``b`` so each second sequence is prepared once
    per batch.
    """
    a, b = a.tolist(), b.tolist()
    out = [None] * len(a)
    current_b = starts = None
    order = sorted(range(len(a)), key=lambda i: (b[i] is None, b[i] or ""))
    for i in order:
        x, y = a[i], b[i]
        if x is None or y is None:
            continue
        if y != current_b:
            current_b, starts = y, match_starts(y)
        out[i] = ratio(x, current_b, starts)
    return pd.Series(out, dtype="float64")


# Declared nondeterministic only to fence it from the optimizer: a filter on
# the score must stay above the cheap native bounds, never be pushed below
# them (or below a distinct) where Python would score far more pairs.
gestalt_ratio = F.pandas_udf(_gestalt_ratio, DoubleType()).asNondeterministic()


# Room for the occurrence number below the code point in a token.
_OCCURRENCE_BITS = 20


def char_tokens(name: Column) -> Column:
    """Each character tagged with its occurrence number, as one integer token.

    ``ABA`` gives the tokens of ``A#1 B#1 A#2``, each ``code point * 2**20 +
    occurrence``. The overlap of two token sets equals the multiset
    intersection of their characters, which bounds the matched length ``M``
    from above.
    """
    cps = F.array_sort(F.transform(code_points(name), lambda c: F.ascii(c).cast("long")))
    # Among sorted characters, the distance from the first equal one tells the occurrence.
    # The sorted characters are bound to a variable, or they would be taken apart and sorted anew for each character.
    return F.transform(F.array(cps), lambda all_cps: F.transform(
        all_cps, lambda c, i: c * F.lit(1 << _OCCURRENCE_BITS) + i + F.lit(2) - F.array_position(all_cps, c)))[0]


def length_bound(len_a: Column, len_b: Column) -> Column:
    """Upper bound from lengths alone: ``2*min(la, lb)/(la + lb)``."""
    return F.lit(2.0) * F.least(len_a, len_b) / (len_a + len_b)


def overlap_bound(tokens_a: Column, tokens_b: Column, len_a: Column, len_b: Column) -> Column:
    """Upper bound from shared characters (equal to difflib's ``quick_ratio``)."""
    return F.lit(2.0) * F.size(F.array_intersect(tokens_a, tokens_b)) / (len_a + len_b)


def percent_label(score: Column) -> Column:
    """A score shown as the nearest whole percent, ties to even, e.g. ``'94%'``."""
    return F.concat(F.rint(score * F.lit(100.0)).cast("long").cast("string"), F.lit("%"))
