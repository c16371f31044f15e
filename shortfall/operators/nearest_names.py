"""The most similar cost-list name of each name, however far it is.

No name can score more than the characters that it shares in the same order allow.
So a name's candidates are scored by falling bound, and the search stops where no bound
reaches the best score so far. This happens where the names are compared, and only the best
of each name leaves the task, so names with a long common ending (such as storage advice)
do not multiply. Candidates come in bands of bounds (``FLOORS``): a name whose best score
lies within a band is settled, since all others stay below, and only the rest go
on to the next band. Most names settle in the first one, so few pairs are scored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.similarity import match_starts, ratio
from shortfall.operators import name_index
from shortfall.operators.name_index import in_tiles, indexed, near_pairs
from shortfall.session import materialize

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Least bound of each band; the last one takes every name that shares a character.
FLOORS = (0.95, 0.9, 0.85, 0.8, 0.75, 0.6, 0.4, 1e-9)


def _best(sought: str, others: Iterable[tuple[float, str]]) -> tuple[float, str]:
    """Score and name of the one most like ``sought``, from names by falling bound; ties go to the greatest name."""
    starts, best = match_starts(sought), (0.0, "")
    for bound, other in others:
        if bound < best[0]:
            break
        best = max(best, (ratio(other, sought, starts, best[0]), other))
    return best


def _best_of_each(left: DataFrame, right: DataFrame, floor: float) -> DataFrame:
    """``name, nearest, score`` of the best of all pairs whose bound reaches ``floor``."""

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        names, others, found = ours["name"].to_pylist(), theirs["name"].to_pylist(), []
        for one, two, bound in near_pairs(ours, theirs, floor):
            order = np.lexsort((-bound, one))
            one, two, bound = one[order], two[order], bound[order]
            places, firsts = np.unique(one, return_index=True)
            for place, first, last in zip(places.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(one)]):
                candidates = ((b, others[i]) for b, i in zip(bound[first:last], two[first:last]))
                found.append((names[place], *_best(names[place], candidates)))
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"name": pa.array(columns[0], "string"), "score": pa.array(columns[1], "double"), "nearest": pa.array(columns[2], "string")})

    best = F.max(F.struct("score", "nearest")).alias("best")
    found = in_tiles(left, right, max(name_index.BROADCAST_KEYS, 16), search, "name string, score double, nearest string")
    return found.where("score > 0").groupBy("name").agg(best).select("name", "best.nearest", "best.score")


def nearest_names(names: DataFrame, cost_names: DataFrame, floors: Sequence[float] = FLOORS) -> DataFrame:
    """``name, nearest, score`` for each of ``names`` that has a similarity of at least the last floor to one of ``cost_names``.

    Both hold distinct non-null names in a column ``name``. ``floors`` are the least
    bounds of the bands, falling.
    """
    left, right = indexed(names, cost_names)
    settled = []
    for floor in floors:
        best = materialize(_best_of_each(left, right, floor).where(F.col("score") >= floor))
        settled.append(best)
        left = materialize(left.join(best, "name", "left_anti"))
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled).select("name", "nearest", "score")
