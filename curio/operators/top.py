"""Pick one row per key.

Implemented as a ``min``/``max`` over a struct whose leading fields are the
sort key.  Unlike ``row_number()`` over a window this is an aggregate: every
map task reduces its rows to one per key before the shuffle, so a key holding
a third of all rows never lands whole in one task.  Rows tied on the whole
sort key are broken by the rest of the row, so the choice is deterministic
under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_parts(order: Sequence[Column | str], descending: bool, nulls_last: bool) -> list[Column]:
    parts = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        # Struct comparison ranks NULL lowest.  Under min that puts NULL
        # first, under max last; a leading flag flips it where needed.
        if nulls_last and not descending:
            parts.append(c.isNull().alias(f"_n{i}"))
        elif not nulls_last and descending:
            parts.append(c.isNull().alias(f"_n{i}"))
        parts.append(c.alias(f"_k{i}"))
    return parts


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *,
                  descending: bool = False, nulls_last: bool = True,
                  payload: Sequence[str] | None = None) -> DataFrame:
    """The first row per ``keys`` when rows are sorted by ``order``.

    All sort columns go in one direction; negate a numeric column to mix
    directions.  Returns ``keys`` plus ``payload`` (default: all other columns).
    """
    keys = list(keys)
    payload = [c for c in (payload or df.columns) if c not in keys]
    pick = F.struct(*_sort_parts(order, descending, nulls_last),
                    F.struct(*[F.col(c) for c in payload]).alias("_row"))
    agg = F.max(pick) if descending else F.min(pick)
    return (df.groupBy(*keys).agg(agg.alias("_pick"))
              .select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in payload]))
