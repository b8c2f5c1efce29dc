"""Snapshots and versioned history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.schemas import OPEN_END


def on_latest(df: DataFrame, col: Column | str) -> DataFrame:
    """Rows whose ``col`` equals its greatest value over the whole frame.

    The greatest value is a one-row aggregate of the same frame, joined back
    on equality and broadcast (its size is one row).  Both sides live in one
    plan, so Spark reuses the shuffle they share instead of computing the
    frame's input twice.
    """
    c = F.col(col) if isinstance(col, str) else col
    df = df.where(c.isNotNull())  # the join drops NULLs anyway; filtering both sides alike lets Spark share their input
    latest = df.select(F.max(c).alias("_latest"))
    return df.join(F.broadcast(latest), c == F.col("_latest")).drop("_latest")


def newest_rows(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows with their key's greatest ``ts``, all of them where several share it."""
    newest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(newest, [*keys, ts], "left_semi")


def in_force(points: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, since: str, value: str) -> DataFrame:
    """``points`` with the ``value`` of their key's newest fact before the time ``at`` (NULL if there is none).

    Points and facts are put on one time line per key and read in order, so no
    join compares every point with every fact.  A fact has one row per key and time ``since``.
    """
    known = F.struct(F.col(value)).alias("_fact")
    line = points.select(*keys, F.col(at).alias("_t"), F.lit(0).alias("_kind"), F.struct(*points.columns).alias("_point")).unionByName(
        facts.select(*keys, F.col(since).alias("_t"), F.lit(1).alias("_kind"), known), allowMissingColumns=True)
    before = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    return (line.withColumn("_last", F.last("_fact", ignorenulls=True).over(before)).where("_kind = 0")
            .select("_point.*", F.col(f"_last.{value}").alias(value)))


def scd2(snapshots: DataFrame, keys: Sequence[str], ts: str, tracked: Sequence[str], *,
         open_end: str = OPEN_END, carried: Sequence[str] = ()) -> DataFrame:
    """Collapse periodic snapshots into versions with validity intervals.

    A version starts at a key's first snapshot and wherever a tracked value
    differs (NULL-safely) from the previous snapshot.  ``valid_to`` is the next
    version's ``valid_from`` or ``open_end``; only the last is current.  The
    window holds one key's snapshots, which grow with days, not with fetches.
    ``carried`` columns come along from the version's first snapshot.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(ts))
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (snapshots.select(*keys, ts, *tracked, *carried)
              .withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_start", F.col("_first") | changed)
              .where("_start"))
    w2 = Window.partitionBy(*keys).orderBy(F.col(ts))
    nxt = F.lead(ts).over(w2)
    return starts.select(
        *keys,
        F.col(ts).alias("valid_from"),
        F.coalesce(nxt, F.lit(open_end).cast("timestamp_ntz")).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *tracked, *carried,
    )


def above_high_water(source: DataFrame, col: Column | str, target: DataFrame,
                     target_col: Column | str, *, compare_as: str | None = None) -> DataFrame:
    """Rows of ``source`` whose ``col`` exceeds the greatest ``target_col``.

    The mark is the greatest value in the target column's own type; with
    ``compare_as`` both sides are cast to that type before comparing.  An
    empty target has no mark, so every row is returned.
    """
    s = F.col(col) if isinstance(col, str) else col
    t = F.col(target_col) if isinstance(target_col, str) else target_col
    mark = target.select(F.max(t)).scalar()
    if compare_as is not None:
        s, mark = s.cast(compare_as), mark.cast(compare_as)
    return source.where(mark.isNull() | (s > mark))
