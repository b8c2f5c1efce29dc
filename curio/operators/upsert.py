"""Upserts (replace on key) and surrogate keys, as DataFrame operations.

Parquet tables cannot be updated in place, so an upsert returns the merged
table as a new DataFrame; a sink writes it out (see ``curio.sinks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.operators.top import first_per_key
from curio.session import ensure_checkpoint_dir


class KeyConflictError(ValueError):
    """Raised when several different rows claim one key."""


def key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys carried by more than one distinct row, with the number of variants."""
    return (df.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") > 1))


def latest_updates(updates: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None,
                   *, descending: bool = True, nulls_last: bool = True) -> DataFrame:
    """One update per key: the first by ``order_by``.

    Without ``order_by`` updates must agree per key; differing rows raise
    :class:`KeyConflictError` (an ``ON CONFLICT`` clause would abort too).
    """
    keyed = updates.dropna(subset=list(keys))
    if order_by is None:
        distinct = keyed.distinct()
        conflicts = key_conflicts(distinct, keys)
        if conflicts.limit(1).count() > 0:
            sample = [r.asDict() for r in conflicts.limit(5).collect()]
            raise KeyConflictError(f"several rows per key {list(keys)}, e.g. {sample}")
        return distinct
    return first_per_key(keyed, keys, order_by, descending=descending, nulls_last=nulls_last,
                         payload=[c for c in updates.columns if c not in keys])


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           order_by: Sequence[Column | str] | None = None, *, descending: bool = True,
           unique: bool = False, null_safe: bool = False) -> DataFrame:
    """Replace target rows whose key has an update, add new keys, keep the rest.

    A NULL in an update overwrites the stored value; updates without a key
    are dropped (``unique`` skips the per-key reduction when updates are
    already one per key); target rows with a NULL key pass through unchanged.
    With ``null_safe`` a NULL is an ordinary key value on both sides.  The
    result has the target's columns and order.
    """
    cols = target.columns
    if null_safe:
        winners = (updates.select(*cols) if unique else
                   first_per_key(updates, keys, order_by or [], descending=descending,
                                 payload=[c for c in cols if c not in keys]).select(*cols))
        wk = winners.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = None
        for k in keys:
            eq = target[k].eqNullSafe(wk[f"_k_{k}"])
            cond = eq if cond is None else cond & eq
        return target.join(wk, cond, "left_anti").unionByName(winners)
    if unique:
        # The caller guarantees one update per key.
        winners = updates.dropna(subset=list(keys)).select(*cols)
    else:
        winners = latest_updates(updates.select(*cols, *[c for c in updates.columns if c not in cols]),
                                 keys, order_by, descending=descending).select(*cols)
    kept = target.join(winners.select(*keys), list(keys), "left_anti")
    return kept.unionByName(winners)


def assign_keys(df: DataFrame, order_by: Sequence[Column | str], name: str = "id", *,
                distributed: bool = False, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order_by`` order (ascending, NULLs last).

    By default the numbering runs in one task, which suits dimensions
    already reduced to a handful of codes.  With ``distributed`` the rows
    are range-partitioned by the order (pinned by a reliable checkpoint so
    every use sees the same partitions), each partition's row count becomes
    its offset (one row per partition, broadcast), and rows are numbered
    within their partition, so no task holds more than one range.
    """
    order = [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order_by]
    if not distributed:
        return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    within = Window.partitionBy("_part").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_part")
            .select((F.col("_off") + F.row_number().over(within)).cast("int").alias(name), *df.columns))
