"""Join patterns that take more than one built-in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is NOT IN ``other.other_col``, with SQL semantics.

    A NULL among the excluded values makes every comparison unknown, so no
    row qualifies; a NULL in ``col`` never qualifies either.  The excluded
    values are made distinct before the anti join, and the NULL test is a
    scalar subquery, so no side is collected.
    """
    excluded = other.select(F.col(other_col).alias("_x"))
    has_null = excluded.select(F.max(F.col("_x").isNull().cast("int"))).scalar()
    kept = df.join(excluded.where(F.col("_x").isNotNull()).distinct(), F.col(col) == F.col("_x"), "left_anti")
    return kept.where(F.col(col).isNotNull() & (F.coalesce(has_null, F.lit(0)) == F.lit(0)))


def fill_from(df: DataFrame, on: str, dim: DataFrame, dim_key: str, dim_value: str, target: str) -> DataFrame:
    """Fill NULLs of ``target`` with the least ``dim_value`` of the dimension rows
    whose ``dim_key`` equals ``df.on``.

    The dimension is reduced to one row per key first, so the join never
    fans out.
    """
    reduced = (dim.where(F.col(dim_key).isNotNull() & F.col(dim_value).isNotNull())
               .groupBy(F.col(dim_key).alias("_fk")).agg(F.min(dim_value).alias("_fv")))
    joined = df.join(reduced, df[on] == reduced["_fk"], "left")
    return joined.withColumn(target, F.coalesce(F.col(target), F.col("_fv"))).drop("_fk", "_fv")


def semi(df: DataFrame, other: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (``IN`` / ``EXISTS``); duplicates of ``df`` kept."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*keys).distinct(), keys, "left_semi")
