"""Queries against rows in blocks of bounded size, for searches among vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.llm.tables import stored

#: Rows and queries that meet in one task.
BLOCK = 8192


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as one array in double precision."""
    flat = np.asarray(pc.list_flatten(column), np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def usable_vectors(vectors: DataFrame, *columns: str, zero: bool = True, size: int | None = None) -> DataFrame:
    """``vec_id``, ``columns`` and ``embedding`` of the vectors that can be searched, stored.

    Left out are rows without an id or without one of ``columns``, vectors that are null or
    empty or hold null or non-finite components, with ``zero=False`` also those of zeros
    only, and vectors of another length than ``size``, by default the length that most have.  Of rows with the
    same ``vec_id`` the smallest counts.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    if not zero:
        good = good & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", *columns, "embedding").dropna().where(good)
    if size is None:
        sizes = rows.groupBy(F.size("embedding").alias("size")).count()
        size = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    rows = rows.where(F.size("embedding") == (size or 0)).groupBy("vec_id").agg(F.min(F.struct(*columns, "embedding")).alias("row"))
    return stored(rows.select("vec_id", "row.*"), "search-vectors")


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` of the vectors, chosen by a hash of their ids."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("embedding").toArrow()["embedding"]
    return matrix(found)


def meet(queries: DataFrame, rows: DataFrame, keys: Sequence[str],
         compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(queries, rows)`` for every key that both sides have.

    ``queries`` have a ``query_id`` and ``rows`` a ``vec_id``.  Where a key has more than about
    ``BLOCK`` of either, they are cut into parts, and each pair of parts is a task of its own.
    """
    keys = list(keys)

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias(name))

    def dealt(df: DataFrame, own: str, name: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(F.col(name)), F.col(own)).alias("part_" + own)
        every: Column = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("part_" + other)
        return df.join(sizes, keys).select(*df.columns, part, every)

    sizes = stored(parts(queries, "queries").join(parts(rows, "rows"), keys), "search-blocks")
    groups = [*keys, "part_queries", "part_rows"]
    left, right = dealt(queries, "queries", "query_id", "rows"), dealt(rows, "rows", "vec_id", "queries")
    return left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(
        lambda a, b: compare(a, b) if len(a) and len(b) else empty(schema), schema)


def empty(schema: str) -> pa.Table:
    """A table without rows; ``schema`` lists columns of type long, double or int."""
    kinds = {"long": pa.int64(), "double": pa.float64(), "int": pa.int32()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(","))]).empty_table()
