"""Near-duplicate vectors by quantised tile products.

Vectors of one label are dealt over tiles of bounded size, and each pair of tiles
is one task.  There, the products of vectors quantised to 8 bits give every cosine
up to a rigorous error: the length of each vector's quantisation error is known.
Only pairs that the bound leaves open are computed again in double precision.

A task returns counts and a spanning forest of its links, never the pairs.  Equal vectors
are compared once and counted with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm.tables import connected_components, stored
from curio.sources.tables import read_table

#: Vectors in a tile, on average.
TILE = 2048
#: Dimensions whose 8-bit products sum exactly in single precision.
EXACT = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, scale and length of the error of each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    return values, scale, np.linalg.norm(unit - values * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors) whose cosine is at least ``threshold``."""
    (a, scale_a, error_a), (b, scale_b, error_b) = quantise(left), quantise(right)
    product = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT):
        product += a[:, at:at + EXACT].astype(np.float32) @ b[:, at:at + EXACT].astype(np.float32).T
    product *= scale_a[:, None] * scale_b
    bound = error_a[:, None] + (1 + error_a[:, None]) * error_b + 1e-9
    i, j = np.nonzero(product + bound >= threshold)
    sure = (product - bound)[i, j] >= threshold
    del product, bound
    for at in range(0, len(i), 1 << 16):
        part = np.flatnonzero(~sure[at:at + (1 << 16)]) + at
        sure[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= threshold
    return i[sure], j[sure]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``n`` rows over the links a-b."""
    low, before = np.arange(n), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
    return low


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of the same ``label`` whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable, itself included) and ``kept``, whether they are
    equal.  Rows without a label, and vectors that are null, zero, or hold null or
    non-finite components, link with nothing.  Vectors of different lengths aren't compared.
    Each ``vec_id`` is returned once; of usable rows with the same one the smallest counts.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        tile = table["tile"].to_numpy()
        unit = np.stack(table["embedding"].to_numpy()).astype(np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        low, high = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        if table["low"][0].as_py() == table["high"][0].as_py():
            i, j = linked_pairs(unit, unit, threshold)
            i, j = i[i < j], j[i < j]
        elif tile.min() == tile.max():
            i = j = np.zeros(0, int)
        else:
            i, j = linked_pairs(unit[low], unit[high], threshold)
            i, j = low[i], high[j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = _forest(len(ids), i, j)
        some = np.flatnonzero(links)
        return pa.table({"first_id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    rows = vectors.select("vec_id", "label", "embedding")
    usable = stored(rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable("embedding"))
                    .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
                    .withColumn("width", F.size("embedding")), "vectors")
    distinct = stored(usable.groupBy("label", "width", "embedding")
                      .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    tiles = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = (distinct.join(tiles, ["label", "width"])
             .withColumn("tile", F.pmod(F.xxhash64("first_id"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
             .drop("other", "tiles"))
    found = stored(dealt.groupBy("label", "width", "low", "high")
                   .applyInArrow(compare, "first_id long, links long, root long"), "vector-links")
    components = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    members = (usable.join(distinct, ["label", "width", "embedding"]).select("vec_id", "first_id", "copies")
               .join(links, "first_id", "left").join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
               .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "first_id").alias("component_id")))
    return (rows.select("vec_id").distinct().join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored vectors: same label, cosine of 0.98 or more."""
    return near_duplicates(read_table(spark, root, "embeddings"))
