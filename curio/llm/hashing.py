"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by several random projections, each cut into cells of equal
width.  Projections of a difference are normally distributed with the distance as their
deviation, so for a query the chance that a neighbour lies in a bucket is a
product of known shares.  Each query visits the perturbed buckets of every table in the order
of these chances, until they add up to what the wanted recall needs.  The nearest
vectors of all visited buckets are merged and ranked by their exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.llm.search import matrix, meet, sample, usable_vectors
from curio.sources.tables import read_table

#: Vectors from which the width of cells and the neighbours' distance are estimated.
SAMPLE = 4096
#: Width of a cell in standard deviations of the projected vectors.
WIDTH = 3.0

_Z = np.linspace(-8, 8, 4001)
_SHARE = np.array([0.5 * (1 + math.erf(z / math.sqrt(2))) for z in _Z])


class Tables(NamedTuple):
    lines: np.ndarray    # table x hash x dimension
    shift: np.ndarray    # table x hash
    width: float
    radius: float        # distance at which a neighbour is expected

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Projections in cell widths; their whole parts are the cells."""
        return vectors @ self.lines[table].T / self.width + self.shift[table]


def _neighbour_distance(vectors: np.ndarray, total: int, k: int) -> float:
    """Typical distance of the ``k``-th neighbour among ``total`` vectors, estimated from some of them; rather too large than too small."""
    some = vectors[:256]
    squares = (some ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * some @ vectors.T
    squares[np.arange(len(some)), np.arange(len(some))] = np.inf
    rank = min(len(vectors) - 2, round(k * len(vectors) / total)) if len(vectors) > 1 else 0
    distances = np.sqrt(np.maximum(0, np.partition(squares, max(0, rank), axis=1)[:, max(0, rank)]))
    finite = distances[np.isfinite(distances)]
    return float(finite.mean()) if len(finite) else 1.0


def fit_tables(vectors: np.ndarray, total: int, k: int, tables: int, seed: int = 0) -> Tables:
    """Random hash tables; they get one hash more for every fivefold number of vectors."""
    hashes = max(2, round(math.log(max(total, 1), 5)))
    random = np.random.default_rng(seed)
    lines = random.normal(size=(tables, hashes, vectors.shape[1]))
    width = WIDTH * float((vectors @ lines.reshape(-1, vectors.shape[1]).T).std(axis=0).mean())
    radius = _neighbour_distance(vectors, total, k)
    return Tables(lines, random.uniform(size=(tables, hashes)), width or 1.0, max(radius, 1e-9))


def probes(place: np.ndarray, spread: float, chance: float) -> Iterator[tuple[int, ...]]:
    """Buckets around ``place`` in falling order of the chance to hold a neighbour, until the chances sum to ``chance``.

    ``spread`` is the deviation of a neighbour's projection, in cell widths.
    """
    home = np.floor(place)
    reach = math.ceil(5 * spread) + 1
    cells = home[:, None] + np.arange(-reach, reach + 1)
    edges = (cells - place[:, None]) / spread
    share = np.interp(edges + 1 / spread, _Z, _SHARE) - np.interp(edges, _Z, _SHARE)
    order = np.argsort(-share, axis=1, kind="stable")
    cells = np.take_along_axis(cells, order, 1).astype(int).tolist()
    share = np.take_along_axis(share, order, 1).tolist()
    heap = [(-math.prod(x[0] for x in share), (0,) * len(place), 0)]
    while heap and chance > 0:
        found, ranks, changed = heapq.heappop(heap)
        if found == 0:
            return
        yield tuple(own[rank] for own, rank in zip(cells, ranks, strict=True))
        chance += found
        for k in range(changed, len(ranks)):  # each bucket is reached from one other only
            if ranks[k] + 1 < len(cells[k]):
                after = (*ranks[:k], ranks[k] + 1, *ranks[k + 1:])
                heapq.heappush(heap, (-math.prod(x[r] for x, r in zip(share, after, strict=True)), after, k))


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number for the cells of each row."""
    out = np.zeros(len(cells), np.uint64)
    for column in cells.astype(np.int64).view(np.uint64).T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95, tables: int = 4) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each row of ``queries`` by Euclidean distance, the row itself left out.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the distance in double precision; equal
    distances are ranked by ``vec_id``.  ``recall`` is the share of true neighbours to aim at.  Vectors that
    are null, zero or hold null or non-finite components take no part, neither do rows
    without an id; of rows with one id the smallest vector counts.  Empty tables give no rows.
    """
    rows = usable_vectors(vectors, zero=False)
    known, total = sample(rows, SAMPLE), rows.count()
    asked = usable_vectors(queries, zero=False, size=known.shape[1]).withColumnRenamed("vec_id", "query_id")
    shared = rows.sparkSession.sparkContext.broadcast(fit_tables(known if total else np.ones((1, 1)), total, k, tables))
    chance = 1 - (1 - recall) ** (1 / tables)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(tables) if batch.num_rows else ():
                keys = _bucket(np.floor(shared.value.places(matrix(batch["embedding"]), table)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), table)), pa.array(keys), batch["vec_id"], batch["embedding"]],
                    ["table", "bucket", "vec_id", "embedding"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for table in range(tables) if batch.num_rows else ():
                places = fitted.places(matrix(batch["embedding"]), table)
                for at, place in enumerate(places):
                    buckets = _bucket(np.array(list(probes(place, fitted.radius / fitted.width, chance))))
                    one = pa.array(np.full(len(buckets), at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(buckets), table)), pa.array(buckets), batch["query_id"].take(one), batch["embedding"].take(one)],
                        ["table", "bucket", "query_id", "embedding"])

    kind = rows.schema["embedding"].dataType.simpleString()
    found = meet(asked.mapInArrow(visits, f"table long, bucket long, query_id long, embedding {kind}"),
                 rows.mapInArrow(index, f"table long, bucket long, vec_id long, embedding {kind}"),
                 ["table", "bucket"], lambda a, b: _nearest(a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of each query, by exact distance."""
    ids, asked = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    left, right = matrix(queries["embedding"]), matrix(rows["embedding"])
    squares = (right ** 2).sum(1)
    out: list[tuple] = []
    for at in range(0, len(asked), 512):
        own = left[at:at + 512]
        near = squares - 2 * own @ right.T
        near[asked[at:at + 512, None] == ids] = np.inf
        last = np.partition(near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (1 + squares.max() + (own ** 2).sum(1))
        for q, x in enumerate(near):
            some = np.flatnonzero((x <= last[q] + slack[q]) & np.isfinite(x))
            exact = np.sqrt(((right[some] - own[q]) ** 2).sum(1))
            best = np.lexsort((ids[some], exact))[:k]
            out.append((np.full(len(best), asked[at + q]), ids[some[best]], exact[best]))
    return pa.table({name: np.concatenate([x[n] for x in out]) for n, name in enumerate(("query_id", "vec_id", "score"))})


def neighbours_of_hundredth(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest stored vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
