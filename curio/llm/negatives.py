"""Hard negatives by a multiway hyperplane tree (GNAT).

Every node of the tree has a few split points, and a vector belongs to the nearest one.
A node stores, for each split point and each branch, the range of distances between
them.  One more coordinate makes all vectors equally long, so a window of inner
products is an annulus of distances around the query.  A branch whose range misses the annulus
seen from any split point holds nothing of interest, and what is left is
compared exactly in the leaves.

Each search runs twice: in a query's own leaf, which narrows its windows to what
could still enter the result, and then in all leaves that these windows reach.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.llm.search import matrix, meet, sample, usable_vectors
from curio.llm.tables import stored

#: Vectors from which the split points are chosen, branches of a node, vectors in a leaf on average, and most leaves.
SAMPLE, BRANCHES, LEAF, MOST_LEAVES = 16_384, 8, 2048, 4096

WINDOWS = "array<struct<name: long, low: double, high: double>>"


class Node(NamedTuple):
    points: np.ndarray    # split points
    below: list[int]      # node or leaf of each


class Tree(NamedTuple):
    nodes: dict[int, Node]    # parents before their branches; other numbers are leaves
    length: float             # common square length of all vectors

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes them equally long."""
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.length - (vectors ** 2).sum(1)))])

    def walk(self, lifted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, rows in it, their distances to its split points, their branches) of each node."""
        at = np.zeros(len(lifted), int)
        for number, node in self.nodes.items():
            rows = np.flatnonzero(at == number)
            distances = _distances(lifted[rows], node.points)
            branch = distances.argmin(axis=1)
            at[rows] = np.array(node.below)[branch]
            yield number, rows, distances, branch

    def leaves(self, lifted: np.ndarray) -> np.ndarray:
        at = np.zeros(len(lifted), np.int64)
        for number, rows, _, branch in self.walk(lifted):
            at[rows] = np.array(self.nodes[number].below)[branch]
        return at


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T))


def _split_points(vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Points far from each other, one by one; fewer where the vectors are equal."""
    some = vectors[random.permutation(len(vectors))[:BRANCHES * 3]]
    chosen, near = [0], _distances(some, some[:1])[:, 0]
    while len(chosen) < BRANCHES and near.max() > 1e-6 * (1 + np.abs(some).max()):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distances(some, some[chosen[-1:]])[:, 0])
    return some[chosen]


def grow(vectors: np.ndarray, length: float, leaves: int) -> Tree:
    """A tree of about ``leaves`` leaves, the fullest split first."""
    tree, random, last = Tree({}, length), np.random.default_rng(0), 0
    lifted = tree.lifted(vectors) if len(vectors) else vectors
    open_leaves = [(-len(lifted), 0, np.arange(len(lifted)))]
    while open_leaves and len(tree.nodes) * (BRANCHES - 1) + 1 < leaves:
        size, number, rows = heapq.heappop(open_leaves)
        if -size < 2 * BRANCHES or len(points := _split_points(lifted[rows], random)) < 2:
            continue
        branch = _distances(lifted[rows], points).argmin(axis=1)
        tree.nodes[number] = Node(points, list(range(last + 1, last + 1 + len(points))))
        for k, below in enumerate(tree.nodes[number].below):
            heapq.heappush(open_leaves, (-int((branch == k).sum()), below, rows[branch == k]))
        last += len(points)
    return tree


def _ranges(rows: DataFrame, tree: Tree) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Least and greatest distance from each split point (row) to each branch (column) of every node, over all vectors."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, found = shared.value, {}
        for batch in batches:
            for number, _, distances, branch in tree.walk(tree.lifted(matrix(batch["embedding"]))) if batch.num_rows else ():
                for k in np.unique(branch):
                    own = distances[branch == k]
                    low, high = found.get((number, k), (np.inf, -np.inf))
                    found[number, k] = np.minimum(low, own.min(axis=0)), np.maximum(high, own.max(axis=0))
        lines = [(n, k, i, a, b) for (n, k), (low, high) in found.items() for i, (a, b) in enumerate(zip(low, high, strict=True))]
        names = ("node", "branch", "point", "low", "high")
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[c] for x in lines], pa.int64() if c < 3 else pa.float64()) for c in range(5)], list(names))

    found = (rows.select("embedding").mapInArrow(measure, "node long, branch long, point long, low double, high double")
             .groupBy("node", "branch", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect())
    out = {n: (np.full((len(x.points),) * 2, np.inf), np.full((len(x.points),) * 2, -np.inf)) for n, x in tree.nodes.items()}
    for x in found:
        out[x.node][0][x.point, x.branch], out[x.node][1][x.point, x.branch] = x.low, x.high
    return out


def reached(tree: Tree, ranges: dict, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[int]:
    """Leaves that may hold vectors whose inner product with ``query`` lies in any window from ``low`` to ``high``."""
    square = float((query ** 2).sum()) + tree.length
    inner, outer = (np.sqrt(np.maximum(0, square - 2 * x)) for x in (high, low))
    slack = 1e-6 * (1 + math.sqrt(square))  # for rounding
    inner, outer = inner - slack, outer + slack
    lifted, out, queue = np.append(query, 0.0), [], [0]
    while queue:
        number = queue.pop()
        if number not in tree.nodes:
            out.append(number)
            continue
        away = np.sqrt(((tree.nodes[number].points - lifted) ** 2).sum(1))[:, None]
        first, last = np.maximum(away - outer, inner - away), away + outer    # point x window
        nearest, farthest = ranges[number]                                    # point x branch
        meets = (nearest[:, :, None] <= last[:, None]) & (farthest[:, :, None] >= first[:, None])
        queue += [tree.nodes[number].below[k] for k in np.flatnonzero(meets.all(axis=0).any(axis=1))]
    return out


def _in_windows(queries: pa.Table, rows: pa.Table, k: int, same: bool) -> pa.Table:
    """The ``k`` rows of the highest inner product in every window of every query, of the same or another label."""
    ids, labels, right = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["embedding"])
    names, asked = queries["label"].to_numpy(), queries["query_id"].to_numpy()
    windows = queries["windows"].to_pylist()
    out: list[tuple] = []
    for at in range(0, len(asked), 512):
        scores = matrix(queries["embedding"][at:at + 512]) @ right.T
        for q, own in enumerate(scores, at):
            fits = ((labels == names[q]) == same) & (ids != asked[q])
            for window in windows[q]:
                some = np.flatnonzero(fits & (own * 100 >= window["low"]) & (own * 100 <= window["high"]))
                if len(some) > 4 * k:
                    some = some[own[some] >= np.partition(own[some], len(some) - k)[len(some) - k]]
                best = some[np.lexsort((ids[some], -own[some]))[:k]]
                out += [(asked[q], window["name"], ids[x], own[x]) for x in best]
    kinds = (("query_id", pa.int64()), ("name", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))
    return pa.table({name: pa.array([x[c] for x in out], kind) for c, (name, kind) in enumerate(kinds)})


class Searcher:
    """A tree over all of ``rows`` and the search for the best rows in windows of inner products."""

    def __init__(self, rows: DataFrame):
        total, length = rows.agg(F.count("*"), F.max(F.aggregate(
            "embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()
        self.tree = grow(sample(rows, SAMPLE), length or 0.0, min(MOST_LEAVES, total // LEAF + 1))
        self.kind = rows.schema["embedding"].dataType.simpleString()
        self.shared = rows.sparkSession.sparkContext.broadcast((self.tree, _ranges(rows, self.tree)))
        shared = self.shared

        def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, _ = shared.value
            for batch in batches:
                if batch.num_rows:
                    yield batch.append_column("leaf", pa.array(tree.leaves(tree.lifted(matrix(batch["embedding"])))))

        self.rows = stored(rows.select("vec_id", "label", "embedding").mapInArrow(
            leaves, f"vec_id long, label long, embedding {self.kind}, leaf long"), "tree-leaves")

    def _visit(self, queries: DataFrame, k: int, same: bool, home: bool) -> DataFrame:
        shared = self.shared

        def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, ranges = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = matrix(batch["embedding"])
                if home:
                    leaves = [[x] for x in tree.leaves(np.column_stack([vectors, np.zeros(len(vectors))]))]
                else:
                    bounds = [np.array([(x["low"] / 100, x["high"] / 100) for x in own]) for own in batch["windows"].to_pylist()]
                    leaves = [reached(tree, ranges, x, *own.T) for x, own in zip(vectors, bounds, strict=True)]
                for at in range(0, len(leaves), 64):
                    own = leaves[at:at + 64]
                    again = pa.array(np.repeat(np.arange(at, at + len(own)), [len(x) for x in own]))
                    yield batch.take(again).append_column("leaf", pa.array([x for leaf in own for x in leaf], pa.int64()))

        asked = queries.select("query_id", "label", "embedding", "windows").mapInArrow(
            routes, f"query_id long, label long, embedding {self.kind}, windows {WINDOWS}, leaf long")
        found = meet(asked, self.rows, ["leaf"], lambda a, b: _in_windows(a, b, k, same),
                     "query_id long, name long, vec_id long, score double")
        order = Window.partitionBy("query_id", "name").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def best(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows (``query_id``, ``name``, ``vec_id``, ``score``, ``rank``) in each of the queries' ``windows``.

        Windows hold a hundred times the inner products.  ``same`` asks for rows of
        the query's own label, otherwise for those of any other.
        """
        queries = stored(queries, "tree-queries")
        bounds = (self._visit(queries, k, same, home=True).where(F.col("rank") == k)
                  .groupBy("query_id").agg(F.map_from_entries(F.collect_list(F.struct("name", F.col("score") * 100))).alias("bounds")))
        narrower = F.transform("windows", lambda x: F.struct(
            x["name"].alias("name"), F.greatest(x.low, F.try_element_at("bounds", x["name"])).alias("low"), x.high.alias("high")))
        return self._visit(stored(queries.join(bounds, "query_id", "left").withColumn("windows", narrower).drop("bounds"), "tree-queries"),
                           k, same, home=False)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Rows of other labels that are nearly as near to an anchor as its positives.

    ``vectors`` have ``vec_id``, ``label`` and ``embedding``; ``anchors`` hold the ``vec_id`` of
    those to mine for.  An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product.  For each, the ``negatives`` best rows of other labels are returned whose
    inner product is ``low`` to ``high`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.  Equal scores are ranked by
    ``vec_id``.  Anchors without positives, and positives without such rows, give none.  Rows
    without an id or label and vectors that are null or hold null or non-finite components take no part;
    of rows with one id the smallest counts.
    """
    rows = usable_vectors(vectors, "label").withColumn("label", F.col("label").cast("long"))
    searcher = Searcher(rows)
    asked = stored(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
                   .select(F.col("vec_id").alias("query_id"), "label", "embedding"), "tree-anchors")
    every = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(searcher.best(asked.withColumn("windows", every), positives, same=True)
                  .select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.struct(F.col("positive_id").alias("name"), (F.col("positive_score") * low).alias("low"),
                      (F.col("positive_score") * high).alias("high"))
    windows = near.groupBy("query_id").agg(F.collect_list(window).alias("windows"))
    found = searcher.best(asked.join(windows, "query_id"), negatives, same=False)
    return (found.withColumnRenamed("name", "positive_id").join(near, ["query_id", "positive_id"])
            .select(F.col("query_id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
