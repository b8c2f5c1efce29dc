"""Similarity join on word n-grams by vertical partitioning.

All n-grams have one global order, that of their hashes.  It is cut into
fragments, and every document's n-gram set is cut at the same places:

* **Candidates.** Two sets whose Jaccard similarity reaches the threshold
  differ in at most ``D`` n-grams.  Cut into more than ``D`` fragments, they
  agree on a whole fragment.  So documents are joined on fragment hashes, and no
  similar pair is missed, however frequent single n-grams are.
* **Overlap.** For each candidate pair the overlap is counted within each
  fragment on its own, and the counts are summed per pair.

Groups of copies stay linear.  Of documents with equal sets only the first is compared.  In each fragment group
every document is first compared with the smallest id only.  The pairs left to
compare are those between components.  Overlaps are counted only for pairs that their
bitmaps don't rule out: each bit holds the parity of the n-grams hashed to it, so two sets
differ in at least as many n-grams as their bitmaps in bits.

Texts are never moved: each step picks its documents where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.llm.tables import connected_components, likely_in, one_per_id, stored
from curio.llm.text import distinct_shingles, mix
from curio.session import limit_batches
from curio.sources.tables import read_table

#: Parts of the global order in which overlaps are counted separately.
PARTS = 8
#: Of these, the ones that are compared first.
FIRST_PARTS = 2
#: 64-bit words of a set's parity bitmap.
BITMAP = 8


def _size_levels(percent: int, size: int) -> Iterator[tuple[int, int]]:
    """(level, largest size of the level) of each level in which a set of ``size`` meets similar ones.

    A pair is compared in the level of its larger set.
    """
    ratio = max(1.3, 102 / percent)
    largest_partner = size * 100 // percent
    level, low = 0, 1
    while low <= largest_partner:
        high = max(low + 1, int(low * ratio))
        if size < high:
            yield level, high - 1
        level, low = level + 1, high


def _fragments(grams: np.ndarray, level: int, largest: int, percent: int) -> np.ndarray:
    """Hashes of the fragments on which a similar set may agree."""
    differences = 2 * largest * (100 - percent) // (100 + percent)
    spare = differences // 10 + 2 if differences else 0
    count = differences + 1 + spare
    fragment = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    filled, first = np.unique(fragment, return_index=True)
    keys = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), first)
    if count - len(filled) > spare:  # sets with many empty fragments may agree on empty ones only
        empty = np.setdiff1d(np.arange(count, dtype=np.uint64), filled)
        filled, keys = np.append(filled, empty), np.append(keys, np.zeros(len(empty), np.uint64))
    return mix(keys + mix(filled + np.uint64(level << 32)))


def _signature(grams: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(np.add.reduce(mix(grams + np.uint64(len(grams))))) if len(grams) else 0


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _parities(grams: np.ndarray) -> np.ndarray:
    """A bit for each of ``64 * BITMAP`` ranges of hashes: whether the set has an odd number there."""
    width = 64 * BITMAP
    odd = np.bincount((grams >> np.uint64(32)).astype(np.int64) * width >> 32, minlength=width) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def shingle_sets(documents: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``signature`` (equal for equal sets) and ``bitmap`` of every document."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), _signature(grams), _parities(grams))
                     for _, grams in distinct_shingles(batch.column(1), n, True)]
            bits = pa.array(np.concatenate([np.zeros(0, np.int64), *(x[2] for x in found)]))
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * BITMAP)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.int64()), _signed([x[1] for x in found]),
                 pa.ListArray.from_arrays(offsets, bits)], ["doc_id", "n_shingles", "signature", "bitmap"])

    return documents.select("doc_id", "text").mapInArrow(
        sets, "doc_id long, n_shingles long, signature long, bitmap array<long>")


def _fragment_keys(documents: DataFrame, n: int, percent: int) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts: list[tuple] = []
            held = 0
            for row, grams in distinct_shingles(batch.column(1), n, True):
                if not len(grams):
                    continue
                found = np.concatenate([_fragments(grams, level, largest, percent)
                                        for level, largest in _size_levels(percent, len(grams))])
                parts.append((found, ids[row]))
                held += len(found)
                if held > 200_000:
                    yield _key_batch(parts)
                    parts, held = [], 0
            if parts:
                yield _key_batch(parts)

    return documents.select("doc_id", "text").mapInArrow(
        keys, "key long, doc_id long")


def _key_batch(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([keys for keys, _ in parts]).view(np.int64)),
         pa.array(np.repeat(np.array([x for _, x in parts], np.int64), [len(keys) for keys, _ in parts]))], ["key", "doc_id"])


def _shared_fragments(keys: DataFrame) -> DataFrame:
    """(``key``, ``doc_id``, ``hub``) where several sets share a fragment; the hub is their smallest id."""
    group = Window.partitionBy("key")
    return (keys.select("key", "doc_id", F.min("doc_id").over(group).alias("hub"), F.max("doc_id").over(group).alias("last"))
            .where("hub != last").drop("last"))


def _set_parts(documents: DataFrame, n: int, first: int = PARTS) -> DataFrame:
    """The n-gram sets cut into ``PARTS`` ranges of the global order, one row each of the ``first`` ones."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            rows: list[tuple] = []
            held = 0
            for row, grams in distinct_shingles(batch.column(1), n, True):
                part = (grams >> np.uint64(61)).astype(np.int64)
                cuts = np.searchsorted(part, np.arange(first + 1))
                short = (grams >> np.uint64(29)).astype(np.uint32).view(np.int32)
                rows += [(ids[row], len(grams), p, short[a:b])
                         for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                held += cuts[-1]
                if held > 500_000:
                    yield _part_batch(rows)
                    rows, held = [], 0
            if rows:
                yield _part_batch(rows)

    return documents.select("doc_id", "text").mapInArrow(parts, "doc_id long, size long, part int, grams array<int>")


def _part_batch(rows: list[tuple]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *(len(grams) for *_, grams in rows)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.int64()),
         pa.array([x[2] for x in rows], pa.int32()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([x[3] for x in rows])))],
        ["doc_id", "size", "part", "grams"])


def _overlaps(pairs: DataFrame, documents: DataFrame, n: int, parts: int) -> DataFrame:
    """Set sizes of each pair (``a``, ``b``), its common n-grams in the first ``parts`` and its ``differences`` there."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_set_parts(documents.where(likely_in(paired, "doc_id")), n, parts), "set-parts")
    left = sets.select(F.col("doc_id").alias("a"), "part", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc_id").alias("b"), "part", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    counted = pairs.join(left, "a").join(right, ["b", "part"]).select(
        "a", "b", "size_a", "size_b", (F.size("grams_a") + F.size("grams_b")).alias("both"),
        F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    return counted.groupBy("a", "b").agg(
        F.sum("overlap").alias("overlap"), F.sum(F.col("both") - 2 * F.col("overlap")).alias("differences"),
        F.max("size_a").alias("size_a"), F.max("size_b").alias("size_b"))


def _similar(pairs: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that reach the threshold: overlaps counted per part and summed.

    Most unlike sets differ too much in their first parts already, and only the other pairs are compared whole.
    """
    pairs = stored(pairs, "pairs")
    unlike = (_overlaps(pairs, documents, n, FIRST_PARTS)
              .where(F.col("differences") * (100 + percent) > (F.col("size_a") + F.col("size_b")) * (100 - percent)))
    pairs = stored(pairs.join(unlike, ["a", "b"], "left_anti"), "pairs")
    return (_overlaps(pairs, documents, n, PARTS)
            .where(F.col("overlap") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("overlap")) * percent)
            .select("a", "b"))


def _may_be_similar(percent: int) -> Column:
    """Whether the bitmaps of the rows ``a`` and ``b`` leave the threshold within reach."""
    differences = sum(F.bit_count(F.col("a.bitmap")[k].bitwiseXOR(F.col("b.bitmap")[k])) for k in range(BITMAP))
    return differences * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)


def _hub_pairs(shared: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs of a fragment's smallest id and another that can be similar."""
    pairs = shared.where("hub != doc_id").select("hub", "doc_id").distinct()
    return (pairs.join(bitmaps.alias("a"), F.col("hub") == F.col("a.doc_id")).join(bitmaps.alias("b"), pairs["doc_id"] == F.col("b.doc_id"))
            .where(_may_be_similar(percent)).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")))


def _open_pairs(shared: DataFrame, components: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a fragment, lie in different components and can still be similar."""
    labels = components.withColumnRenamed("id", "doc_id")
    group = Window.partitionBy("key")
    rows = (shared.select("key", "doc_id").join(labels, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("low", F.min("component_id").over(group)).withColumn("high", F.max("component_id").over(group))
            .where("low != high").select("key", "doc_id", "component_id")
            .join(bitmaps, "doc_id"))
    a, b = rows.alias("a"), rows.alias("b")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                   & (F.col("a.component_id") != F.col("b.component_id")) & _may_be_similar(percent))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word ``n``-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest ``doc_id`` reachable over links, itself included.  A-Z count as
    lower case.  A text of fewer than ``n`` words has its whole word sequence as
    its one n-gram.  Texts that are null or have no words have an empty set and
    link with nothing.  Rows without a ``doc_id`` are left out, and of rows with the
    same one the smallest text counts, so each ``doc_id`` is returned once.
    Sets are compared by 64-bit hashes, overlaps by 35 bits of them.
    """
    limit_batches(documents.sparkSession)
    documents = one_per_id(documents, "doc_id", "text")
    sets = stored(shingle_sets(documents, n), "shingle-sets")
    first = stored(sets.where("n_shingles > 0").groupBy("signature", "n_shingles")
                   .agg(F.min("doc_id").alias("first_id")), "first-sets")
    compared = documents.where(likely_in(first.select(F.col("first_id").alias("doc_id")), "doc_id"))
    shared = stored(_shared_fragments(_fragment_keys(compared, n, percent)), "shared-fragments")
    bitmaps = sets.select("doc_id", F.col("n_shingles").alias("size"), "bitmap")
    links = stored(_similar(_hub_pairs(shared, bitmaps, percent), documents, n, percent), "similar")
    between = stored(_similar(_open_pairs(shared, connected_components(links), bitmaps, percent), documents, n, percent), "similar")
    components = connected_components(links.union(between))
    return (sets.join(first, ["signature", "n_shingles"], "left")
            .withColumn("id", F.coalesce("first_id", "doc_id")).join(components, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: 3-word shingles, similarity 0.9."""
    return similar_groups(read_table(spark, root, "documents"), 3, 90)
