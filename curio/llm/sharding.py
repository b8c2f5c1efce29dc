"""Even shards by vector bin packing.

Every group of equal texts has a size in three dimensions: bytes, tokens and
rows.  Groups are placed where the dot product of their size with the shard's
residual capacity is highest, largest first.

The placement runs on the driver over a bounded number of units, whatever the
number of documents: groups below ``1 / UNITS`` of the corpus are first
bundled into ``UNITS`` hash buckets, and at most ``3 * UNITS`` groups can be
larger.  Rows are dealt and numbered unit by unit, so no task gets a whole shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.llm.tables import stored, utf8_size
from curio.sources.tables import read_table

#: Hash buckets for small groups, and the largest share of the corpus in one unit.
UNITS = 4096

DIMENSIONS = ("size", "tokens", "rows")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given its share of the whole in every dimension."""
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), int)
    for item in np.argsort(-sizes.max(axis=1), kind="stable"):
        fits = (room >= sizes[item] - 1e-12).all(axis=1)
        fit = np.where(fits | ~fits.any(), room @ sizes[item], -np.inf)
        chosen[item] = np.argmax(fit)
        room[chosen[item]] -= sizes[item]
    return chosen


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents over ``shards`` shards of nearly equal bytes, tokens and rows.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0.  Equal
    texts share a shard, unless they make up more than half of one; then they are
    spread.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        "doc_id", (utf8_size(text) + 1).alias("size"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key")), "document-sizes")
    sums = [F.sum(x).alias(x) for x in DIMENSIONS]
    whole = np.maximum(np.array(rows.agg(*sums).first(), float), 1) if rows.take(1) else np.ones(3)
    share = F.greatest(*(F.col(x) / F.lit(float(total)) for x, total in zip(DIMENSIONS, whole, strict=True)))
    large = (rows.groupBy("text_key").agg(*sums).withColumn("pieces", F.ceil(share * UNITS))
             .where("pieces > 1").select("text_key", "pieces"))  # at most 3 * UNITS rows
    bucket = F.when(F.col("pieces").isNull(), F.pmod("text_key", F.lit(UNITS)))
    rows = (rows.join(F.broadcast(large), "text_key", "left")
            .withColumn("text_group", F.when(F.col("pieces").isNotNull(), F.col("text_key")).otherwise(bucket))
            .withColumn("piece", F.when(F.col("pieces").isNull(), F.lit(-1).cast("long"))
                        .otherwise(F.pmod(F.xxhash64("doc_id"), F.col("pieces")))))
    units = rows.groupBy("text_group", "piece").agg(*sums).orderBy("text_group", "piece").collect()
    placed = rows.sparkSession.createDataFrame(_place_units(units, whole, shards),
                                               "text_group long, piece long, shard int, first_slot long")
    number = F.row_number().over(Window.partitionBy("text_group", "piece").orderBy("doc_id"))
    return (rows.join(F.broadcast(placed), ["text_group", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + number - 1).alias("slot")))


def _place_units(units: list, whole: np.ndarray, shards: int) -> list[tuple]:
    """Shard and first slot of each unit; the pieces of a group stay together up to half a shard."""
    sizes = np.array([[u[x] for x in DIMENSIONS] for u in units], float).reshape(-1, 3) / whole
    groups: dict[tuple, list[int]] = {}
    for k, unit in enumerate(units):
        groups.setdefault((unit.text_group, unit.piece >= 0), []).append(k)
    items = []
    for members in groups.values():
        together = sizes[members].sum(axis=0).max() <= 0.5 / shards
        items += [members] if together else [[k] for k in members]
    chosen = place(np.array([sizes[x].sum(axis=0) for x in items]).reshape(-1, 3), shards)
    filled, out = [0] * shards, []
    for members, shard in zip(items, chosen, strict=True):
        for k in members:
            out.append((units[k].text_group, units[k].piece, int(shard), filled[shard]))
            filled[shard] += units[k].rows
    return out


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents in 8 shards of nearly equal size.

    ``law`` names what holds for the shards: ``bytes``, nearly equal sizes.
    Shards are packed for their number, so ``grown_shard`` (the shard if there
    were one more) is null.
    """
    return balanced_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
