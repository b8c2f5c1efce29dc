"""Intermediate tables on shared storage, and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.session import scratch_location

#: Most bits in which a set of ids is sent to the tasks: 64 MB.
MOST_BITS = 1 << 29


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_location(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_per_id(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``value`` of the rows with an id; of rows with the same id the smallest value counts.

    Only rows whose id really occurs again are moved.
    """
    rows = rows.select(key, value).where(F.col(key).isNotNull())
    again = rows.groupBy(key).count().where("count > 1").select(key)
    if again.isEmpty():
        return rows
    return rows.join(again, key, "left_anti").unionByName(
        rows.join(again, key, "left_semi").groupBy(key).agg(F.min(value).alias(value)))


def likely_in(ids: DataFrame, key: str) -> Column:
    """True for every row whose ``key`` is in ``ids``, and for about one in twenty of the others.

    The ids are sent to the tasks as a bit each, so rows are picked where they are
    read, without moving their texts.  Of very many ids more others are let through.
    The test needs no Python worker, so a task that goes on in Python has only one.
    """
    size = min(MOST_BITS, 1 << max(15, (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(size)) + 1
    found = (ids.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")).repartition("bucket")
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for bucket, own in zip(found["bucket"].to_pylist(), found["bits"], strict=True):
        bits[bucket - 1] = np.frombuffer(own.as_buffer(), np.uint8)
    words = pa.table({"words": pa.ListArray.from_arrays(pa.array([0, size >> 6], pa.int32()), pa.array(bits.ravel().view(np.int64)))})
    at = place - 1
    word = F.get(ids.sparkSession.createDataFrame(words).scalar(), F.shiftright(at, 6).cast("int"))
    return F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` isn't in ``ids``, those without one included; only rows that may be in ``ids`` are moved."""
    likely = likely_in(ids, key)
    return rows.where(~likely).unionByName(rows.where(likely).join(ids, key, "left_anti").select(rows.columns))


def utf8_size(text: Column) -> Column:
    """Bytes of a text in UTF-8; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: (``id``, ``component_id``).

    ``links`` holds undirected links (``a``, ``b``).  Large-star and small-star
    steps alternate until nothing changes; each lets every id point at the
    smallest neighbour, so even long chains take few steps.  The minimum is an
    aggregate joined back, so a hub with very many links is combined before
    the shuffle and its join partition can be split.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = both.groupBy("id").agg(F.min("low").alias("least"))
        large = (both.join(least, "id").where("low > id")
                 .select(F.col("low").alias("id"), F.least("least", "id").alias("low")).distinct())
        least = large.groupBy("id").agg(F.min("low").alias("least"))
        small = (large.join(least, "id").where("low != least")
                 .select(F.col("low").alias("id"), F.col("least").alias("low"))
                 .union(least.select("id", F.col("least").alias("low"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("id", F.col("low").alias("component_id"))
        before = now
