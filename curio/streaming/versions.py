"""Version history of plans, kept current while fetches arrive in any order.

A late fetch can split, extend or join versions that are already written, so the
stream keeps every plan's fetches, one for each time, in Spark's RocksDB state store and in a change
log (see ``curio.streaming.fetches``).  After each micro-batch the versions of the plans in it are built
anew from that log.  They go to a second log as one row per version, where they take the place of
all earlier versions of the same plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curio.operators.history import scd2
from curio.streaming.fetches import append_to_log, latest_rows, start_stream

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FETCHES = "ap_isu_id bigint, update_ts timestamp_ntz, on_check string, laboriousness bigint, batch_id bigint"
VERSIONS = ("ap_isu_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, on_check string, "
            "laboriousness bigint, batch_id bigint")


def counted_fetches(fetches: DataFrame) -> DataFrame:
    """Streaming aggregate: of a plan's fetches with the same time, the greatest (id, credits, status), nulls lowest."""
    return (fetches.where("ap_isu_id is not null and update_ts is not null").groupBy("ap_isu_id", "update_ts")
            .agg(F.max(F.struct("id", "laboriousness", "on_check")).alias("_f"))
            .select("ap_isu_id", "update_ts", "_f.on_check", "_f.laboriousness"))


def keep_plan_versions(fetches: DataFrame, target: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the versions of every plan's status and credits below ``target``.

    Fetches without a plan are left out.  A plan's fetches with the same time count once.
    """
    spark = fetches.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch, f"{target}/fetches", batch_id)
        log = batch.sparkSession.read.schema(FETCHES).parquet(f"{target}/fetches")
        plans = log.where(F.col("batch_id") == batch_id).select("ap_isu_id").distinct()
        kept = latest_rows(log, ["ap_isu_id", "update_ts"]).join(plans, "ap_isu_id", "left_semi")
        append_to_log(scd2(kept, ["ap_isu_id"], "update_ts", ["on_check", "laboriousness"]), f"{target}/versions", batch_id)

    other = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # holds more than fits in memory; the query keeps a copy of the settings it starts with
    try:
        return start_stream(counted_fetches(fetches), each_batch, checkpoint, available_now)
    finally:
        spark.conf.set(PROVIDER, other)


def stored_plan_versions(spark: SparkSession, target: str) -> DataFrame:
    """One row per version, valid from its first fetch to the start of the next one."""
    log = spark.read.schema(VERSIONS).parquet(f"{target}/versions")
    latest = log.groupBy("ap_isu_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["ap_isu_id", "batch_id"], "left_semi").drop("batch_id")
