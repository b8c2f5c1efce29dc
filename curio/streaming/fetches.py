"""Incremental views over the plan fetch history (up_detail) read as a stream.

The jobs keep their running aggregate in Spark's state store and emit, per
micro-batch, the new cumulative value of every group the batch changed.
Those rows are appended to a change log partitioned by batch id; a replayed
batch rewrites its own partition, so replays change nothing, and a batch
costs what it changed, never the size of the table.  Reading takes each
group's value from its latest batch.

No job uses a watermark: late rows may belong to any earlier day, and
the state is one row per plan, or per (day, status, plan).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curio.operators.top import first_per_key
from curio.session import ensure_checkpoint_dir

UP_DETAIL_SCHEMA = ("id bigint, ap_isu_id bigint, on_check string, laboriousness bigint, "
                    "academic_plan_in_field_of_study string, update_ts timestamp_ntz")


def read_fetch_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Plan fetch rows landed as Parquet files in ``folder``, as a stream.

    A batch takes files up to a total size, so many small files don't make many batches.
    """
    return (spark.readStream.schema(UP_DETAIL_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


def append_to_log(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of a change log."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))


def latest_in_log(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch of a change log (NULL is a key value)."""
    return latest_rows(spark.read.parquet(path), keys)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(log, keys, ["batch_id"], descending=True).drop("batch_id")


def compact_log(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Collapse a change log to each key's latest row, kept under its batch id.

    Run it while the stream is stopped.  Reads give the same result before
    and after, and a batch replayed later still resolves correctly, since
    every key keeps the id of the batch that last changed it.
    """
    latest = first_per_key(spark.read.parquet(path), keys, ["batch_id"], descending=True)
    return replace_log(latest, path)


def replace_log(rows: DataFrame, path: str) -> DataFrame:
    ensure_checkpoint_dir(rows.sparkSession)
    pinned = rows.checkpoint(eager=True)
    pinned.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return rows.sparkSession.read.parquet(path)


def start_log(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch, path, batch_id)

    return start_stream(df, each_batch, checkpoint, available_now)


def start_stream(df: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- latest state per plan

STATE_COLUMNS = ("ap_isu_id", "id", "on_check", "laboriousness", "update_ts")


def latest_state_updates(fetches: DataFrame) -> DataFrame:
    """Streaming aggregate: per plan, the greatest (update_ts, id, laboriousness,
    on_check), NULLs lowest.  A late, older row never wins; repeats change nothing."""
    return (fetches.where(F.col("ap_isu_id").isNotNull())
            .groupBy("ap_isu_id")
            .agg(F.max(F.struct("update_ts", "id", "laboriousness", "on_check")).alias("_s"))
            .select("ap_isu_id", "_s.id", "_s.on_check", "_s.laboriousness", "_s.update_ts"))


def keep_latest_plan_state(fetches: DataFrame, target: str, checkpoint: str, *,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the latest fetched state of each plan in ``target``."""
    return start_log(latest_state_updates(fetches), target, checkpoint, available_now)


def stored_plan_state(spark: SparkSession, target: str) -> DataFrame:
    """The current state of every plan."""
    return latest_in_log(spark, target, ["ap_isu_id"]).select(*STATE_COLUMNS)


# ---------------------------------------------------------------- fetches per day and status

def fetch_count_updates(fetches: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per (day, status, plan), NULL status and plan included."""
    return (fetches.groupBy(F.to_date("update_ts").alias("day"), "on_check", "ap_isu_id")
            .agg(F.count(F.lit(1)).alias("fetches")))


def keep_daily_fetch_counts(fetches: DataFrame, root: str, checkpoint: str, *,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps per-(day, status, plan) fetch counts below ``root``.

    A late row raises the count of its own day's group in a later batch.
    """
    return start_log(fetch_count_updates(fetches), f"{root}/per_plan", checkpoint, available_now)


def stored_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fetches and distinct plans per day and review status."""
    per_plan = latest_in_log(spark, f"{root}/per_plan", ["day", "on_check", "ap_isu_id"])
    return (per_plan.groupBy("day", "on_check")
            .agg(F.sum("fetches").cast("bigint").alias("fetches"), F.count("ap_isu_id").alias("plans")))
