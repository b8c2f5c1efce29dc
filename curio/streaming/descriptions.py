"""Keep up_description upserted from a folder of plan description files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curio import sinks
from curio.operators.top import first_per_key
from curio.plans.staging import accepted_descriptions
from curio.schemas import UP_DESCRIPTION_COLUMNS
from curio.sinks.versions import current_version

FILE_SCHEMA = "path string, content string, modified_at timestamp_ntz"


def read_description_folder(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Stream of new files below ``folder``: ``path``, whole ``content``, ``modified_at``.

    Files edited in place are not seen again by a file stream; reload them
    with the batch loader.
    """
    return (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at")))


def read_description_table_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of description file rows landed as Parquet files in ``folder``."""
    return (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


def merge_description_batch(batch: DataFrame, target: str, existing: DataFrame | None = None,
                            buckets: int = 8) -> DataFrame:
    """Upsert one batch of files into the stored table.

    The stored table keeps each row's source file time and path, and a file
    replaces a row only if it is newer (then has the greater path), so the
    result does not depend on how files are split into batches and a
    replayed batch changes nothing.  The table is kept in parts by a hash bucket of
    the plan id, and a batch rewrites only the buckets that it changes, all in one step.  Its first
    version holds ``existing`` too; later ones never go back to it.
    """
    spark = batch.sparkSession
    bucket = sinks.key_bucket(["id"], buckets)
    incoming = accepted_descriptions(batch).select(
        *UP_DESCRIPTION_COLUMNS, F.col("modified_at").alias("_modified_at"), F.col("path").alias("_path"))

    def newest(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, ["id"], ["_modified_at", "_path"], descending=True, nulls_last=True).select(*incoming.columns)

    if current_version(spark, target) is None:
        if existing is None:
            raise ValueError(f"no table at {target} and no existing rows to start from")
        seed = existing.select(*UP_DESCRIPTION_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("_modified_at"),
                               F.lit(None).cast("string").alias("_path"))
        sinks.replace(newest(seed.unionByName(incoming)), target, bucket)
        return sinks.read_stored(spark, target)
    touched = [x[0] for x in incoming.select(bucket).distinct().collect()]  # at most ``buckets``
    current = sinks.read_stored(spark, target, touched)
    sinks.update_parts(newest(current.unionByName(incoming)), target, bucket, touched)
    return sinks.read_stored(spark, target)


def ingest_descriptions(files: DataFrame, target: str, checkpoint: str, existing: DataFrame | None = None,
                        *, buckets: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``target`` upserted from new description files."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_description_batch(batch, target, existing, buckets)

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_descriptions(spark: SparkSession, target: str) -> DataFrame:
    """The up_description table kept by the stream, without its bookkeeping columns."""
    return sinks.read_stored(spark, target).select(*UP_DESCRIPTION_COLUMNS)

