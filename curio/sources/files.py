"""Read a folder tree of JSON documents, one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_tree(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Every file below ``folder`` matching ``glob``: ``path``, whole ``content``, ``modified_at``.

    Each file is one row, read on the executors; pretty-printed and one-line
    documents read alike.  Names starting with ``_`` or ``.`` are skipped,
    as Spark treats them as hidden.
    """
    return (spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at")))
