"""Writers for warehouse tables.

``overwrite`` replaces a table in one step and ``read_stored`` reads it
(``curio.sinks.versions``).  Daily snapshots and appended tables are plain Parquet folders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.session import checkpoint_root, ensure_checkpoint_dir
from curio.sinks.versions import overwrite, read_stored, replace, update_parts

__all__ = ["append", "append_new", "export_jdbc", "has_table", "key_bucket", "overwrite", "read_stored", "replace", "save_as_table",
           "table_location", "update_parts", "warehouse_root", "write_snapshot"]

WAREHOUSE_CONF = "spark.curio.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables: ``spark.curio.warehouse.dir`` if set,
    else a ``warehouse`` folder below the shared checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root or f"{checkpoint_root(spark).rstrip('/')}/warehouse"


def table_location(spark: SparkSession, layer: str, name: str, source: str | None = None) -> str:
    """Location of warehouse table ``layer/name``.

    With ``source`` (the folder the job read), tables built from different
    sources live apart, so appends from one never mix with another's.
    """
    root = warehouse_root(spark).rstrip("/")
    if source is not None:
        root = f"{root}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{root}/{layer}/{name}"


def has_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds stored rows (a visible file anywhere below it)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_snapshot(df: DataFrame, path: str, day_of: str, partition: str = "snapshot_date") -> DataFrame:
    """Store rows as daily partitions; writing a day again replaces only that day."""
    # Rebalancing on the day gathers each day's rows into few files; AQE
    # splits a day too large for one task and merges small ones.
    (df.withColumn(partition, F.to_date(day_of))
       .hint("rebalance", partition)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition).parquet(path))
    return df.sparkSession.read.parquet(path).drop(partition)


def append_new(df: DataFrame, path: str, compare: Sequence[str] | None = None, *,
               dedupe: bool = True) -> DataFrame:
    """Append only rows whose ``compare`` columns (default all, NULL-safe) are
    not stored yet, and return the stored table.

    With ``dedupe`` the new rows are also made distinct on ``compare``;
    without it, several new rows may share those values (the rows of one
    fetch, say) and are all appended.
    """
    spark = df.sparkSession
    cols = list(compare or df.columns)
    fresh = df.dropDuplicates(cols) if dedupe else df
    if has_table(spark, path):
        stored = spark.read.parquet(path)
        cond = None
        for c in cols:
            eq = fresh[c].eqNullSafe(stored[c])
            cond = eq if cond is None else cond & eq
        fresh = fresh.join(stored, cond, "left_anti")
        ensure_checkpoint_dir(spark)
        fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append(df: DataFrame, path: str, schema=None, defaults: dict | None = None) -> DataFrame:
    """Insert rows by column name: aligned to ``schema`` (omitted columns get
    their default or NULL), then appended.  Returns the stored table."""
    from curio.operators.schema import conform
    rows = conform(df, schema, defaults) if schema is not None else df
    rows.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_as_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Create ``database`` if needed and replace catalog table ``database.name``."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def export_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "overwrite", partitions: int = 8,
                properties: dict | None = None) -> None:
    """Copy a table to a relational database, ``partitions`` connections at most."""
    df.coalesce(partitions).write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def key_bucket(cols: Sequence[str], buckets: int):
    """A stable bucket number for a key, used to partition merged tables."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")
