"""Stored tables that change in one step.

A table is a folder with up to three slots.  New rows go to a slot that the current version
doesn't use there, and then a small file that lists the table's parts makes them
current.  Creating that file is the only step readers notice, so a job that stops at any point
leaves the old table or the new one, whole.  What a stopped job wrote is overwritten when its
slot is used again.

A table can be kept in parts, for example by day.  Then an update writes only the
parts whose rows changed, and the list names the old folders for all others.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curio.session import ensure_checkpoint_dir

SLOTS = ("a", "b", "c")
PART = "_part"

#: Called with 'written' before a new version becomes current, and with 'current' right after.
Watch = Callable[[str], None]


class Version(NamedTuple):
    number: int
    schema: StructType
    parts: dict[str, str]    # part -> slot; a table that isn't kept in parts has one, named ''


def _files(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    files, folder = _files(spark, path)
    return [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The version that readers of the table see, or None where no table is stored."""
    lists = [x for x in _names(spark, f"{path}/_versions") if x.endswith(".json")]
    if not lists:
        return None
    text = spark.read.text(f"{path}/_versions/{max(lists)}", wholetext=True).first()[0]
    found = json.loads(text)
    return Version(int(max(lists).removesuffix(".json")), StructType.fromJson(found["schema"]), found["parts"])


def _switch(spark: SparkSession, path: str, version: Version, watch: Watch | None) -> None:
    if watch:
        watch("written")
    files, folder = _files(spark, f"{path}/_versions")
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files.mkdirs(folder)
    draft = name(f"{path}/_versions/{version.number:012d}.draft")
    out = files.create(draft, True)
    out.write(bytearray(json.dumps({"schema": version.schema.jsonValue(), "parts": version.parts}).encode()))
    out.close()
    final = name(f"{path}/_versions/{version.number:012d}.json")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another job replaced {path} meanwhile")
    if watch:
        watch("current")


def read_stored(spark: SparkSession, path: str, parts: Iterable[object] | None = None) -> DataFrame:
    """The current rows of the table at ``path``, or those of some of its ``parts``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    wanted = version.parts if parts is None else [x for x in map(str, parts) if x in version.parts]
    folders = [f"{path}/{version.parts[x]}" + (f"/{PART}={x}" if x else "") for x in wanted]
    return spark.read.schema(version.schema).parquet(*folders) if folders else spark.createDataFrame([], version.schema)


def stored_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the parts that the table consists of."""
    version = current_version(spark, path)
    return sorted(version.parts) if version else []


def _in_parts(df: DataFrame, by: Column) -> DataFrame:
    return df.withColumn(PART, by.cast("string")).hint("rebalance", PART)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Full refresh: replace the table with ``df``, which may be derived from it, and return the stored table."""
    replace(df, path)
    return read_stored(df.sparkSession, path)


def replace(df: DataFrame, path: str, by: Column | None = None, watch: Watch | None = None) -> None:
    """Replace the table with ``df``, which may be derived from it.

    ``by`` keeps the table in parts, one for each value.  ``watch`` is told of each step.
    """
    spark = df.sparkSession
    before = current_version(spark, path)
    slot = next(x for x in SLOTS if before is None or x not in before.parts.values())
    if by is None:
        df.write.mode("overwrite").parquet(f"{path}/{slot}")
        parts = {"": slot}
    else:
        _in_parts(df, by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PART).parquet(f"{path}/{slot}")
        parts = {x.removeprefix(f"{PART}="): slot for x in _names(spark, f"{path}/{slot}") if x.startswith(PART)}
    _switch(spark, path, Version(before.number + 1 if before else 1, _nullable(df.schema), parts), watch)


def _nullable(schema: StructType) -> StructType:
    return StructType.fromJson(json.loads(schema.json().replace('"nullable":false', '"nullable":true')))


def digests(df: DataFrame, by: Column) -> dict[str, tuple]:
    """Row count and sum of row hashes of each part: equal for equal rows in any order."""
    rows = df.groupBy(by.cast("string").alias(PART)).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("sum"))
    return {x[PART]: (x.n, x["sum"]) for x in rows.collect()}


def same_rows(df: DataFrame, path: str) -> bool:
    """Whether the table at ``path`` holds exactly the rows of ``df``."""
    whole = F.lit("")
    return digests(df, whole) == digests(read_stored(df.sparkSession, path), whole)


def update_parts(df: DataFrame, path: str, by: Column, within: Iterable[object], watch: Watch | None = None) -> list[str]:
    """Make ``df`` the rows of the parts ``within`` and return the names of the parts that changed.

    Parts with the same rows as before keep their files, as do all parts not
    named; parts without rows in ``df`` are left out from now on.  All of them become current at once.
    """
    spark, within = df.sparkSession, {str(x) for x in within}
    before = current_version(spark, path)
    if before is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    ensure_checkpoint_dir(spark)
    rows = df.select(before.schema.names).checkpoint()
    new, old = digests(rows, by), digests(read_stored(spark, path, within), by)
    if not set(new) <= within:
        raise ValueError(f"rows outside the given parts: {sorted(map(str, set(new) - within))[:5]}")
    changed = sorted(x for x in within if new.get(x) != old.get(x))
    if not changed:
        return []
    first, second = [*dict.fromkeys([*before.parts.values(), *SLOTS])][:2]
    slots = {x: first if before.parts.get(x) == second else second for x in changed if x in new}
    for slot in set(slots.values()):
        own = [x for x in slots if slots[x] == slot]
        (_in_parts(rows, by).where(F.col(PART).isin(own)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(f"{path}/{slot}"))
    kept = {x: slot for x, slot in before.parts.items() if x not in changed}
    _switch(spark, path, before._replace(number=before.number + 1, parts=kept | slots), watch)
    return changed
