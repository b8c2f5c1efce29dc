"""Upserts of the staging tables that report which records they added or changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.functions.json import canonical
from curio.sinks import key_bucket, read_stored, update_parts

#: Parts of each upserted table, by a hash of the record's id.
BUCKETS = 16
#: Columns that hold JSON and are compared by value.
JSON_COLUMNS = ("prerequisites", "outcomes", "descipline_sections")


def _same(old: Column, new: Column, as_json: bool) -> Column:
    equal = old.eqNullSafe(new)
    return equal | F.coalesce(canonical(old) == canonical(new), F.lit(False)) if as_json else equal


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records of ``after`` that ``before`` lacks or holds with other values, by ``id``.

    ``change`` is 'added' or 'changed', and ``changed_columns`` names the columns that differ, in table
    order.  Nulls equal each other.  JSON columns differ if their values do; white space and
    the order of keys don't count.
    """
    columns = [x for x in before.columns if x != "id"]
    stored = before.select("id", F.struct(*columns, F.lit(True).alias("_stored")).alias("_old"))
    differing = F.concat_ws(",", *[F.when(~_same(F.col(f"_old.{x}"), F.col(x), x in JSON_COLUMNS), x) for x in columns])
    return (after.select("id", *columns).join(stored, "id", "left").withColumn("changed_columns", F.when(F.col("_old").isNotNull(), differing))
            .where("_old is null or changed_columns != ''")
            .select("id", *columns, F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"), "changed_columns"))


def update_stored(spark: SparkSession, path: str, upserted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the table at ``path``, kept in parts by ``by_record``, up to date and return the records that changed.

    ``upserted`` gives the new rows for the stored ones.  Only parts with an added or changed record
    are written, all in one step.
    """
    before = read_stored(spark, path)
    changes = changed_records(before, upserted(before)).checkpoint()
    touched = [x[0] for x in changes.select(by_record()).distinct().collect()]  # at most BUCKETS
    if touched:
        others = read_stored(spark, path, touched).join(changes, "id", "left_anti")
        update_parts(others.unionByName(changes.select(before.columns)), path, by_record(), touched)
    return changes.select("id", "change", "changed_columns")


def by_record() -> Column:
    """The part of an upserted table that holds a record."""
    return key_bucket(["id"], BUCKETS)
