"""Table checks: key uniqueness, references, widths and types.

Parquet tables enforce none of these, so each check returns the offending
values as rows with a check name, for one combined report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(cols: Sequence[str]) -> Column:
    """A key rendered as ``[v1,v2]``: its parts as text, NULL as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def key_violations(df: DataFrame, keys: Sequence[str], check_name: str, *, primary: bool = False) -> DataFrame:
    """Key values occurring more than once; for a primary key also one row
    (``key_value`` NULL) counting rows with a NULL in the key."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    dupes = (df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
               .where(F.col("rows") > 1)
               .select(F.lit(check_name).alias("check_name"), key_text(keys).alias("key_value"), "rows"))
    if not primary:
        return dupes
    nulls = (df.where(any_null).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0)
               .select(F.lit(check_name).alias("check_name"), F.lit(None).cast("string").alias("key_value"), "rows"))
    return dupes.unionByName(nulls)


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, check_name: str) -> DataFrame:
    """Distinct child key values with no parent row; a NULL key passes.

    Child rows are counted per key before the join, so a key carried by a
    large share of the child rows reaches the join as a single row.
    """
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    counts = (child.select(F.col(child_key).alias("key_value")).where(F.col("key_value").isNotNull())
                   .groupBy("key_value").agg(F.count(F.lit(1)).alias("rows")))
    return (counts.join(parents, F.col("key_value") == F.col("_pk"), "left_anti")
                  .select(F.lit(check_name).alias("check_name"), "key_value", "rows"))


def length_violations(values: Column, max_len: int) -> Column:
    """True for a value longer than ``max_len`` characters; NULL passes."""
    return values.isNotNull() & (F.char_length(values) > F.lit(max_len))


def cast_violations(values: Column, type_name: str) -> Column:
    """True for a non-empty value that cannot be cast to ``type_name``."""
    return values.isNotNull() & (values != F.lit("")) & values.try_cast(type_name).isNull()


def value_report(df: DataFrame, checks: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Distinct offending values per check, with their number of occurrences.

    ``checks`` holds (check name, values, true where a value offends); all of
    them are tested in one pass over ``df``.
    """
    tested = [F.struct(F.lit(name).alias("check_name"), values.cast("string").alias("value"), bad.alias("_bad"))
              for name, values, bad in checks]
    return (df.select(F.inline(F.array(*tested))).where("_bad")
              .groupBy("check_name", "value").agg(F.count(F.lit(1)).alias("rows")))
