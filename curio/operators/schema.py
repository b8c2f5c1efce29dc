"""Align DataFrames to a declared table schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType | str, defaults: Mapping | None = None) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types.

    A column missing from ``df`` takes its value from ``defaults`` (a
    literal or a Column) or is NULL; extra columns are dropped.  Casts are
    plain casts, so an impossible value fails loudly under ANSI mode.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    defaults = dict(defaults or {})
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            value = F.col(field.name)
        elif field.name in defaults:
            d = defaults[field.name]
            value = d if isinstance(d, F.Column) else F.lit(d)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
