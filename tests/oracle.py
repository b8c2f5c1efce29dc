"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

# Spark simple type name -> DuckDB type name.
TYPE_NAMES = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "array<string>": "VARCHAR[]",
    "decimal(38,18)": "DECIMAL(38,18)", "smallint": "SMALLINT",
}


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    """(ok, message): same column names, types and multiset of rows."""
    con = duckdb_over(folder)
    rel = con.sql(sql)
    names = [f.name for f in df.schema.fields]
    types = [TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    d_names = list(rel.columns)
    d_types = [str(t) for t in rel.types]
    if names != d_names or types != d_types:
        return False, f"schema differs: spark {list(zip(names, types))} duckdb {list(zip(d_names, d_types))}"
    left = normalised(df.collect())
    right = normalised(rel.fetchall())
    if left == right:
        return True, f"{len(left)} rows match"
    only_l = [r for r in left if r not in right][:5]
    only_r = [r for r in right if r not in left][:5]
    return False, f"rows differ: spark {len(left)} duckdb {len(right)}; spark only {only_l}; duckdb only {only_r}"
