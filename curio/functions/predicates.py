"""Report predicates and optional dashboard filters."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_filled(col: Column | str) -> Column:
    """Neither NULL nor empty text; whitespace counts as filled."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def _like_term(term: str) -> str:
    # A backslash before a character that is not special matches that
    # character, as in PostgreSQL; Spark would reject such an escape.
    return re.sub(r"\\(?=[^%_\\]|$)", "", term)


def contains_ignore_case(col: Column | str, term: str) -> Column:
    """Case-insensitive substring test where ``%`` and ``_`` stay wildcards."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike("%" + _like_term(term) + "%")


def filter_contains(df: DataFrame, col: str, term: str | None) -> DataFrame:
    """Optional substring filter: NULL or empty text switches it off."""
    if term is None or term == "":
        return df
    return df.where(contains_ignore_case(col, term))


def filter_equals_or_all(df: DataFrame, col: str, value: str | None, all_value: str) -> DataFrame:
    """Required equality filter that ``all_value`` switches off."""
    if value is None or value == all_value:
        return df
    return df.where(F.col(col) == F.lit(value))


def filter_equals_text(df: DataFrame, col: str, value: str | int | None) -> DataFrame:
    """Optional equality filter comparing the column as text."""
    if value is None or value == "":
        return df
    return df.where(F.col(col).cast("string") == F.lit(str(value)))
