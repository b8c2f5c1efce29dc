"""JSON access for documents stored as text.

Leaves are always parsed as strings and cast afterwards, so ``2`` and ``"2"``
read alike and a nested value read as a string keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json(col: Column | str) -> Column:
    """True when the text parses as one JSON value."""
    return F.try_parse_json(_c(col)).isNotNull()


def is_json_array(col: Column | str) -> Column:
    """True when the text is a JSON array (an object or bad text is not)."""
    return F.json_array_length(_c(col)).isNotNull()


def is_json_object(col: Column | str) -> Column:
    """True when the text is a JSON object."""
    return F.json_object_keys(_c(col)).isNotNull()


def looks_like_array(col: Column | str) -> Column:
    """Cheap pre-check: the text starts with ``[`` after optional whitespace."""
    return F.regexp_like(_c(col), F.lit(r"^\s*\["))


def parse_array(col: Column | str, element_schema: str) -> Column:
    """Parse a JSON array of objects; anything that is not an array is NULL.

    ``from_json`` alone would wrap a bare object into a one-element array;
    a text not starting with ``[`` is therefore never handed to it.  Bad
    text inside an array makes ``from_json`` return NULL.  The text is parsed
    once.
    """
    c = _c(col)
    return F.when(looks_like_array(c), F.from_json(c, f"array<{element_schema}>"))


def parse_object(col: Column | str, schema: str) -> Column:
    """Parse a JSON object; an array, a scalar or bad text gives NULL."""
    c = _c(col)
    return F.when(is_json_object(c), F.from_json(c, schema))


def as_bigint(col: Column | str) -> Column:
    """A number or quoted number as bigint; anything else is NULL."""
    return _c(col).try_cast("bigint")


def as_int(col: Column | str) -> Column:
    """A number or quoted number as int; anything else is NULL."""
    return _c(col).try_cast("int")


def object_keys(col: Column | str) -> Column:
    """Top-level keys of a JSON object, NULL for anything else."""
    return F.json_object_keys(_c(col))


def has_array_field(col: Column | str, field: str) -> Column:
    """True when the JSON object holds an array under ``field``."""
    return F.json_array_length(F.get_json_object(_c(col), f"$.{field}")).isNotNull()


def canonical(col: Column | str) -> Column:
    """JSON text rewritten in one canonical form (key order kept, compact).

    Two texts holding the same value compare equal after this.
    """
    return F.to_json(F.try_parse_json(_c(col)))
