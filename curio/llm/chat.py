"""Chat formatting of records in many layouts.

A record is a JSON object.  The hash of its nested field paths, its fingerprint,
selects a declarative mapping, and the mapping turns the record into canonical
turns.  The template marks turns with control strings and escapes these
inside texts, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


class Layout(NamedTuple):
    """``turns`` names a list with ``role`` and ``text`` fields; each (role, field) of ``fields`` is one turn before them."""

    turns: str = ""
    role: str = ""
    text: str = ""
    names: dict[str, str] = {}
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        listed = [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else []
        return listed + [field for _, field in self.fields]

    def read(self, record: dict) -> list[tuple[str, str]]:
        """The turns; raises ``ValueError`` where a part of the record is neither text nor empty."""
        turns = [(role, plain_text(record.get(field))) for role, field in self.fields]
        for turn in record[self.turns] if self.turns else []:
            if not isinstance(turn, dict):
                raise ValueError("a turn is no object")
            role = plain_text(turn.get(self.role))
            turns.append((self.names.get(role, role), plain_text(turn.get(self.text))))
        return turns


def plain_text(value: object) -> str:
    """A text, or a list of texts and text parts (``{"type": "text", "text": ...}``) joined; null is empty."""
    if value is None:
        return ""
    if isinstance(value, str):
        value.encode()  # half a surrogate pair is no text
        return value
    if isinstance(value, list):
        return "".join(plain_text(x["text"] if isinstance(x, dict) and x.get("type", "text") == "text" and "text" in x
                                  else x if isinstance(x, str) else 0) for x in value)
    raise ValueError("neither text nor a list of texts")


_PAIRS = (("prompt", "response"), ("prompt", "completion"), ("question", "answer"), ("instruction", "output"))
_PLAIN = (Layout("messages", "role", "content"),
          Layout("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
          *(Layout(fields=(("user", a), ("assistant", b))) for a, b in _PAIRS))
#: Every layout also with a system text of its own.
LAYOUTS = (*_PLAIN, *(x._replace(fields=(("system", "system"), *x.fields)) for x in _PLAIN),
           Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))))


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves; ``[]`` stands for any element of a list."""
    if isinstance(value, dict):
        return {x for key, inner in value.items() for x in field_paths(inner, f"{path}.{key}" if path else key)}
    if isinstance(value, list):
        return {x for inner in value for x in field_paths(inner, f"{path}[]")}
    return {path}


def fingerprint(paths: set[str] | list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


_FIELD = re.compile("(?:%s)(?![^.[])" % "|".join(re.escape(x) for x in sorted({x for y in LAYOUTS for x in y.paths()})))
_BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or None where the record is no object in a known layout.

    Fields that no layout names, such as ids and scores, don't count.  Records whose turns
    hold anything but text, such as numbers, images or nulls for whole turns, give None too.
    """
    try:
        value = json.loads(record or "")
        # What lies inside a text field, such as the parts of a message, belongs to that field.
        paths = {found[0] for x in field_paths(value) if (found := _FIELD.match(x))}
        layout = _BY_FINGERPRINT.get(fingerprint(paths))
        return layout.read(value) if layout else None
    except (ValueError, RecursionError):
        return None


def escape(text: str) -> str:
    """A backslash more in every ``<|``, so that no control string remains."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of it that a model learns from."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n", escape(text)
        if role == LEARNED:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += sum(map(len, parts[-3:]))
    return "".join(parts), learned


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        plain = re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], unescape(role))
        turns.append((plain, unescape(text[:text.rindex(END)])))
    return turns


def format_records(records: DataFrame) -> DataFrame:
    """Format the JSON ``record`` of every row.

    Returns ``conv_id``, ``formatted`` and ``learned`` (spans in code points).  A
    record in no known layout, null or broken, has a null ``formatted``.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [canonical_turns(x.as_py()) for x in batch.column(1)]
            done = [(None, None) if x is None else render(x) for x in turns]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in done], pa.string()),
                 pa.array([x[1] and [{"start": a, "end": b} for a, b in x[1]] for x in done], spans)],
                ["conv_id", "formatted", "learned"])

    return records.select("conv_id", "record").mapInArrow(
        convert, "conv_id long, formatted string, learned array<struct<start: long, end: long>>")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: turns and learned texts as counts and digests."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, learned in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_back(text or "")
                own = "".join(unescape(text[x["start"]:x["end"]]) for x in learned or [])
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(own),
                             hashlib.sha256(own.encode()).hexdigest(), len(text or "")))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, types, strict=True))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
