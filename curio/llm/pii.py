"""Personal data in texts: patterns propose, checksums confirm, context decides.

Patterns propose spans.  Luhn (cards) and mod-97 (IBANs) confirm them, ranges and
digit counts bound addresses and phone numbers.  Each confirmed span has a score
by kind, and context words shortly before it raise the score.  Spans below
``MIN_SCORE`` are dropped: a phone number without its country code, for example, counts only
where the words before it speak of phones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.sources.tables import read_table

#: All kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
#: Kinds that count wherever they are confirmed.
CERTAIN = KINDS[:4]

SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
MIN_SCORE = 0.5
CONTEXT_SCORE, CONTEXT_CHARS = 0.3, 40
CONTEXT = {
    "email": "mail|contact", "ip": "ip|address|host|server", "card": "card|visa|mastercard|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank|konto|compte|cuenta",
    "local_phone": "phone|tel|call|mobile|fax",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{words})", re.IGNORECASE) for kind, words in CONTEXT.items()}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9])")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(code: str) -> bool:
    """Whether an IBAN's check digits are right."""
    return int("".join(str(int(x, 36)) for x in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(x for x in text if x.isdigit())


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Searches from each @, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for found in _IBAN.finditer(text):
        ends = [found.end(), *(found.start() + x.start() for x in re.finditer(" ", found[0]))]
        for end in sorted(ends, reverse=True):  # a following word in capitals may have been taken along
            code = text[found.start():end].replace(" ", "")
            if len(code) >= 15 and mod_97(code):
                yield found.start(), end
                break


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in ``text``, in code points."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *x.span()) for x in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in x[0].split("."))]
        spans += [("card", *x.span()) for x in _CARD.finditer(text)
                  if 12 <= len(_digits(x[0])) <= 19 and luhn(_digits(x[0]))]
        spans += [("phone", *x.span()) for x in _PHONE.finditer(text) if 9 <= len(_digits(x[0])) <= 15]
        spans += [("iban", a, b) for a, b in _ibans(text)]
        spans += [("local_phone", *x.span()) for x in _LOCAL_PHONE.finditer(text)
                  if not any(a < x.end() and x.start() < b for _, a, b in spans)]
    scored = []
    for kind, start, end in spans:
        near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, SCORES[kind] + CONTEXT_SCORE * bool(near))
        if score >= MIN_SCORE:
            scored.append((kind, start, end, score))
    return sorted(scored, key=lambda x: (x[1], KINDS.index(x[0])))


SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; null texts have no spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "score"), x, strict=True)) for x in find_spans(text.as_py() or "")]
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def mask(text: str) -> str:
    """``text`` with ``[KIND]`` in place of personal data; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def masked(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; all other columns stay, and so do null texts."""
    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else mask(x) for x in (value.as_py() for value in batch["text"])]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(change, documents.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the stored documents: counts of the certain kinds and all spans as text."""
    found = personal_data(read_table(spark, root, "documents"))
    certain = F.filter("spans", lambda x: x.kind.isin(*CERTAIN))
    counts = [F.size(F.array_remove(F.transform("spans", lambda x: x.kind), kind)) for kind in CERTAIN]
    counts = [(F.size("spans") - x).cast("long").alias(f"n_{kind}") for kind, x in zip(CERTAIN, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(_listed(certain).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
