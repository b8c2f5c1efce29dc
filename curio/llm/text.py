"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Equal words have equal hashes; different words
collide with a probability of about 2**-64, which the operators accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text and rows hashed at a time, which bounds a task's memory.
BLOCK_BYTES, SLICE = 1 << 18, 256

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93 | 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[_BREAK] = 0
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        row = np.full(max(n, 1 << 16), base, np.uint64)
        row[0] = 1
        known = _powers[base] = np.multiply.accumulate(row)
        if n > 8 * BLOCK_BYTES:
            del _powers[base]
    return known[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


class Block(NamedTuple):
    """Words of some consecutive rows of a column."""

    row: int             # the first row
    data: np.ndarray     # bytes of all texts, each followed by a blank
    start: np.ndarray    # byte at which each word starts
    end: np.ndarray      # byte after each word
    hashes: np.ndarray   # of each word
    first: np.ndarray    # row r has the words first[r]:first[r + 1]


def word_blocks(column: pa.Array, fold_case: bool = False) -> Iterator[Block]:
    """The words of a text column, block by block; a null text has no words.

    ``fold_case`` lower-cases A-Z.  A block holds about ``BLOCK_BYTES`` of
    text, or one text if that is longer.
    """
    for at in range(0, len(column), SLICE):
        for block in _slice_blocks(column.slice(at, SLICE), _FOLDED if fold_case else _CODES):
            yield block._replace(row=at + block.row)


def _slice_blocks(column: pa.Array, codes: np.ndarray) -> Iterator[Block]:
    empty, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), empty), empty, blank)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[at[row]:at[stop]]
        edges = np.flatnonzero(np.diff(_BREAK[data].view(np.int8), prepend=np.int8(1)))
        start, end = edges[0::2], edges[1::2]
        hashes = np.zeros(0, np.uint64)
        if len(start):
            hashes = np.add.reduceat(codes[data] * powers(_BASE, len(data)), start)
            hashes = mix(hashes * powers(inverse(_BASE), len(data))[start])
        yield Block(row, data, start, end, hashes, np.searchsorted(start, at[row:stop + 1] - at[row]))
        row = stop


def phrases(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words."""
    count = len(hashes) - n + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_STEP, len(hashes)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(inverse(_STEP), count))


def distinct_shingles(column: pa.Array, n: int, fold_case: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its ``n``-word shingles) of every row.

    A text of fewer than ``n`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    for block in word_blocks(column, fold_case):
        grams = phrases(block.hashes, n)
        for row, (a, b) in enumerate(zip(block.first[:-1], block.first[1:], strict=True), block.row):
            if b - a >= n:
                yield row, np.unique(grams[a:b - n + 1])
            else:
                yield row, phrases(block.hashes[a:b], b - a) if b > a else grams[:0]
