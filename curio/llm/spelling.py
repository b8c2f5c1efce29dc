"""Grouping of spelling variants: words one edit apart, led to their common form.

* **Candidates.** One inserted, deleted or replaced letter changes the counts of at most two
  letters, so the count vectors of such words are at a squared distance of one or two.  With the
  alphabet dealt over four groups, at least two groups keep all their counts.
  Words meet in blocks where the counts of two groups are equal.
* **Distances.** Within a block, a matrix product of the words' letter counts gives all squared
  distances at once.  Pairs at most two apart, of equal or adjacent lengths, are compared letter by letter.

A block hands on one row per word, with the number of its near words and the commonest of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.llm.tables import stored
from curio.llm.text import mix

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Different words counted in a task before they are handed on.
HELD = 400_000
#: Letter groups, and how two of them are chosen.
GROUPS = 4
CHOICES = list(combinations(range(GROUPS), 2))
#: Words of a block that are compared in one task, and rows of small blocks that share a task.
TILE, SHARED = 4096, 20_000


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in the whole texts, with A-Z as lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(LETTERS.findall((text.as_py() or "").translate(LOWER)))
                if len(found) > HELD:
                    yield done(found)
                    found.clear()
        yield done(found)

    def done(found: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            np.cumsum([0, *map(len, words)])[:-1])


def group_counts(words: list[str]) -> np.ndarray:
    """For each word and letter group a number that is equal for equal letter counts."""
    points, start = _letters(words)
    codes = mix(points.astype(np.uint64) + np.uint64(1 << 40))
    return np.stack([np.add.reduceat(np.where(points % GROUPS == k, codes, np.uint64(0)), start) for k in range(GROUPS)], axis=1)


def _keys(words: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = group_counts(batch.column(0).to_pylist())
                for number, (a, b) in enumerate(CHOICES):
                    key = mix(mix(counts[:, a] + np.uint64(number)) + counts[:, b])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(np.full(len(key), number)), *batch.columns], ["key", "choice", "word", "n"])

    return words.select("word", "n").mapInArrow(keys, "key long, choice long, word string, n long")


def near_pairs(words: list[str], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``left`` and j of ``right`` (places in ``words``) whose words differ by exactly one edit."""
    points, start = _letters(words)
    length = np.array([len(x) for x in words])
    _, letter = np.unique(points, return_inverse=True)
    counts = np.zeros((len(words), letter.max() + 1), np.float32)
    np.add.at(counts, (np.repeat(np.arange(len(words)), length), letter), 1)
    square = (counts ** 2).sum(axis=1)
    found_i, found_j = [], []
    left, right = left[np.argsort(length[left], kind="stable")], right[np.argsort(length[right], kind="stable")]
    for at in range(0, len(left), 1024):
        own = left[at:at + 1024]
        near = right[np.searchsorted(length[right], length[own[0]] - 1):np.searchsorted(length[right], length[own[-1]] + 1, "right")]
        distance = square[own][:, None] + square[near] - 2 * counts[own] @ counts[near].T
        i, j = np.nonzero(distance <= 2)
        i, j = own[i], near[j]
        some = (np.abs(length[i] - length[j]) <= 1) & (i != j)
        found_i.append(i[some])
        found_j.append(j[some])
    i, j = np.concatenate([*found_i, left[:0]]), np.concatenate([*found_j, left[:0]])
    width = length.max()
    table = np.zeros((len(words), width), np.uint32)
    column = np.arange(len(points)) - np.repeat(start, length)
    table[np.repeat(np.arange(len(words)), length), column] = points
    ends = np.zeros_like(table)
    ends[np.repeat(np.arange(len(words)), length), np.repeat(length, length) - 1 - column] = points
    longest = np.maximum(length[i], length[j])
    edited = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        same = sum(np.logical_and.accumulate(x[a] == x[b], axis=1).sum(axis=1) for x in (table, ends))
        edited[at:at + (1 << 16)] = same >= longest[at:at + (1 << 16)] - 1  # one letter lies between what agrees before and after it
    return i[edited], j[edited]


def _compare(table: pa.Table) -> pa.Table:
    """Number of near words and the commonest near word of every word, for one tile or some small blocks."""
    table = table.sort_by([("key", "ascending"), ("n", "descending"), ("word", "ascending")])
    key, choice, tile = (table[x].to_numpy() for x in ("key", "choice", "tile"))
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
    out: list[tuple] = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a < 2:
            continue
        own, tiles = words[a:b], tile[a:b]
        if table["low"][a].as_py() == table["high"][a].as_py():
            i, j = near_pairs(own, np.arange(b - a), np.arange(b - a))
        else:
            i, j = near_pairs(own, np.flatnonzero(tiles == tiles.min()), np.flatnonzero(tiles != tiles.min()))
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        if not len(i):
            continue
        some, place = np.unique(np.concatenate([i, j]), return_inverse=True)
        counts = group_counts([own[x] for x in some])
        same = (counts[place[:len(i)]] == counts[place[len(i):]])
        first = np.stack([same[:, x] & same[:, y] for x, y in CHOICES], axis=1).argmax(axis=1)
        i, j = i[first == choice[a]], j[first == choice[a]]  # words that meet in several blocks count in the first
        best = np.full(b - a, b - a)
        np.minimum.at(best, i, j)
        near = np.bincount(i, minlength=b - a)
        out += [(own[x], near[x], n[a + best[x]], own[best[x]]) for x in np.flatnonzero(near)]
    kinds = (("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string()))
    return pa.table({name: pa.array([x[c] for x in out], kind) for c, (name, kind) in enumerate(kinds)})


def _near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (negative count and text of the commonest near word)."""
    keys = stored(_keys(words), "letter-blocks")
    blocks = (keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
              .select("key", F.ceil(F.col("size") / TILE).alias("tiles")))
    tasks = keys.count() // SHARED + 1
    dealt = (keys.join(blocks, "key").withColumn("tile", F.pmod(F.xxhash64("word"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
             .withColumn("task", F.when(F.col("tiles") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(tasks)))))
    found = (dealt.select("task", "low", "high", "key", "choice", "tile", "word", "n").groupBy("task", "low", "high")
             .applyInArrow(_compare, "word string, n_near long, near_n long, near string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))


def spelling_variants(documents: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Lead every rare word to the common word that it is probably a misspelling of.

    Words are runs of Latin letters, A-Z as lower case, of at least ``shortest``
    code points and ``least`` occurrences in all texts.  Returns for each ``word`` its ``form``: of the words one
    edit away the commonest (then the first in code-point order), if it is at least ``times`` as
    frequent, else null.  ``root`` is the last word reached over forms, ``n`` and ``form_n`` count
    occurrences, ``n_near`` the words one edit away.  Null and empty texts have no words;
    repeated rows count again.
    """
    words = stored(word_counts(documents).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    near = (words.join(_near_words(words), "word", "left")
            .withColumn("form", F.when(-F.col("best.less") >= F.col("n") * times, F.col("best.near"))))
    near = stored(near.select("word", "form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(F.col("form").isNotNull(), -F.col("best.less")).alias("form_n")), "near-words")
    roots = stored(near.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:  # each step doubles the distance; counts grow along it, so there are no circles
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (near.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
