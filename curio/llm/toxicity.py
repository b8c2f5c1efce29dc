"""Toxicity by compression distance.

Two zstandard dictionaries are built from a bounded sample of labelled texts: one of
words that mark toxic texts, one of the words of ordinary texts.  A window, here one word,
is compressed with each.  How much more often toxic texts have a pair of
lengths than ordinary ones is the window's weight, learnt from labelled texts that
neither dictionary has seen.  A text's weights are summed, set against what an ordinary text
of its length has, and compared with a calibrated threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.sources.tables import read_table

#: Labelled texts of each class to learn from, and the longest text among them.
SAMPLE, LONGEST = 2000, 50_000
#: Standard errors by which a word part must be commoner in toxic texts, and texts that must have the word.
EVIDENCE, SEEN = 6, 3
#: Words in the dictionary of ordinary text.
COMMON = 6000
#: Smallest weight that counts.
LEAST_WEIGHT = 0.7
#: Words whose weight is remembered; beyond that the memory starts afresh.
REMEMBERED = 150_000

#: Follows each window, because zstandard finds no match in the last bytes of its input.
_TAIL = b" " + b"~" * 16
_LENGTHS = 64
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Model(NamedTuple):
    toxic: bytes          # dictionary contents
    ordinary: bytes
    weights: np.ndarray   # by pair of compressed lengths
    mean: float           # weight per word in ordinary texts
    variance: float
    threshold: float


class Scorer:
    """Weights of words under one model, each compressed once."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}
        self.tools = [self._compressor(x) for x in (model.ordinary, model.toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        options = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=64, dict_size=len(content), min_match=4, write_content_size=False, write_checksum=False,
            write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)

    def lengths(self, words: list[str]) -> np.ndarray:
        """Pairs of compressed lengths as one number each."""
        if not words:
            return np.zeros(0, int)
        windows = [b" " + word.encode() + _TAIL for word in words]
        ordinary, toxic = ([len(x) for x in tool.multi_compress_to_buffer(windows, threads=1)] for tool in self.tools)
        return np.minimum(ordinary, _LENGTHS - 1) * _LENGTHS + np.minimum(toxic, _LENGTHS - 1)

    def distance(self, text: str) -> float:
        """Standard deviations by which a text's weight exceeds an ordinary text's."""
        words = words_of(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, self.model.weights[self.lengths(new)].tolist(), strict=True))
        excess = sum(map(self.known.__getitem__, words)) - self.model.mean * len(words)
        return excess / math.sqrt(self.model.variance * len(words) + 1)

    def score(self, text: str | None) -> float:
        """0 to 1; 0.5 and above is toxic."""
        return 1 / (1 + math.exp(min(700, self.model.threshold - self.distance(text or ""))))


def _parts(word: str) -> set[str]:
    spaced = f" {word} "
    return {spaced[k:k + n] for n in (5, 8) for k in range(max(1, len(spaced) - n + 1))}


def _dictionaries(toxic: list[set[str]], ordinary: list[set[str]]) -> tuple[bytes, bytes]:
    """Words with parts that mark toxic texts, and the commonest others; the most telling last, where zstandard finds it cheapest."""
    counts = [Counter(part for words in texts for part in set().union(*map(_parts, words))) for texts in (toxic, ordinary)]
    n, m = len(toxic), len(ordinary)

    def telling(part: str) -> bool:
        a, b = counts[0][part], counts[1][part]
        mean = (a + b) / (n + m)
        return a / n > 8 * b / m and a / n - b / m > EVIDENCE * math.sqrt(mean * (1 - mean) * (1 / n + 1 / m))

    marks = {part for part in counts[0] if telling(part)}
    common = Counter(word for words in ordinary for word in words)
    found = Counter(word for words in toxic for word in words if _parts(word) & marks)
    found = [w for w, k in found.most_common() if k >= SEEN and k / n > 8 * common[w] / m]
    usual = [w for w, _ in common.most_common(COMMON + len(found)) if w not in set(found)][:COMMON]
    return tuple(f" {' '.join(words[::-1])} ".encode() for words in (found, usual))


def train(rows: list[tuple[str, int]]) -> Model:
    """Learn from (text, label) rows: three of four build the dictionaries, the others the weights and threshold."""
    classes = [[words_of(text) for text, label in rows if label == k] for k in (0, 1)]
    if min(map(len, classes)) < 4:  # nothing to tell apart: every text is ordinary
        return Model(b" " * 8, b" " * 8, np.zeros(_LENGTHS ** 2), 0.0, 0.0, 10.0)
    seen = [[set(x) for k, x in enumerate(texts) if k % 4] for texts in classes]
    toxic, ordinary = _dictionaries(seen[1], seen[0])
    scorer = Scorer(Model(toxic, ordinary, np.zeros(_LENGTHS ** 2), 0.0, 0.0, 0.0))
    clean, bad = (sum(np.bincount(scorer.lengths(x), minlength=_LENGTHS ** 2) for x in texts[::4]) for texts in classes)
    weights = np.log((bad + 2) / (max(1, bad.sum()) * (clean + 0.5) / max(1, clean.sum()) + 2))
    weights[weights < LEAST_WEIGHT] = 0
    usual = clean / max(1, clean.sum())
    model = Model(toxic, ordinary, weights, float(weights @ usual), float(weights ** 2 @ usual), 0.0)
    scorer = Scorer(model)
    found = sorted((scorer.distance(" ".join(x)), label) for label, texts in enumerate(classes) for x in texts[::4])
    distances, labels = (np.array(x) for x in zip(*found, strict=True))
    right = np.cumsum(labels[:-1] == 0) + labels[1:][::-1].cumsum()[::-1]  # with a threshold after each text
    gaps = np.diff(distances)
    best = np.lexsort((gaps, np.where(gaps > 0, right, -1)))[-1]
    return model._replace(threshold=float(distances[best] + distances[best + 1]) / 2)


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on at most ``SAMPLE`` texts of each class of ``labels`` (``doc_id``, ``toxic``), none over ``LONGEST`` characters."""
    texts = documents.select("doc_id", "text").where(F.length("text") <= LONGEST)
    rows: list[tuple[str, int]] = []
    for label in (0, 1):
        chosen = labels.where(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
        rows += [(x.text, label) for x in texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text").collect()]
    return train(rows)


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0.5 and above: toxic) of every document; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([scorer.score(x.as_py()) for x in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(x.as_py()) < 0.5 for x in batch["text"]], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks a fifth of the documents, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the stored documents, learnt from the stored labels that aren't held out."""
    documents = read_table(spark, root, "documents")
    model = learn(documents, read_table(spark, root, "labels").where(~held_out()))
    return (toxicity_scores(documents, model).withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
