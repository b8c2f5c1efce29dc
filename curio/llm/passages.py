"""Removal of long passages that repeat across documents.

1. **Find.** Every window of consecutive words has a representative phrase: the
   one with the smallest hash among its short phrases.  Equal windows have equal
   representatives, so only phrases that represent windows of two different
   texts can lie in a repeated window.  About one word in twenty starts one.
2. **Locate.** A join of phrase hashes tells which phrases recur in other
   documents.  For each shard of documents an Aho-Corasick automaton, compiled
   from their recurring phrases, finds the places of these in the same documents.
3. **Decide.** Windows represented by a located phrase are hashed whole, and the
   smallest document of each hash keeps its copy.

Nothing is gathered for all documents: a shard's automaton holds the phrases of
about two megabytes of text.  Of exact copies only the first document takes part
in the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm.tables import one_per_id, stored
from curio.llm.text import phrases, word_blocks
from curio.sources.tables import read_table

#: Words of a phrase, and bytes of text that share one automaton.
PHRASE = 8
SHARD_BYTES = 2 << 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    out, step = values, 1
    while step * 2 <= width:
        out, step = np.minimum(out[:-step], out[step:]), step * 2
    return np.minimum(out[:len(out) - (width - step)], out[width - step:])


def _outline(documents: DataFrame, words: int) -> DataFrame:
    """Word count, signature and representative phrases of every document."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, signatures, values, places = [], [], [], []
            for block in word_blocks(batch.column(1)):
                grams = phrases(block.hashes, PHRASE)
                for a, b in zip(block.first[:-1], block.first[1:], strict=True):
                    counts.append(b - a)
                    signatures.append(phrases(block.hashes[a:b], b - a)[0] if b > a else np.uint64(0))
                    own = grams[a:max(a, b - PHRASE + 1)] if b - a >= words else grams[:0]
                    chosen = np.unique(_smallest(own, words - PHRASE + 1)) if len(own) else own
                    order = np.argsort(own, kind="stable")
                    values.append(chosen)
                    places.append(order[np.searchsorted(own[order], chosen)])
            offsets = pa.array(np.cumsum([0, *map(len, values)]).astype(np.int32))
            joined = pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(np.array(signatures, np.uint64).view(np.int64)),
                 *(pa.ListArray.from_arrays(offsets, x) for x in joined)],
                ["doc_id", "n_words", "signature", "phrases", "places"])

    return documents.mapInArrow(
        outline, "doc_id long, n_words long, signature long, phrases array<long>, places array<int>")


def _occurrences(texts: list[list[str]], places: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each text (its words) the places of all phrases that stand at ``places`` of any of the texts."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words, own in zip(texts, places, strict=True):
        for at in own:
            automaton.add_word(f" {' '.join(words[at:at + PHRASE])} ")
    automaton.make_automaton()
    for words in texts:
        text = f" {' '.join(words)} "
        ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
        after = np.cumsum([len(word) + 1 for word in words])  # the blank after each word
        yield np.unique(np.searchsorted(after, ends) - PHRASE + 1)


def _windows(candidates: DataFrame, words: int) -> DataFrame:
    """(``window``, ``doc_id``, ``start``) of the windows represented by a recurring phrase."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            sizes = np.cumsum([len(x.as_py() or "") for x in batch.column(1)])
            while row < batch.num_rows:
                done = sizes[row - 1] if row else 0
                stop = max(row + 1, int(np.searchsorted(sizes, done + SHARD_BYTES)))
                yield from _shard_windows(batch.slice(row, stop - row), words)
                row = stop

    return candidates.select("doc_id", "text", "places").mapInArrow(windows, "window long, doc_id long, start int")


def _shard_windows(batch: pa.RecordBatch, words: int) -> Iterator[pa.RecordBatch]:
    texts = [[word.decode() for word in text.as_py().encode().split()] for text in batch.column(1)]
    located = _occurrences(texts, [np.array(x.as_py()) for x in batch.column(2)])
    row = 0
    for block in word_blocks(batch.column(1)):
        grams, whole = phrases(block.hashes, PHRASE), phrases(block.hashes, words)
        for a, b in zip(block.first[:-1], block.first[1:], strict=True):
            own = grams[a:b - PHRASE + 1]
            start = np.flatnonzero(np.isin(_smallest(own, words - PHRASE + 1), own[next(located)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole[a + start].view(np.int64)), pa.array(np.full(len(start), batch.column(0)[row].as_py())),
                 pa.array(start.astype(np.int32))], ["window", "doc_id", "start"])
            row += 1


def repeated_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """Windows of ``words`` words whose word sequence also starts in a document with a smaller id.

    Returns ``doc_id`` and ``starts``, places of such windows that together
    cover every word of all of them; documents without any are left out.
    Texts that are null or shorter than a window have none.  Each ``doc_id``
    stands in one row (see ``one_per_id``).
    """
    outline = stored(_outline(documents, words).where(F.col("n_words") >= words), "outline")
    first = outline.groupBy("signature", "n_words").agg(F.min("doc_id").alias("first_id"))
    last = F.col("n_words").cast("int") - words
    copies = (outline.select("doc_id", "signature", "n_words").join(first, ["signature", "n_words"])
              .where("doc_id != first_id")
              .select("doc_id", F.array_append(F.sequence(F.lit(0), last, F.lit(words)), last).alias("starts")))
    spots = (outline.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.explode(F.arrays_zip("phrases", "places")).alias("spot"))
             .select("doc_id", F.col("spot.phrases").alias("phrase"), F.col("spot.places").alias("place")))
    recurring = spots.groupBy("phrase").agg(F.count("*").alias("documents")).where("documents > 1").select("phrase")
    places = spots.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = stored(_windows(documents.join(places, "doc_id"), words), "windows")
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .where("first_id != last_id").select("window", "first_id"))
    repeats = (windows.join(earliest, "window").where("doc_id != first_id")
               .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    return repeats.unionByName(copies)


def without_passages(documents: DataFrame, passages: DataFrame, words: int = 50) -> DataFrame:
    """The documents without the words that ``passages`` covers.

    Returns ``doc_id``, ``n_words`` and ``n_removed`` (words before, words
    removed) and ``text``, the kept words joined by one blank.  A null text
    counts as empty.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                parts = (text.as_py() or "").encode().split()
                total.append(len(parts))
                if starts.is_valid:
                    depth = np.zeros(len(parts) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    depth[at] += 1
                    depth[at + words] -= 1
                    parts = [parts[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                removed.append(total[-1] - len(parts))
                texts.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return (documents.select("doc_id", "text").join(passages, "doc_id", "left")
            .mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without passages of 50 words or more that an earlier document has, as digests."""
    documents = one_per_id(read_table(spark, root, "documents"), "doc_id", "text")
    return (without_passages(documents, repeated_passages(documents))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
