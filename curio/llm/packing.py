"""Packing of documents into training sequences by lexical retrieval.

The documents are dealt over shards of a bounded text size by what they are about: those
with the same strongest terms, as BM25 weighs them over all documents, meet in one shard.
Each shard holds a BM25 inverted index over token ids.  A document opens a sequence, and the
unused documents that BM25 ranks nearest to it fill the window.  The last one is
cut where the window is full, and its rest stays available.  So only the last
sequence of a shard can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm.tables import stored, utf8_size
from curio.llm.text import mix
from curio.llm.tokens import encoder
from curio.sources.tables import read_table

#: Text bytes of a shard, and BM25's saturation and length weights.
SHARD_BYTES = 4 << 20
K1, B = 1.5, 0.75
#: Parts of a topic, by the documents' strongest term, that stay together where a topic fills several shards.
DETAILS = 16


def _terms(pieces: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Row, term and count of every distinct token id of each piece, and the pieces' sizes."""
    sizes = np.array([len(x) for x in pieces])
    ids = np.concatenate([np.sort(x, kind="stable") for x in pieces])  # linear for 16-bit ids
    row = np.repeat(np.arange(len(pieces)), sizes)
    first = np.flatnonzero((np.diff(ids, prepend=ids[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
    return row[first], ids[first].astype(np.int64), np.diff(first, append=len(ids)), sizes


class _Index:
    """BM25 over the pieces of one shard; terms are token ids."""

    def __init__(self, pieces: list[np.ndarray], vocabulary: int):
        n = len(pieces)
        piece, term, tf, sizes = _terms(pieces)
        df = np.bincount(term, minlength=vocabulary)
        idf = np.log(np.maximum((n - df + 0.5) / (df + 0.5), 1))  # a term of more than half the pieces says nothing
        useful = idf[term] > 0
        piece, term, tf = piece[useful], term[useful], tf[useful]
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[piece] / sizes.mean()))
        self.n, self.terms, self.of_piece = n, term, np.searchsorted(piece, np.arange(n + 1))
        order = np.argsort(term, kind="stable")
        self.piece, self.weight = piece[order], weight[order]
        self.postings = np.searchsorted(term[order], np.arange(vocabulary + 1))

    def scores(self, query: int) -> np.ndarray:
        terms = self.terms[self.of_piece[query]:self.of_piece[query + 1]]
        first, size = self.postings[terms], self.postings[terms + 1] - self.postings[terms]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.piece[at], self.weight[at], self.n).astype(float)


def _fill(pieces: list[np.ndarray], vocabulary: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (piece, first token, tokens), each token in exactly one."""
    index = _Index(pieces, vocabulary)
    size = np.array([len(x) for x in pieces])
    taken = np.zeros(len(pieces), np.int64)
    for seed in np.argsort(-size, kind="stable"):
        while taken[seed] < size[seed]:
            window, room = [], length
            near = index.scores(seed)
            near[seed] = np.inf
            near[taken == size] = -1
            for piece in np.argsort(-near, kind="stable"):
                part = min(room, size[piece] - taken[piece])
                if not part:
                    break
                window.append((piece, taken[piece], part))
                taken[piece] += part
                room -= part
            yield window


def _strongest(row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Each row's term of the largest weight."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    best = np.flatnonzero(weight == np.maximum.reduceat(weight, first)[row])
    return term[best[np.unique(row[best], return_index=True)[1]]]


def _by_topic(coded: DataFrame, dtype: np.dtype, shards: int) -> DataFrame:
    """``coded`` with a ``shard`` of about equal text size for each row.

    A document's topic is its strongest term among those that would fill a shard;
    within a topic, documents with the same strongest term of all lie together.
    """
    n, size, total = coded.where("ids is not null").agg(F.count("*"), F.sum(F.octet_length("ids")), F.sum("size")).first()
    counts = (coded.where("documents is not null").select(F.posexplode("documents").alias("term", "documents"))
              .groupBy("term").agg(F.sum("documents").alias("documents")).toArrow())  # one row per term of the tokenizer
    df = np.zeros(max(counts["term"].to_pylist()) + 1, np.int64)
    df[counts["term"].to_numpy()] = counts["documents"].to_numpy()
    df, mean = coded.sparkSession.sparkContext.broadcast(df), size / dtype.itemsize / n

    def topics(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        idf = np.log(np.maximum((n - df.value + 0.5) / (df.value + 0.5), 1))
        for batch in batches:
            if batch.num_rows:
                row, term, tf, sizes = _terms([np.frombuffer(x.as_py(), dtype) for x in batch["ids"]])
                weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[row] / mean))
                topic = _strongest(row, term, np.where(df.value[term] >= n / shards, weight, -1))
                detail = _strongest(row, term, np.where(df.value[term] > 1, weight, -1))
                yield batch, topic * DETAILS + detail % DETAILS

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, topic in topics(batches):
            yield pa.RecordBatch.from_arrays([pa.array(topic), batch["size"]], ["topic", "size"])

    rows = coded.where("ids is not null").select("doc_id", "ids", "size")
    sizes = (rows.select("ids", "size").mapInArrow(measure, "topic long, size long")
             .groupBy("topic").agg(F.sum("size").alias("size")).orderBy("topic").toArrow())  # at most DETAILS for each term
    own = sizes["size"].to_numpy()
    starts = coded.sparkSession.sparkContext.broadcast((sizes["topic"].to_numpy(), own, np.cumsum(own) - own))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, first = starts.value
        for batch, topic in topics(batches):
            at = np.searchsorted(names, topic)
            spread = (mix(batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)) >> np.uint64(44)) / (1 << 20) * own[at]
            within = np.where(own[at] * 2 * shards > total, spread, 0)  # only what exceeds half a shard is split
            shard = ((first[at] + within) * shards / total).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(shard)], ["doc_id", "ids", "shard"])

    return rows.mapInArrow(deal, "doc_id long, ids binary, shard long")


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document's token ids, followed by ``end_id``, into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file, read by the driver.  Returns
    one row per piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence)
    and ``ids`` (little-endian unsigned 32-bit).  Documents longer than a sequence
    fill whole sequences first, and their rest is packed.  Null and empty texts
    consist of ``end_id`` alone.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        text = file.read()
    content, dtype = spark.sparkContext.broadcast(text), np.dtype(encoder(text).dtype)
    total = documents.agg(F.sum(utf8_size(F.col("text")))).first()[0] or 0
    shards = total // SHARD_BYTES + 1

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(content.value)
        end = np.array([end_id], tool.dtype).tobytes()
        seen = np.zeros(max(tool.tokenizer.get_vocab_size(), end_id + 1), np.int64)
        names = ["doc_id", "ids", "size", "documents"]
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    ids = [x + end for x in tool.encode_all(part.column(1).fill_null("").to_pylist())]
                    seen += np.bincount(_terms([np.frombuffer(x, tool.dtype) for x in ids])[1], minlength=len(seen))
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), part.column(2),
                                                      pa.nulls(len(part), pa.list_(pa.int64()))], names)
        finally:
            tool.forget()
        # The last row of a task holds the number of its documents with each term.
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()),
                                          pa.array([seen], pa.list_(pa.int64()))], names)

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = [np.frombuffer(x.as_py(), dtype) for x in table["ids"]]
        names = table["doc_id"].to_pylist()
        rows, sequence = [], table["shard"][0].as_py() << 32
        for doc, own in enumerate(ids):
            for start in range(0, len(own) - length + 1, length):
                rows.append((doc, start, length, sequence, 0))
                sequence += 1
        rest = [doc for doc, own in enumerate(ids) if len(own) % length]
        before = [len(ids[doc]) // length * length for doc in rest]
        if rest:
            vocabulary = max(int(x.max()) for x in ids) + 1
            for window in _fill([ids[d][b:] for d, b in zip(rest, before, strict=True)], vocabulary, length):
                offset = 0
                for piece, start, part in window:
                    rows.append((rest[piece], before[piece] + int(start), int(part), sequence, offset))
                    offset += int(part)
                sequence += 1
        return pa.table({
            "doc_id": pa.array([names[r[0]] for r in rows], pa.int64()),
            "start": pa.array([r[1] for r in rows], pa.int64()), "length": pa.array([r[2] for r in rows], pa.int64()),
            "doc_tokens": pa.array([len(ids[r[0]]) for r in rows], pa.int64()),
            "sequence_id": pa.array([r[3] for r in rows], pa.int64()), "offset": pa.array([r[4] for r in rows], pa.int64()),
            "ids": pa.array([ids[r[0]][r[1]:r[1] + r[2]].astype("<u4").tobytes() for r in rows], pa.binary())})

    coded = (documents.select("doc_id", "text", (utf8_size(F.col("text")) + 1).alias("size"))
             .mapInArrow(tokenize, "doc_id long, ids binary, size long, documents array<long>"))
    dealt = (_by_topic(stored(coded, "packing-tokens"), dtype, shards) if shards > 1
             else coded.where("ids is not null").select("doc_id", "ids", F.lit(0).cast("long").alias("shard")))
    return (dealt.groupBy("shard")
            .applyInArrow(fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                                "ids binary"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents in sequences of 2048 tokens, as places and checksums of their pieces."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, root, "documents"), tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
