"""Turns raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, root)``, where
``root`` holds the stored tables, and returns what it keeps.  All but the last
return documents with the columns they came with.  ``run`` writes each result as
Parquet below ``spark.checkpoint.dir``, and the next stage reads it from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm.decontamination import contaminated
from curio.llm.ngram_join import similar_groups
from curio.llm.packing import pack
from curio.llm.pii import masked
from curio.llm.tables import stored, without_ids
from curio.llm.toxicity import held_out, learn, without_toxic
from curio.session import limit_batches
from curio.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    limit_batches(spark)
    return without_toxic(docs, learn(docs, read_table(spark, root, "labels").where(~held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 % of its 5-word shingles."""
    others = similar_groups(docs, 5, 80).where("doc_id != component_id").select("doc_id")
    return without_ids(docs, others, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item, even with other numbers or names."""
    found = contaminated(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Puts placeholders in place of personal data."""
    limit_batches(spark)
    clean = masked(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    limit_batches(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
