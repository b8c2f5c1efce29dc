"""The stages of the corpus pipeline on made-up documents with odd rows."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from curio.llm.tables import stored
from curio.session import limit_batches

SCHEMA = "doc_id long, text string, lang string, score double, component_id string"  # the last two clash with names that stages use


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A benchmark and labels beside the documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "which of these seven rivers runs through the old town of the northern lake district today")],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 0, 0) for k in range(4)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_their_columns(spark, root):
    rng = random.Random(1)

    def words(n):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    base = words(200)
    texts = {0: base, 1: base + " more", 2: words(50), 3: None, 4: "", 5: "Write to a.b@example.org now",
             6: f"{words(20)} which of these seven rivers runs through the old town of the northern lake district today {words(20)}"}
    docs = spark.createDataFrame([(k, x, None, None, "c") for k, x in texts.items()], SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, root), name)
        kept[name] = {r.doc_id: r["text"] for r in docs.collect()} if name != "packing" else {r.doc_id for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert kept["toxicity"] == texts
    assert set(kept["near_duplicates"]) == set(texts) - {1}
    assert set(kept["decontamination"]) == set(texts) - {1, 6} == kept["packing"]
    assert {k for k, x in kept["personal_data"].items() if x != texts[k]} == {5} and "@" not in kept["personal_data"][5]


def test_stages_take_no_documents(spark, root):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), name)
        assert docs.count() == 0


@pytest.mark.parametrize("name", ["toxicity", "near_duplicates", "personal_data", "packing"])
def test_stages_send_long_texts_to_python_in_small_batches(spark, root, name):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])
    session = spark.newSession()
    dict(corpus_pipeline.STAGES)[name](session, session.createDataFrame([], SCHEMA), root)
    texts = session.range(0, 3000, 1, 1).selectExpr("repeat('x', 3000) text")
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 9_000_000 and max(found) < 3_000_000


def test_a_session_keeps_its_own_limit_of_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    limit_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1m"
