"""Operators on document texts against brute-force versions, on made-up texts."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curio.llm import packing, passages, pii, sharding, tokens, toxicity
from curio.llm.decontamination import contaminated
from curio.llm.ngram_join import _hub_pairs, shingle_sets, similar_groups
from curio.llm.tables import connected_components, likely_in, without_ids
from curio.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, signature string"  # the last clashes with a name that operators use


def words(rng, n, vocabulary=400):
    return " ".join(f"{rng.choice('abcdefgh')}w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Originals, edited and exact copies, shared passages, and odd rows."""
    rng = random.Random(5)
    out = [None, "", " \n\t ", "One", "one", "Two words", "x" * 5000, "é ü\u00a0ß \x1c # 12 it's"]
    passage = words(rng, 60)
    for _ in range(12):
        base = words(rng, rng.randrange(3, 160))
        out += [base, base, base.upper()]
        for _ in range(4):
            edited = base.split()
            edited[rng.randrange(len(edited))] = "edited"
            out.append(" ".join(edited))
        out.append(f"{words(rng, 20)} {passage} {words(rng, 20)}")
    out.append(words(rng, 20_000))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, x, "s") for k, x in texts.items()], SCHEMA).repartition(3).cache()


def split(text):
    return (text or "").encode().split()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(documents, texts, n, percent):
    sets = {}
    for k, text in texts.items():
        own = [x.lower() for x in split(text)]
        sets[k] = {tuple(own[i:i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()
    low = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if linked and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents, n, percent).collect()}
    assert got == {k: (len(sets[k]), low[k]) for k in sets}


def test_repeated_passages_match_all_windows(documents, texts):
    first, expected = {}, {}
    for k, text in texts.items():
        own = split(text)
        covered = [False] * len(own)
        for i in range(len(own) - 49):
            if first.setdefault(tuple(own[i:i + 50]), k) < k:
                covered[i:i + 50] = [True] * 50
        kept = [x for x, c in zip(own, covered, strict=True) if not c]
        expected[k] = (len(own), sum(covered), b" ".join(kept).decode())
    result = passages.without_passages(documents, passages.repeated_passages(documents))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in result.collect()} == expected
    assert sum(x[1] for x in expected.values()) > 600


def test_packing_round_trip(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(documents, path, length=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, {})[r.offset] = r.length
    for k, text in texts.items():
        joined = []
        for start, ids in sorted(pieces[k].items()):
            assert start == len(joined)
            joined += ids
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sizes = []
    for own in sequences.values():
        assert sorted(own) == [sum(v for o, v in own.items() if o < at) for at in sorted(own)]
        sizes.append(sum(own.values()))
    assert max(sizes) == 256 and sum(x < 256 for x in sizes) <= 1


def test_packing_leaves_no_words_in_python_workers(spark, documents):
    packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(x.words) for x in tokens._encoders.values()], pa.int64())], ["words"])

    found = spark.range(0, 64, 1, 8).mapInArrow(remembered, "words long").collect()
    assert found and not any(r.words for r in found)


def test_packing_brings_neighbours_into_one_shard(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    known = [x for x in sorted({tokenizer.decode([k]).strip() for k in range(2000, 6000)})
             if x.isalpha() and len(tokenizer.encode(f"a {x}", add_special_tokens=False).ids) == 2][:500]
    assert len(known) == 500  # words of one token each, so that documents differ in their terms
    rng = random.Random(7)
    rows = []
    for topic in range(60):
        base = rng.sample(known, 50)
        others = [x for x in known if x not in base]
        rows += [(topic + 60 * k, " ".join(base + rng.sample(others, 5)), "s") for k in range(4)]
    monkeypatch.setattr(packing, "SHARD_BYTES", sum(len(x[1]) for x in rows) // 12)
    shard = {r.doc_id: r.sequence_id >> 32 for r in packing.pack(spark.createDataFrame(rows, SCHEMA), path, length=1024).collect()}
    assert len(shard) == len(rows) and len(set(shard.values())) > 8
    assert np.mean([shard[k] == shard[k % 60] for k in shard if k >= 60]) > 0.5  # one in twelve by chance


def test_encoder_equals_the_tokenizer_on_odd_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for text in ("It's 3x <|endoftext|> don't", "İstanbul ΣΑΣ e\u0301 ﬁ ½ ² ª", "漢字 \x1d a\x85b\u2003c", "🙂 naïve ÇA\x00", "a  b\n"):
        expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == expected, text


def test_encoder_equals_the_tokenizer_on_many_texts_at_once():
    """Texts made up for the test, with control characters and letters whose lower case lies far away."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    rng = random.Random(3)
    letters = "aAsS \t\n\x0b\x85\xa0.,'1²½_ßÉéſŉǅȺƁ\x00\x01\x7f"
    texts = ["", " ", *("".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(3000)), "漢字", "a <| b"]
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert encoder.encode_all([]) == []


def test_shards_are_even_and_keep_equal_texts_together(spark, documents, texts):
    rows = sharding.balanced_shards(documents, 4).collect()
    assert len(rows) == len(texts)
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    hot = spark.createDataFrame([(k, "hot" if k % 3 else f"text {k}", "s") for k in range(3000)], SCHEMA)
    rows = sharding.balanced_shards(hot, 8).collect()  # a group of two thirds of all rows is spread
    counts = [sum(r.size for r in rows if r.shard == k) for k in range(8)]
    assert max(counts) <= 1.05 * min(counts)


def test_personal_data_spans():
    text = "Mail a.b@c.example.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.256 1.2.3.4, +44 20 7946 0958"
    found = [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)]  # made-up addresses and test numbers
    assert found == [("email", "a.b@c.example.org"), ("card", "4111 1111 1111 1111"), ("ip", "1.2.3.4"), ("phone", "+44 20 7946 0958")]
    assert [k for k, *_ in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32 THANKS")] == ["iban"]
    assert not pii.find_spans("see 555-123-4567") and pii.find_spans("phone 555-123-4567")
    assert pii.mask("write to a@b.cc now") == "write to [EMAIL] now"
    # made-up numbers and addresses whose spans overlap
    assert pii.mask("10.0.0.42 4111 1111 1111 1111 end") == "[IP] end"
    assert pii.mask("+1 555 123 4567.bob@x.com end") == "[PHONE] end"
    assert not pii.find_spans("a" * 200_000) and not pii.find_spans("1" * 50_000)


def test_email_search_equals_the_plain_pattern():
    rng = random.Random(1)
    for _ in range(2000):  # random strings of the characters that matter
        text = "".join(rng.choice("ab@@..- %") for _ in range(14))
        plain = [x.span() for x in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(a, b) for k, a, b, _ in pii.find_spans(text) if k == "email"] == plain, text


def test_toxicity_on_unseen_texts():
    rng = random.Random(2)

    def text(bad):  # "zorgle" and "quimpf" stand for insults
        return words(rng, 80) + (f" {rng.choice(['zorgle', 'quimpf'])} {words(rng, 5)} {rng.choice(['zorgle', 'quimpf'])}" if bad else "")

    model = toxicity.train([(text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)])
    scorer = toxicity.Scorer(model)
    right = [(scorer.score(text(k % 2)) >= 0.5) == bool(k % 2) for k in range(200)]
    assert np.mean(right) > 0.95
    assert scorer.score(None) < 0.5
    assert toxicity.Scorer(toxicity.train([])).score("zorgle") < 0.5


def test_decontamination_finds_changed_values(spark):
    item = "If a train leaves, then Alice rides 30 km and Bob rides 45 km before they meet, so how far does Alice still have to go in 30 minutes?"
    other = item.replace("Alice", "Carol").replace("30", "70")
    mixed = item.replace("Alice", "Carol", 1).replace("30", "70", 1)  # not the same question: slots disagree
    rows = [(1, f"Intro words here. {item} More words.", "s"), (2, f"Some text, {other}", "s"), (3, mixed, "s"),
            (4, None, "s"), (5, "", "s"), (6, "nothing of the kind in this text at all", "s")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed > 0) for r in found} == {(1, 7, False), (2, 7, True)}


def test_decontamination_finds_numbers_and_short_items_anywhere(spark):
    items = {1: "Compute 12 + 7 * 3 - 5 + 8 * 2 - 4 + 9 * 6 - 1 + 11 and 13 exactly", 2: "What is 2 + 2?", 3: "8 + 9 * 6 - 1 + 11 * 4", 4: "Xylophone"}
    rows = [(10 * k + pad, f"{'word ' * pad}{item} and more of it", "s") for k, item in items.items() for pad in range(4)]
    rows += [(100, "a list of 3 4 5 6 7 8 9 10 11 numbers", "s"), (101, "Compute 1 2 3 and 4 exactly", "s")]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10 * k + pad, k) for k in items for pad in range(4)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert similar_groups(none).count() == 0
    assert passages.without_passages(none, passages.repeated_passages(none)).count() == 0
    assert packing.pack(none, path).count() == 0
    assert sharding.balanced_shards(none).count() == 0
    assert pii.personal_data(none).count() == 0
    assert contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id a", "id + 1 b")
    assert {r.component_id for r in connected_components(chain).collect()} == {0}




def test_repeated_rows_link_no_different_documents(spark):
    rng = random.Random(3)
    base = words(rng, 100).split()
    rows = [(1, " ".join(base), "s"), (2, " ".join(base[:85] + words(rng, 15).split()), "s"), (3, " ".join(base), "s")]
    again = spark.createDataFrame(rows * 3 + [(3, None, "s"), (None, "x", "s")], SCHEMA)
    got = sorted((r.doc_id, r.component_id) for r in similar_groups(again, 3, 90).collect())
    assert got == [(1, 1), (2, 2), (3, 1)]
    once = passages.one_per_id(again, "doc_id", "text")
    kept = passages.without_passages(once, passages.repeated_passages(once)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in kept) == [(1, 0), (2, 85), (3, 100)]


@pytest.mark.parametrize("copy_first", [True, False])
def test_a_copy_is_found_beside_a_contradictory_version(spark, copy_first):
    item = "Tom buys 12 apples and 15 pears then gives 12 apples to Anna who keeps 15 pears for the whole long week"
    other = item.replace("gives 12", "gives 99").replace("keeps 15", "keeps 12")
    text = " and after that we read ".join([item, other] if copy_first else [other, item])
    documents = spark.createDataFrame([(1, text, "s"), (2, other, "s"), (3, "nothing of the kind " * 9, "s")] * 2, SCHEMA)
    found = contaminated(documents, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.changed) for r in found.collect()] == [(1, 7, 0)]


def test_rows_are_picked_by_id_where_they_are_read(spark):
    rows = spark.createDataFrame([(x * 7 - 500, "text") for x in range(2000)] + [(None, "no id")], "doc_id long, text string")
    ids = rows.where("doc_id % 3 = 0").select("doc_id")
    wanted = {r.doc_id for r in ids.collect()}
    found = {r.doc_id for r in rows.where("doc_id is not null").where(likely_in(ids, "doc_id")).collect()}
    assert wanted <= found and len(found - wanted) < 300
    rest = without_ids(rows, ids, "doc_id")
    assert sorted(r.doc_id or 0 for r in rest.collect()) == sorted(r.doc_id or 0 for r in rows.collect() if r.doc_id not in wanted)
    assert without_ids(rows, ids.limit(0), "doc_id").count() == 2001


def test_rows_are_picked_by_id_without_a_python_worker(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"))
    picked = rows.where(likely_in(rows.where("doc_id < 9"), "doc_id"))
    assert "EvalPython" not in picked._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in picked.collect()} >= set(range(9))


def test_near_duplicate_search_moves_no_texts_and_few_unlike_pairs(spark):
    """Texts made up for the test: all end in the same long passage, but none are similar."""
    same = " ".join(f"same{x}" for x in range(60))
    rows = [(d, " ".join(f"w{d}-{x}" for x in range(300)) + " " + same) for d in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bitmaps = shingle_sets(docs, 5).select("doc_id", F.col("n_shingles").alias("size"), "bitmap")
    shared = spark.createDataFrame([(1, d, 0) for d in range(30)], "key long, doc_id long, hub long")
    assert _hub_pairs(shared, bitmaps, 80).count() == 0
    assert {(r.doc_id, r.component_id) for r in similar_groups(docs).collect()} == {(d, d) for d in range(30)}
