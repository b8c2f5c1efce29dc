"""Vector searches and spelling variants against brute-force versions, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from curio.llm import hashing, negatives, search, spelling

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, score string"  # the last two clash with result columns


@pytest.fixture(scope="module")
def vectors():
    """Whole numbers around a few centres, a third of them around one; then odd rows."""
    rng = np.random.default_rng(8)
    centres = rng.integers(-90, 90, (7, 12))
    rows = [(k, int(rng.integers(4)), (centres[0 if k % 3 == 0 else k % 7] + rng.integers(-30, 30, 12)).astype(float).tolist()) for k in range(400)]
    rows += [(k, rows[5][1], rows[5][2]) for k in (400, 410, 420)]  # equal vectors: ties
    return rows


def frame(spark, rows):
    odd = [(900, 1, None), (950, 1, []), (1000, 1, [float("nan")] * 12), (1050, 1, [None] * 12), (1100, 1, [1.0]), (None, 1, [1.0] * 12)]
    return spark.createDataFrame([(*x, "r", "s") for x in [*rows, rows[0], rows[50], *odd]], SCHEMA).repartition(3)


def test_hard_negatives_match_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 20)
    monkeypatch.setattr(search, "BLOCK", 30)
    df = frame(spark, [*vectors, (430, None, vectors[0][2])])
    got = {tuple(x) for x in negatives.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()}
    ids, labels, x = (np.array([r[c] for r in vectors]) for c in range(3))
    want = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        near = np.flatnonzero((labels == labels[a]) & (ids != ids[a]))
        for p in near[np.lexsort((ids[near], -score[near]))[:5]]:
            some = np.flatnonzero((labels != labels[a]) & (50 * score[p] <= 100 * score) & (100 * score <= 95 * score[p]))
            best = some[np.lexsort((ids[some], -score[some]))[:3]]
            want |= {(ids[a], ids[p], k, ids[n], score[p], score[n]) for k, n in enumerate(best, 1)}
    assert got == want
    assert len(want) > 300


def test_tree_skips_leaves_that_a_window_misses(vectors):
    x = np.array([r[2] for r in vectors])
    length = float((x ** 2).sum(1).max())
    tree = negatives.grow(x, length, 30)
    leaves = tree.leaves(tree.lifted(x))
    ranges = {n: (np.full((len(t.points),) * 2, np.inf), np.full((len(t.points),) * 2, -np.inf)) for n, t in tree.nodes.items()}
    for number, _, distances, branch in tree.walk(tree.lifted(x)):
        for k in np.unique(branch):
            ranges[number][0][:, k], ranges[number][1][:, k] = distances[branch == k].min(axis=0), distances[branch == k].max(axis=0)
    skipped = 0
    for query in x[::20]:
        score = x @ query
        low = np.sort(score)[-5]
        found = negatives.reached(tree, ranges, query, np.array([low]), np.array([np.inf]))
        assert set(leaves[score >= low]) <= set(found)
        skipped += len(set(leaves)) - len(found)
    assert skipped > 100


def test_nearest_vectors_have_exact_distances_and_high_recall(spark, vectors, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 50)
    df = frame(spark, [*vectors, (430, 1, [0.0] * 12)])
    rows = hashing.nearest_vectors(df, df.where("vec_id % 5 = 0")).collect()
    ids, x = np.array([r[0] for r in vectors]), np.array([r[2] for r in vectors])
    found = total = 0
    for q in np.flatnonzero(ids % 5 == 0):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == ids[q])
        assert [r[0] for r in own] == list(range(1, 11))
        assert [(r[2], r[1]) for r in own] == sorted((r[2], r[1]) for r in own)
        assert [r[2] for r in own] == pytest.approx([distance[ids == r[1]][0] for r in own])
        distance[q] = np.inf
        found += len({r[1] for r in own} & set(ids[np.lexsort((ids, distance))[:10]].tolist()))
        total += 10
    assert found / total >= 0.9


def test_buckets_come_by_falling_chance():
    place = np.array([0.4, 2.9, -1.2])
    found = list(hashing.probes(place, 0.4, 0.9999))
    chances = [np.prod([np.interp((c + 1 - p) / 0.4, hashing._Z, hashing._SHARE) - np.interp((c - p) / 0.4, hashing._Z, hashing._SHARE)
                        for c, p in zip(x, place, strict=True)]) for x in found]
    assert len(set(found)) == len(found)
    assert chances == sorted(chances, reverse=True)
    assert sum(chances) >= 0.9999 > sum(chances[:-1])


def test_searches_of_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 1, [1.0, 2.0], "r", "s")], SCHEMA)
    for df in (empty, one):
        assert hashing.nearest_vectors(df, df).collect() == []
        assert negatives.hard_negatives(df, df).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("tile", [4096, 12])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(2)
    common = ["straßen", "anagrams", "managras", "Überholen", "letters", "letterss", "aaaaaaaa"]
    words = common * 30
    for word in common:
        for _ in range(12):
            at, letter = rng.randrange(len(word)), rng.choice("abÿé")
            words += [rng.choice((word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]))] * rng.choice((1, 2, 3, 30))
    rng.shuffle(words)
    texts = [" 12,".join(words[k::5]) for k in range(5)] + [None, "", " ", "short"]
    documents = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, word int")
    n = Counter("".join(c.lower() if c < "\x80" else c for c in w) for w in words)
    n = {w: k for w, k in n.items() if k > 1 and len(w) >= 7}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(documents).collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert sum(x is not None for x in form.values()) > 10


def test_words_of_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
