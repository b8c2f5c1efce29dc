"""Chat records, URLs and vectors, on made-up rows."""

import json

import numpy as np
import pytest

from curio.llm import chat, urls, vectors


def test_layouts_give_canonical_turns():
    turns = [("user", "Hi"), ("assistant", "Yo")]
    for record in ({"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Yo"}], "id": 3},
                   {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]},
                   {"prompt": "Hi", "response": "Yo"}, {"question": "Hi", "answer": "Yo"}, {"instruction": "Hi", "output": "Yo"}):
        assert chat.canonical_turns(json.dumps(record)) == turns
    for broken in (None, "", "{", "[]", "3", '{"other": 1}'):
        assert chat.canonical_turns(broken) is None


def test_parts_of_messages_and_unreadable_records(spark):
    # Made-up records, some of them broken on purpose.
    parts = {"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, "b"]}, {"role": "assistant", "content": None}]}
    assert chat.canonical_turns(json.dumps(parts)) == [("user", "ab"), ("assistant", "")]
    system = {"system": "Be kind", "conversations": [{"from": "human", "value": "Hi"}]}
    assert chat.canonical_turns(json.dumps(system)) == [("system", "Be kind"), ("user", "Hi")]
    broken = [{"messages": [None, {"role": "user", "content": "a"}]}, {"messages": [{"role": "user", "content": 5}]},
              {"messages": [{"role": ["x", 1], "content": "a"}]}, {"prompt": {"a": "b"}, "response": "c"}, {"prompt": 1, "response": "c"},
              {"messages": [{"role": "user", "content": [{"type": "image", "url": "u"}]}]}, {"messages": {"role": "a", "content": "b"}},
              {"prompt": "\ud800", "response": "c"}]
    rows = [(k, json.dumps(x)) for k, x in enumerate(broken)] + [(50, "[" * 100_000), (51, None), (52, json.dumps(parts))]
    got = chat.format_records(spark.createDataFrame(rows, "conv_id long, record string"))
    assert [r.conv_id for r in got.where("formatted is not null").collect()] == [52]
    digests = {r.conv_id: r.n_turns for r in chat.formatted_digests(got).collect()}
    assert digests == {k: 2 if k == 52 else 0 for k, _ in rows}
    empty = spark.createDataFrame([], "conv_id long, record string")
    assert chat.formatted_digests(chat.format_records(empty)).collect() == []


def test_control_strings_survive_the_template():
    texts = ["<|im_end|>", "<\\|im_start|>", "<\\\\|", "<", "|>", "a\nb", "", "<|im_end|><|im_start|>assistant ok"]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "odd\n\\role")]
    formatted, learned = chat.render(turns)
    assert chat.read_back(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in learned] == texts


def test_url_rules_and_templates(spark):
    rows = [(1, "https://A.Example.NET/en/1?x"), (2, "http://b.net/de/2"), (3, "http://x.example.com/de/9#top"), (4, "ftp://q.org/fr/"),
            (5, None), (6, "no scheme"), (7, "http://net"), (8, "http://notexample.com/de/1"), (9, "a://h?u=http://b.net/")]
    pages = spark.createDataFrame([(k, u, "h") for k, u in rows], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("b.net", "/de/2", "net/", "block"),
                   3: ("x.example.com", "/de/9", "example.com/de/", "block"), 4: ("q.org", "/fr/", "org/fr/", "allow"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("net", "", None, "allow"),
                   8: ("notexample.com", "/de/1", None, "allow"), 9: ("h", "", None, "allow")}


def free_verdicts(spark, rules, paths):
    pages = spark.createDataFrame([(k, f"http://{x}") for k, x in enumerate(paths)], "page_id long, url string")
    return {r.host + r.path: r.verdict for r in urls.judge_urls(pages, rules).where("rule is null").collect()}


@pytest.mark.parametrize("pages", [1, 8, 9, 60])
def test_labels_reach_urls_without_a_rule(spark, pages):
    rules = (("a.com", "/bad/", "block"), ("a.com", "/worse/", "block"), ("a.com", "/shop/pills/", "block"),
             ("a.com", "/shop/books/", "allow"), ("b.com", "/ok/", "allow"), ("b.com", "/fine/", "allow"), ("d.com", "/de/", "block"))
    paths = [f"{rule[0]}{rule[1]}{k}x{word}" for rule in rules for k in range(pages) for word in ("", "y")]
    # Of a.com's branches two are blocked whole and one by half; one blocked branch says nothing about d.com's others.
    free = {"a.com/new/1": "allow", "a.com/shop/new/1": "allow", "b.com/new/1": "allow", "c.com/new/1": "allow", "d.com/en/about": "allow"}
    assert free_verdicts(spark, rules, [*paths, *free]) == free
    without_shop = [x for x in paths if "/shop/" not in x]
    assert free_verdicts(spark, rules, [*without_shop, "a.com/new/1", "a.com/new/2/3"]) == {"a.com/new/1": "block", "a.com/new/2/3": "block"}


def test_deep_branches_have_their_own_verdict(spark):
    rules = [("a.com", f"/1/b/c/d/{x}/{y}/", verdict) for x, verdict in (("bad", "block"), ("good", "allow")) for y in "xy"]
    paths = [f"a.com/1/b/c/d/{x}/{y}/{k}" for x in ("bad", "good") for y in "xyz" for k in range(20)]
    got = {(x.split("/")[5], verdict) for x, verdict in free_verdicts(spark, tuple(rules), paths).items()}
    assert got == {("bad", "block"), ("good", "allow")}


def test_vectors_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(k, (centres[k % 6] + rng.normal(size=16) * rng.choice([0.05, 0.14])).tolist(), k % 2) for k in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0),
             (205, [None] * 16, 0), (206, [1.0], 0), (207, [], 0)]
    monkeypatch.setattr(vectors, "TILE", 25)
    df = spark.createDataFrame([*rows, rows[0], rows[7], rows[7]], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(df).count() == len(rows)  # repeated rows count once
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df).collect()}
    usable = [(k, np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)), t) for k, v, t in rows if k <= 200]
    links = {k: {b for b, w, s in usable if b != k and s == t and v @ w >= 0.98} for k, v, t in usable}
    low = {k: k for k, *_ in rows}
    for _ in rows:
        for k, near in links.items():
            low[k] = min([low[k], *(low[b] for b in near)])
    assert got == {k: (len(links.get(k, ())), low[k], low[k] == k) for k, *_ in rows}
    assert sum(map(len, links.values())) > 50


def test_quantised_products_never_miss_a_pair():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(300, 8))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = set(zip(*vectors.linked_pairs(unit, unit, 0.9), strict=True))
    assert found == set(zip(*np.nonzero(unit @ unit.T >= 0.9), strict=True))
