"""Sources and sinks: remote fetch through an injected transport, file trees,
JDBC and rerun-safe writes."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

import pytest
from pyspark.errors import PySparkException

from curio import sinks
from curio.plans import staging
from curio.sources.files import read_json_tree
from curio.sources.jdbc import read_jdbc
from curio.sources.responses import classify
from curio.sources.remote import fetch_by_key, read_paginated, store_pages


def make_transport(records, page_size=10):
    """A made-up paged service holding ``records``; keyed lookups echo the key."""
    def transport(endpoint, page=None, key=None, headers=None):
        if key is not None:
            if key == "404":
                return 404, '{"detail": "Not found."}'
            return 200, json.dumps([{"id": int(key), "token": (headers or {}).get("token")}])
        chunk = records[(page - 1) * page_size: page * page_size]
        return 200, json.dumps({"count": len(records), "next": None, "previous": None, "results": chunk})
    return transport


def test_read_paginated_fetches_every_page_once(spark):
    records = [{"id": i, "title": f"course {i}", "institution": {"title": "inst"}} for i in range(25)]
    responses = read_paginated(spark, "online_courses", make_transport(records), partitions=3)
    assert sorted(r.page for r in responses.collect()) == [1, 2, 3]
    rows = staging.load_online_courses(responses).rows
    assert sorted(r.id for r in rows.collect()) == list(range(25))


def test_saved_responses_are_read_back(spark, scratch):
    from curio.sources.remote import save_responses
    records = [{"id": i} for i in range(3)]
    stored = save_responses(read_paginated(spark, "practice", make_transport(records)), f"{scratch}/raw")
    assert [r.page for r in stored.collect()] == [1]
    assert json.loads(stored.first().body)["count"] == 3


def test_read_paginated_empty_list(spark):
    assert read_paginated(spark, "practice", make_transport([])).count() == 0


def test_fetch_by_key_distinct_keys_and_refresh(spark):
    keys = spark.createDataFrame([(k,) for k in [1, 2, 2, 3, None, 404]], "k bigint")
    calls = {"n": 0}

    def credentials():
        # A made-up token for the test; no service sees it.
        calls["n"] += 1
        return {"token": "fresh"}

    responses = fetch_by_key(keys, "k", "markup", make_transport([]), partitions=1,
                             credentials=credentials, refresh_every=2).collect()
    assert sorted(r.request_key for r in responses) == ["1", "2", "3", "404"]
    assert {r.http_status for r in responses} == {200, 404}
    assert all(json.loads(r.body)[0]["token"] == "fresh" for r in responses if r.http_status == 200)


def test_read_json_tree(spark, scratch):
    os.makedirs(f"{scratch}/2024/f1")
    with open(f"{scratch}/2024/f1/a.json", "w") as fh:
        fh.write('{\n  "id": 1,\n  "lang": "ru"\n}')
    with open(f"{scratch}/2024/b.json", "w") as fh:
        fh.write('{"id": 2}')
    with open(f"{scratch}/2024/c.txt", "w") as fh:
        fh.write('{"id": 3}')
    rows = read_json_tree(spark, scratch).collect()
    assert sorted(json.loads(r.content)["id"] for r in rows) == [1, 2]
    assert all(r.path.endswith(".json") and isinstance(r.modified_at, dt.datetime) for r in rows)


def test_jdbc_round_trip(spark):
    url = "jdbc:derby:memory:curio_test;create=true"
    df = spark.range(1, 101).select(F.col("id").alias("ID"), (F.col("id") * 2).alias("TWICE"))
    sinks.export_jdbc(df, url, "NUMBERS", partitions=2)
    back = read_jdbc(spark, url, "NUMBERS", partition_column="ID", lower=1, upper=100, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == [(i, 2 * i) for i in range(1, 101)]


def test_snapshot_rerun_replaces_the_day(spark, scratch):
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 1)), (2, dt.datetime(2025, 1, 2, 1))],
                                 "id bigint, ts timestamp_ntz")
    sinks.write_snapshot(rows, scratch, "ts")
    again = spark.createDataFrame([(3, dt.datetime(2025, 1, 2, 5))], "id bigint, ts timestamp_ntz")
    stored = sinks.write_snapshot(again, scratch, "ts")
    assert sorted(r.id for r in stored.collect()) == [1, 3]


def test_append_new_skips_stored_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id bigint, v string")
    sinks.append_new(rows, scratch)
    stored = sinks.append_new(rows, scratch)
    assert sorted(stored.collect(), key=str) == sorted([(1, "a"), (2, None)], key=str)


def test_failed_refresh_keeps_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    sinks.overwrite(spark.createDataFrame([(1,)], "id bigint"), path)
    with pytest.raises(Exception, match="made-up failure"):
        sinks.overwrite(spark.range(3).where(F.raise_error(F.lit("made-up failure")).isNull()), path)
    assert [r.id for r in sinks.read_stored(spark, path).collect()] == [1]


def test_overwrite_from_the_table_itself(spark, scratch):
    path = f"{scratch}/t"
    sinks.overwrite(spark.createDataFrame([(1, "a")], "id bigint, v string"), path)
    current = sinks.read_stored(spark, path)
    merged = current.unionByName(spark.createDataFrame([(2, "b")], "id bigint, v string"))
    assert sorted(r.id for r in sinks.overwrite(merged, path).collect()) == [1, 2]


def test_save_as_catalog_table(spark):
    stored = sinks.save_as_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), "curio_test_cdm", "t")
    assert [tuple(r) for r in stored.collect()] == [(1, "a")]
    again = sinks.save_as_table(spark.createDataFrame([(2, "b")], "id bigint, v string"), "curio_test_cdm", "t")
    assert [tuple(r) for r in again.collect()] == [(2, "b")]


def test_semi_keeps_left_duplicates(spark):
    from curio.operators.joins import semi
    left = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    right = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    assert sorted(r.k for r in semi(left, right, "k").collect()) == [1, 1]


def test_read_paginated_raises_when_the_first_page_fails(spark):
    for reply in ((500, "<html>down</html>"), (200, "not json"), (200, "{}")):
        with pytest.raises(RuntimeError):
            read_paginated(spark, "practice", lambda endpoint, page=None, key=None, headers=None, reply=reply: reply)


def test_failed_pages_are_requested_again_or_fail_the_read(spark):
    whole = make_transport([{"id": k} for k in range(65)])
    asked = {}

    def unsteady(endpoint, page=None, key=None, headers=None):
        asked[page] = asked.get(page, 0) + 1  # counted per worker; a page stays in one task
        status, body = whole(endpoint, page)
        return (502, "<html>down</html>") if page % 3 == 0 and asked[page] == 1 else (status, body[:9] if page % 5 == 0 and asked[page] == 1 else body)

    responses = read_paginated(spark, "practice", unsteady, partitions=2, pause=0).collect()
    assert sorted(r["id"] for x in responses for r in json.loads(x.body)["results"]) == list(range(65))

    def broken(endpoint, page=None, key=None, headers=None):
        return (502, "") if page == 4 else whole(endpoint, page)
    with pytest.raises(Exception, match="page 4 failed 3 times"):
        read_paginated(spark, "practice", broken, pause=0).collect()


def test_every_refused_response_has_a_reason(spark):
    cases = [("work_programs", '{"detail": "Not found."}', "no_results"), ("units", "{}", "not_array"),
             ("plan_detail", "[1]", "not_object"), ("wp_detail", '{"detail": "Not found."}', "no_id"),
             ("disc_by_year", '{"id": null}', "no_id"), ("plan_detail", '{"id": 7}', None)]
    rows = spark.createDataFrame([(k, e, None, None, 200, b) for k, (e, b, _) in enumerate(cases)],
                                 "response_id bigint, endpoint string, request_key string, page bigint, "
                                 "http_status bigint, body string")
    found = {r.response_id: r.reason for r in classify(rows).collect()}
    assert found == {k: reason for k, (_, _, reason) in enumerate(cases)}


def test_stopped_reads_go_on_from_the_stored_pages(spark, scratch):
    whole = make_transport([{"id": k} for k in range(95)])
    asked, target = f"{scratch}/asked", f"{scratch}/pages"
    os.makedirs(asked)

    def service(down_from=None):
        def transport(endpoint, page=None, key=None, headers=None):
            with open(f"{asked}/{page}", "a") as log:  # seen by all workers
                log.write("x")
            if down_from and page >= down_from:
                raise ConnectionError("made-up outage")
            return whole(endpoint, page)
        return transport

    def requests():
        return {int(name): os.path.getsize(f"{asked}/{name}") for name in os.listdir(asked)}

    with pytest.raises(PySparkException, match="page . failed 2 times"):
        store_pages(spark, "practice", service(down_from=6), target, step=3, attempts=2, pause=0)
    stored = {r.page for r in spark.read.parquet(target).collect()}
    assert {1, 2, 3, 4} <= stored < set(range(1, 11))
    before = requests()
    rows = store_pages(spark, "practice", service(), target, step=3, pause=0).collect()
    assert sorted(r["id"] for x in rows for r in json.loads(x.body)["results"]) == list(range(95))
    after = requests()
    assert set(after) == set(range(1, 11)) and all(after[page] == before[page] for page in stored)
    assert len(store_pages(spark, "practice", service(down_from=1), target).collect()) == 10 and requests() == after


def test_each_reader_requests_a_range_of_pages_in_order(spark, scratch):
    whole = make_transport([{"id": k} for k in range(300)])
    asked = f"{scratch}/asked"
    os.makedirs(asked)

    def transport(endpoint, page=None, key=None, headers=None):
        from pyspark import TaskContext
        with open(f"{asked}/{TaskContext.get().partitionId()}", "a") as log:
            log.write(f"{page} " if page > 1 else "")
        return whole(endpoint, page)

    assert store_pages(spark, "practice", transport, f"{scratch}/pages", partitions=3, pause=0).count() == 30
    readers = [[int(x) for x in open(f"{asked}/{name}").read().split()] for name in os.listdir(asked)]
    assert sorted(x for pages in readers for x in pages) == list(range(2, 31))
    assert len(readers) > 1 and all(pages == list(range(pages[0], pages[-1] + 1)) for pages in readers if pages)


def test_storing_an_empty_list_gives_no_records(spark, scratch):
    stored = store_pages(spark, "practice", make_transport([]), f"{scratch}/pages")
    assert [json.loads(r.body)["results"] for r in stored.collect()] == [[]]
