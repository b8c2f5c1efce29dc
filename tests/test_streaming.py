"""Streaming jobs: restart from saved progress, late rows and replayed input."""

import datetime as dt
import json
import os
import random

import pytest

from curio.schemas import DESCRIPTION_KEYS
from curio.operators.history import scd2
from curio.operators.top import first_per_key
from curio.streaming import descriptions, fetches, versions
from tests.example import up_description, up_detail


def write_file(path, text, when):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def description(plan_id, name):
    return json.dumps({"id": plan_id, **{k: None for k in DESCRIPTION_KEYS}, "edu_program_name": name})


def test_description_stream_restarts_and_keeps_the_newest(spark, scratch):
    existing = up_description(spark, [(1, "Old", "1", "F", "4", "2020"), (9, "Kept", "1", "F", "4", "2020")])
    folder, target, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    write_file(f"{folder}/2024/plan_1.json", description(1, "First"), dt.datetime(2025, 1, 1))
    write_file(f"{folder}/2024/plan_2.json", description(2, "Two"), dt.datetime(2025, 1, 2))
    write_file(f"{folder}/2024/notes.txt", description(3, "Ignored"), dt.datetime(2025, 1, 2))
    descriptions.ingest_descriptions(descriptions.read_description_folder(spark, folder), target, checkpoint,
                                     existing).awaitTermination()
    # New files arrive after a stop, one of them older than what is stored.
    write_file(f"{folder}/2025/plan_1.json", description(1, "Second"), dt.datetime(2025, 2, 1))
    write_file(f"{folder}/2023/plan_2.json", description(2, "Stale"), dt.datetime(2024, 1, 1))
    write_file(f"{folder}/2025/broken.json", '{"id": 4, "plan', dt.datetime(2025, 2, 1))
    descriptions.ingest_descriptions(descriptions.read_description_folder(spark, folder), target, checkpoint,
                                     existing).awaitTermination()
    got = {r.id: r.edu_program_name for r in descriptions.stored_descriptions(spark, target).collect()}
    assert got == {1: "Second", 2: "Two", 9: "Kept"}


def test_replayed_description_batch_changes_nothing(spark, scratch):
    existing = up_description(spark, [(1, "Old", "1", "F", "4", "2020")])
    batch = spark.createDataFrame([("/p/1.json", description(1, "New"), dt.datetime(2025, 1, 1))],
                                  descriptions.FILE_SCHEMA)
    target = f"{scratch}/table"
    first = sorted(descriptions.merge_description_batch(batch, target, existing).collect(), key=str)
    again = sorted(descriptions.merge_description_batch(batch, target, existing).collect(), key=str)
    assert first == again and len(first) == 1


def land(spark, rows, folder):
    up_detail(spark, rows).coalesce(1).write.parquet(folder)


def test_latest_state_ignores_late_older_rows(spark, scratch):
    landing, target, checkpoint = f"{scratch}/in", f"{scratch}/state", f"{scratch}/checkpoint"
    land(spark, [(1, 100, "in_work", 240, "2025-01-02 04:00:00", []),
                 (2, 200, "verified", 120, "2025-01-01 04:00:00", [])], f"{landing}/p1")
    fetches.keep_latest_plan_state(fetches.read_fetch_stream(spark, landing), target, checkpoint).awaitTermination()
    # A late, older fetch of plan 100, a newer one of plan 200, a repeat and a row without a plan.
    land(spark, [(1, 100, "verified", 240, "2025-01-01 04:00:00", []),
                 (3, 200, None, None, "2025-01-03 04:00:00", []),
                 (1, 100, "in_work", 240, "2025-01-02 04:00:00", []),
                 (4, None, "verified", 1, "2025-01-05 04:00:00", [])], f"{landing}/p2")
    fetches.keep_latest_plan_state(fetches.read_fetch_stream(spark, landing), target, checkpoint).awaitTermination()
    got = {r.ap_isu_id: (r.id, r.on_check) for r in fetches.stored_plan_state(spark, target).collect()}
    assert got == {100: (1, "in_work"), 200: (3, None)}


def test_daily_counts_update_old_days(spark, scratch):
    landing, root, checkpoint = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/checkpoint"
    land(spark, [(1, 100, "in_work", 1, "2025-01-01 04:00:00", []),
                 (2, 100, "in_work", 1, "2025-01-01 05:00:00", []),
                 (3, None, None, 1, "2025-01-02 04:00:00", [])], f"{landing}/p1")
    fetches.keep_daily_fetch_counts(fetches.read_fetch_stream(spark, landing), root, checkpoint).awaitTermination()
    land(spark, [(4, 101, "in_work", 1, "2025-01-01 23:00:00", []),
                 (5, 102, None, 1, "2025-01-02 07:00:00", [])], f"{landing}/p2")
    fetches.keep_daily_fetch_counts(fetches.read_fetch_stream(spark, landing), root, checkpoint).awaitTermination()
    got = {(str(r.day), r.on_check): (r.fetches, r.plans) for r in fetches.stored_daily_counts(spark, root).collect()}
    assert got == {("2025-01-01", "in_work"): (3, 2), ("2025-01-02", None): (2, 1)}


def test_replayed_log_batch_changes_nothing(spark, scratch):
    path = f"{scratch}/log"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    later = spark.createDataFrame([(1, "c")], "k bigint, v string")
    fetches.append_to_log(first, path, 0)
    fetches.append_to_log(later, path, 1)
    fetches.append_to_log(later, path, 1)
    got = sorted(tuple(r) for r in fetches.latest_in_log(spark, path, ["k"]).collect())
    assert got == [(1, "c"), (2, "b")]


def test_compacted_log_reads_the_same(spark, scratch):
    path = f"{scratch}/log"
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(1, "c")], [(3, "d"), (2, "e")]]):
        fetches.append_to_log(spark.createDataFrame(rows, "k bigint, v string"), path, batch)
    before = sorted(tuple(r) for r in fetches.latest_in_log(spark, path, ["k"]).collect())
    compacted = fetches.compact_log(spark, path, ["k"])
    assert compacted.count() == 3
    assert sorted(tuple(r) for r in fetches.latest_in_log(spark, path, ["k"]).collect()) == before
    # A replay of batch 1 after compaction still leaves key 1 at its batch-1 value.
    fetches.append_to_log(spark.createDataFrame([(1, "c")], "k bigint, v string"), path, 1)
    assert sorted(tuple(r) for r in fetches.latest_in_log(spark, path, ["k"]).collect()) == before


def test_batch_replayed_after_a_stop_undoes_no_earlier_update(spark, scratch, monkeypatch):
    existing = up_description(spark, [(k, f"Old {k}", "1", "F", "4", "2020") for k in range(40)])

    def batch(*names):
        return spark.createDataFrame([(f"/p/{k}.json", description(k, name), dt.datetime(2025, 1, 1 + len(name))) for k, name in names],
                                     descriptions.FILE_SCHEMA)
    target = f"{scratch}/table"
    descriptions.merge_description_batch(batch((1, "New"), (2, "New"), (50, "New")), target, existing)
    with monkeypatch.context() as broken:
        def stop(*_):
            raise OSError("made-up stop")
        broken.setattr("curio.sinks.versions._switch", stop)
        with pytest.raises(OSError, match="made-up stop"):
            descriptions.merge_description_batch(batch((2, "Newer"), (3, "Newer")), target, existing)
    stored = {r.id: r.edu_program_name for r in descriptions.stored_descriptions(spark, target).collect()}
    assert stored == {k: f"Old {k}" for k in range(40)} | {1: "New", 2: "New", 50: "New"}
    descriptions.merge_description_batch(batch((2, "Newer"), (3, "Newer")), target, existing)
    got = {r.id: r.edu_program_name for r in descriptions.stored_descriptions(spark, target).collect()}
    assert got == stored | {2: "Newer", 3: "Newer"}


def test_versions_from_fetches_in_any_order_equal_those_of_the_whole_table(spark, scratch):
    random.seed(4)
    landing, target, checkpoint = f"{scratch}/in", f"{scratch}/versions", f"{scratch}/checkpoint"
    rows = [(k, random.choice([100, 101, 102, None]), random.choice(["in_work", "verified", None]), random.choice([120, 240, None]),
             f"2025-01-{random.randint(1, 20):02d} 04:00:00.000{k % 3}", []) for k in range(90)]
    rows += random.sample(rows, 10) + [(1, 103, "a", 1, "2025-01-01 00:00:00", []), (2, 103, "b", 1, "2025-01-02 00:00:00", []),
                                       (3, 103, "a", 1, "2025-01-03 00:00:00", [])]
    for part in range(3):
        land(spark, rows[part::3], f"{landing}/p{part}")
        versions.keep_plan_versions(fetches.read_fetch_stream(spark, landing), target, checkpoint).awaitTermination()
        seen = up_detail(spark, [r for i in range(part + 1) for r in rows[i::3]]).where("ap_isu_id is not null")
        newest = first_per_key(seen, ["ap_isu_id", "update_ts"], ["id", "laboriousness", "on_check"], descending=True)
        want = scd2(newest, ["ap_isu_id"], "update_ts", ["on_check", "laboriousness"])
        got = versions.stored_plan_versions(spark, target)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.where("ap_isu_id = 103").count() == 3


@pytest.mark.parametrize("keep", [fetches.keep_latest_plan_state, fetches.keep_daily_fetch_counts, versions.keep_plan_versions])
def test_many_small_files_make_one_batch(spark, scratch, keep):
    for k in range(4):
        land(spark, [(k, 100, "in_work", 240, f"2025-01-0{k + 1} 04:00:00", [])], f"{scratch}/in/p{k}")
    query = keep(fetches.read_fetch_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert [x["numInputRows"] for x in query.recentProgress if x["numInputRows"]] == [4]
