"""Edge cases of the jobs, on small invented rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from curio.operators.history import scd2
from curio.operators.upsert import KeyConflictError, upsert
from curio.plans import checks, detail, marts, reports, staging
from curio.sources.remote import page_count
from curio.sources.responses import rejected
from tests.example import su_wp, up_description, up_detail, work_programs, worked_example


def test_plans_stay_apart_with_equal_timestamps(spark):
    t = worked_example(spark)
    # Plan 504 fetched at the very same instant as plan 501: both still count.
    details = t["up_detail"].withColumn(
        "update_ts", F.when(F.col("id") == 7304, F.lit("2025-01-02 04:00:01").cast("timestamp_ntz"))
        .otherwise(F.col("update_ts")))
    approval = marts.mart_plan_approval(marts.mart_plans(detail.plan_daily(details, t["up_description"])))
    counts = {r.status: r["count"] for r in reports.plan_approval_counts(approval).collect()}
    assert counts["одобрено"] == 3


@pytest.mark.parametrize("partitions", [1, 7])
def test_later_fetch_and_first_element_win(spark, partitions):
    details = up_detail(spark, [
        (9001, 601, "in_work", 100, "2025-02-01 04:00:00",
         [{"year": 2023, "qualification": "bachelor", "title": "A"}, {"year": 2020, "title": "B"}]),
        (9001, 601, "verified", 240, "2025-02-01 09:00:00",
         [{"year": 2024, "qualification": "master", "title": "C"}, {"year": 2021, "title": "D"}]),
    ]).repartition(partitions)
    rows = detail.plan_daily(details, up_description(spark, [])).collect()
    assert [(r.on_check, r.year, r.qualification) for r in rows] == [("verified", 2024, "master")]


def test_unmapped_and_null_status_both_in_progress(spark):
    wp = work_programs(spark, [(1, "2025-01-01 01:00:00", [{"ap_isu_id": 1}],
                                [{"id": 1, "status": "ZZ"}, {"id": 2, "status": None}])])
    labels = {r.cop_state: r.state_name for r in detail.dim_states(wp).collect()}
    assert labels == {"ZZ": "в работе", None: "в работе"}


def test_editor_spelled_two_ways(spark):
    units = su_wp(spark, [
        (1, "U", {"id": 1, "editors": [{"id": 5, "email": "A@x.org", "username": "a"}]}),
        (2, "V", {"id": 2, "editors": [{"id": 5, "email": "a@x.org", "username": "a"}]}),
    ])
    with pytest.raises(KeyConflictError):
        detail.dim_editors(units)
    assert [r.id for r in detail.editor_conflicts(units).collect()] == [5]
    kept = detail.dim_editors(units, on_conflict="greatest").collect()
    assert [(r.id, r.email) for r in kept] == [(5, "a@x.org")]


def test_truncated_json_is_dropped(spark):
    details = up_detail(spark, [(1, 11, "verified", 240, "2025-01-01 04:00:00", '[{"year": 2023, "quali')])
    assert detail.plan_daily(details, up_description(spark, [])).count() == 0
    wp = work_programs(spark, [(1, "2025-01-01 01:00:00", [], '[{"id": 1, "sta')])
    assert detail.dim_states(wp).count() == 0


def test_unit_filter_values(spark):
    rows = [("одобрено", "Физика"), ("одобрено", None), ("в работе", "Химия")]
    approval = spark.createDataFrame(rows, "status string, unit string").select(
        "status", F.lit("бакалавриат").alias("qualification"), F.lit(2023).alias("year"), "unit")

    def total(unit):
        return sum(r["count"] for r in reports.plan_approval_counts(approval, unit=unit).collect())

    assert total(None) == 3
    assert total("") == 3
    assert total("ф_з") == 1
    assert total("%") == 2


def test_description_file_verdicts(spark):
    keys = staging.DESCRIPTION_KEYS
    full = {k: "x" for k in keys}
    rows = [
        ("/a/ok.json", json.dumps({"id": 1, **full, "military_department": None})),
        ("/a/missing.json", json.dumps({"id": 2, **{k: "x" for k in keys if k != "lang"}})),
        ("/a/no_id.json", json.dumps(full)),
        ("/a/notes.txt", json.dumps({"id": 3, **full})),
        ("/a/bad.json", '{"id": 4, "plan_'),
    ]
    files = spark.createDataFrame([(p, c, dt.datetime(2025, 1, 1)) for p, c in rows],
                                  "path string, content string, modified_at timestamp_ntz")
    got = {r.path: (r.verdict, r.missing) for r in staging.description_verdicts(files).collect()}
    assert got == {"/a/ok.json": ("ok", []), "/a/missing.json": ("incomplete", ["lang"]),
                   "/a/no_id.json": ("no_id", []), "/a/notes.txt": ("skipped", []),
                   "/a/bad.json": ("malformed", [])}


def test_upsert_replaces_adds_and_keeps(spark):
    target = spark.createDataFrame([(1, "old"), (2, "kept"), (None, "no key")], "id bigint, v string")
    updates = spark.createDataFrame([(1, "new"), (3, "added"), (None, "dropped")], "id bigint, v string")
    merged = upsert(target, updates, ["id"])
    assert sorted(merged.collect(), key=str) == sorted(
        [(1, "new"), (2, "kept"), (3, "added"), (None, "no key")], key=str)
    assert sorted(upsert(merged, updates, ["id"]).collect(), key=str) == sorted(merged.collect(), key=str)


def test_page_counts():
    assert [page_count(c, 10) for c in (0, 10, 11)] == [0, 1, 2]


def test_bad_pages_are_rejected(spark):
    good = json.dumps({"count": 1, "results": [{"id": 1, "title": "t", "institution": {"title": "i"}}]})
    rows = [(1, "online_courses", None, 1, 200, good), (2, "online_courses", None, 2, 500, "<html>oops</html>"),
            (3, "online_courses", None, 3, 200, "not json"), (4, "online_courses", None, 4, 200, '{"detail": "x"}'),
            (5, "registry", "7", None, 200, '{"result": "{\\"id\\": 7"}'),
            (6, "markup", "9", None, 200, '{"id": 9}')]
    responses = spark.createDataFrame(
        [r + (dt.datetime(2025, 1, 1),) for r in rows],
        "response_id bigint, endpoint string, request_key string, page bigint, http_status bigint, body string, "
        "fetched_at timestamp_ntz")
    reasons = {r.response_id: r.reason for r in rejected(responses).collect()}
    assert reasons == {2: "status", 3: "not_json", 4: "no_results", 5: "no_result", 6: "not_array"}
    loaded = staging.load_online_courses(responses)
    assert [(r.id, json.loads(r.institution)) for r in loaded.rows.collect()] == [(1, {"title": "i"})]


def test_empty_array_counts(spark):
    markup = spark.createDataFrame([(1, 1, "t", "[]", None), (2, 2, "t", "[{}]", "{}")],
                                   "id bigint, discipline_code bigint, title string, prerequisites string, "
                                   "outcomes string")
    got = {r.id: (r.prerequisites_count, r.outcomes_count) for r in detail.markup_counts(markup).collect()}
    assert got == {1: (0, None), 2: (1, None)}


def test_quality_reports(spark):
    # A duplicate unique key, an orphan reference, a NULL reference and a 7-character number.
    desc = up_description(spark, [(1, "P", "1", "F", "4", "2023"), (1, "P", "1", "F", "4", "2023")])
    child = up_detail(spark, [(5, 2, "ok", 1, "2025-01-01 00:00:00", []),
                              (6, None, "ok", 1, "2025-01-01 00:00:00", [])])
    from curio.operators.quality import key_violations, orphans
    assert [(r.key_value, r.rows) for r in key_violations(desc, ["id"], "k").collect()] == [("[1]", 2)]
    assert [(r.key_value, r.rows) for r in orphans(child, "ap_isu_id", desc, "id", "o").collect()] == [(2, 1)]
    units = su_wp(spark, [(1, "U", {"id": 1, "editors": [{"id": 1, "isu_number": "1234567"}]})])
    empty_detail = spark.createDataFrame([], "expertise_status string, discipline_code string, "
                                             "structural_unit string")
    report = checks.type_report(units, empty_detail, child, desc).collect()
    assert [(r.value, r.rows) for r in report] == [("1234567", 1)]


def test_versions_follow_changes(spark):
    rows = [(1, dt.datetime(2025, 1, d), v) for d, v in ((1, "A"), (2, "A"), (3, "B"), (4, "A"))]
    snaps = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, v string")
    versions = sorted(scd2(snaps, ["k"], "ts", ["v"]).collect(), key=lambda r: r.valid_from)
    assert [(r.v, r.is_current) for r in versions] == [("A", False), ("B", False), ("A", True)]
    assert versions[0].valid_to == versions[1].valid_from
    assert versions[-1].valid_to == dt.datetime(2999, 12, 31)


def test_counts_agree_between_reports(spark, data_dir):
    import os
    from curio import jobs
    root = os.path.join(data_dir, "sf0.001")
    a = sum(r["count"] for r in jobs.plan_approval_counts_job(spark, root).collect())
    b = sum(r["count"] for r in jobs.plan_credit_counts_job(spark, root).collect())
    assert a == b == jobs.mart_plan_approval_job(spark, root).count()


def test_collapse_merges_look_alike_plans(spark):
    t = worked_example(spark)
    details = t["up_detail"].withColumn(
        "update_ts", F.when(F.col("id") == 7304, F.lit("2025-01-02 04:00:01").cast("timestamp_ntz"))
        .otherwise(F.col("update_ts")))
    mart = marts.mart_plans(detail.plan_daily(details, t["up_description"]))
    collapsed = marts.mart_plan_approval(mart, collapse=True)
    counts = {r.status: r["count"] for r in reports.plan_approval_counts(collapsed).collect()}
    assert counts["одобрено"] == 2


def test_null_status_kept_on_request(spark):
    t = worked_example(spark)
    states = detail.dim_states(t["work_programs"])
    daily = detail.discipline_daily(t["work_programs"], t["su_wp"], states)
    links = detail.discipline_editors(t["su_wp"], daily)
    editors = detail.dim_editors(t["su_wp"])
    units = detail.dim_units(t["su_wp"], t["up_description"])
    kept = marts.mart_discipline_status(daily, states, links, editors, units, keep_null_status=True)
    assert kept.count() == 9
    assert {r.state_name for r in kept.where("wp_id = 13").collect()} == {"в работе"}


def test_unknown_grain_raises(spark):
    mart = spark.createDataFrame([], "wp_id bigint, update_ts timestamp_ntz, state_name string, "
                                     "wp_description string, editor string, unit string")
    with pytest.raises(ValueError):
        reports.annotation_trend(mart, grains=("fortnight",))


def test_conform_adds_defaults_and_orders(spark):
    from curio.operators.schema import conform
    df = spark.createDataFrame([(2, "x", "extra")], "id int, b string, junk string")
    out = conform(df, "b string, id bigint, flag boolean, note string", {"flag": True})
    assert out.columns == ["b", "id", "flag", "note"]
    assert tuple(out.first()) == ("x", 2, True, None)


def test_staging_rejects_cover_bad_responses_and_files(spark, data_dir):
    import os
    from curio import jobs
    root = os.path.join(data_dir, "sf0.1")
    rejects = jobs.staging_rejects_job(spark, root)
    bad_responses = {str(r.response_id) for r in jobs.quarantine_bad_pages_job(spark, root).collect()}
    verdicts = jobs.validate_description_files_job(spark, root)
    bad_files = {r.path for r in verdicts.where("verdict in ('malformed', 'no_id', 'incomplete')").collect()}
    got = rejects.collect()
    assert {r.item for r in got if r.source == "api_responses" and r.reason in
            ("status", "not_json", "no_results", "no_result", "not_array")} == bad_responses
    assert {r.item for r in got if r.source == "description_files"} == bad_files
    assert all(r.reason.startswith("incomplete: ") for r in got
               if r.source == "description_files" and r.reason.startswith("incomplete"))


def test_not_in_is_null_aware(spark):
    from curio.operators.joins import not_in
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    clean = spark.createDataFrame([(2,)], "x int")
    with_null = spark.createDataFrame([(2,), (None,)], "x int")
    assert [r.k for r in not_in(df, "k", clean, "x").collect()] == [1]
    assert not_in(df, "k", with_null, "x").count() == 0


def test_history_intervals_never_overlap(spark, data_dir):
    import os
    from curio import jobs
    rows = jobs.plan_status_history_job(spark, os.path.join(data_dir, "sf0.01")).collect()
    by_plan = {}
    for r in rows:
        by_plan.setdefault(r.app_isu_id, []).append(r)
    for versions in by_plan.values():
        versions.sort(key=lambda r: r.valid_from)
        assert [r.is_current for r in versions].count(True) == 1 and versions[-1].is_current
        for before, after in zip(versions, versions[1:]):
            assert before.valid_to == after.valid_from and before.valid_from < before.valid_to
            assert (before.on_check, before.laboriousness) != (after.on_check, after.laboriousness)
        assert versions[-1].valid_to == dt.datetime(2999, 12, 31)
