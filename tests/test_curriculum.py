"""Record versions, study order, reconciliation and progress reports against brute-force versions and SQL."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest

from curio import jobs
from curio.plans import curriculum, history, progress_sql
from curio.plans.staging import load_registry_plans
from curio.sinks import read_stored
from curio.sources.tables import Warehouse
from tests.oracle import compare

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.markup_completeness_trend_job, progress_sql.MARKUP_COMPLETENESS_TREND_SQL),
    (jobs.plan_approval_progress_job, progress_sql.PLAN_APPROVAL_PROGRESS_SQL),
    (jobs.discipline_approval_time_job, progress_sql.DISCIPLINE_APPROVAL_TIME_SQL),
    (jobs.editor_activity_job, progress_sql.EDITOR_ACTIVITY_SQL),
    (jobs.assessment_calendar_job, progress_sql.ASSESSMENT_CALENDAR_SQL)])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    ok, message = compare(job(spark, root), sql, root)
    assert ok, message


def parsed(text, otherwise=None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return otherwise


def number(value):
    try:
        return int(value)
    except (TypeError, ValueError):
        return None


def listed(text):
    value = parsed(text)
    return value if isinstance(value, list) else []


def block_ids(text):
    return {number(d.get("id")) for b in listed(text) for m in b.get("modules") or [] for d in m.get("disciplines") or []} - {None}


# ---------------------------------------------------------------- versions

def brute_versions(rows):
    best = {}
    for key, when, plans, disciplines in rows:
        rank = tuple((x is not None, x or "") for x in (disciplines, plans))
        if (key, when) not in best or best[key, when][0] < rank:
            best[key, when] = rank, plans, disciplines
    out, last = [], {}
    for (key, when), (_, plans, disciplines) in sorted(best.items()):
        content = tuple(json.dumps(parsed(x, f"text {x}"), sort_keys=True) for x in (plans, disciplines))
        if last.get(key, (None,))[0] != content:
            if key in last:
                last[key][1][2:4] = when, False
            out.append([key, when, dt.datetime(2999, 12, 31), True, plans, disciplines])
            last[key] = content, out[-1]
    return sorted(map(tuple, out), key=repr)


def version_rows(df):
    return sorted(((r.id, r.valid_from, r.valid_to, r.is_current, r.academic_plan_in_field_of_study, r.wp_in_academic_plan)
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_versions_match_a_walk_through_the_days(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = Warehouse(spark, root).work_programs.select("id", "valid_from", "academic_plan_in_field_of_study", "wp_in_academic_plan").collect()
    got = version_rows(jobs.plan_record_versions_job(spark, root))
    assert got == brute_versions(rows) and len(got) > 10


def test_late_and_repeated_days_give_the_versions_of_all_days(spark, scratch):
    random.seed(6)
    texts = ['[{"a": 1, "b": [1, 2]}]', '[{"b":[1,2],"a":1}]', '[{"a": 1, "b": [2, 1]}]', "[{", "[{ ", None]
    rows = [(key, dt.datetime(2025, 1, day), random.choice(texts), texts[0]) for day in range(1, 9) for key in range(12) if random.random() < 0.8]
    rows += random.sample(rows, 5) + [(3, dt.datetime(2025, 1, 4), texts[2], None)]
    schema = "id bigint, valid_from timestamp_ntz, academic_plan_in_field_of_study string, wp_in_academic_plan string"
    first, path = [r for r in rows if r[1].day in (3, 6)], f"{scratch}/versions"
    history.store_record_versions(spark.createDataFrame(first, schema), path)
    for day in (7, 2, 5, 4, 4, 1, 8):
        first += [r for r in rows if r[1].day == day and r not in first]
        loaded = spark.createDataFrame(first, schema)
        history.update_record_versions(loaded, path, [f"2025-01-0{day}"])
        assert version_rows(read_stored(spark, path)) == brute_versions(first)
    assert history.update_record_versions(loaded, path, ["2025-01-05", "2025-01-01"]) == []


# ---------------------------------------------------------------- study order

def brute_order(plans, markup):
    newest = {}
    for key, when, *_ in markup:
        newest[key] = max(newest.get(key, when), when)
    needs, gives = defaultdict(set), defaultdict(set)
    for key, when, required, taught in markup:
        if when == newest[key]:
            for found, text in ((needs, required), (gives, taught)):
                found[key] |= {number((x.get("item") or {}).get("id")) for x in listed(text)} - {None}
    content = defaultdict(set)
    for plan, blocks in plans:
        content[plan] |= block_ids(blocks)
    out = set()
    for plan, own in content.items():
        stage, teachers = {}, {(d, i): {t for t in own - {d} if i in gives[t]} for d in own for i in needs[d]}
        changed = True
        while changed:
            changed = False
            for d in own - set(stage):
                taught = [teachers[d, i] for i in needs[d] if teachers[d, i]]
                if all(t & set(stage) for t in taught):
                    # the least stage is final only once every smaller one is known
                    value = 1 + max((min(stage[x] for x in t & set(stage)) for t in taught), default=0)
                    if value <= 1 + max(stage.values(), default=0) and value == min(
                            1 + max((min(stage[x] for x in t & set(stage)) for t in (teachers[e, i] for i in needs[e] if teachers[e, i])), default=0)
                            for e in own - set(stage) if all(teachers[e, i] & set(stage) for i in needs[e] if teachers[e, i])):
                        stage[d], changed = value, True
        out |= {(plan, d, stage.get(d), sum(not teachers[d, i] for i in needs[d])) for d in own}
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_study_order_matches_brute_force(spark, data_dir, folder):
    w = Warehouse(spark, os.path.join(data_dir, folder))
    got = {tuple(r) for r in curriculum.study_order(w.up_isu, w.markup_history).collect()}
    want = brute_order(w.up_isu.select("id", "disciplines_blocks").collect(),
                       w.markup_history.select("id", "fetched_at", "prerequisites", "outcomes").collect())
    assert got == want and {r[2] for r in want} >= {1, 2}


def test_study_order_of_circular_requirements(spark):
    def items(*ids):
        return json.dumps([{"item": {"id": x}} for x in ids])
    # 1 teaches 10; 2 needs 10 and gives 20; 3 and 4 need each other; 5 needs 3's item; 6 needs 20 or rather 60 from two teachers
    markup = [(1, None, items(10)), (2, items("10"), items(20, 60)), (3, items(40), items(30)), (4, items(30), items(40)),
              (5, items(30, 99), "[{}]"), (6, items(60), items(60)), (7, items(70), items(70))]
    blocks = json.dumps([{"modules": [{"disciplines": [{"id": k} for k in range(1, 9)]}]}, {"modules": None}])
    history_rows = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), a, b) for k, a, b in markup],
                                         "id bigint, fetched_at timestamp_ntz, prerequisites string, outcomes string")
    plans = spark.createDataFrame([(1, blocks), (2, "[{"), (3, None)], "id bigint, disciplines_blocks string")
    got = {r.wp_id: (r.stage, r.untaught) for r in curriculum.study_order(plans, history_rows).collect()}
    assert got == {1: (1, 0), 2: (2, 0), 3: (None, 0), 4: (None, 0), 5: (None, 1), 6: (3, 0), 7: (1, 1), 8: (1, 0)}


# ---------------------------------------------------------------- competence matrix

def brute_matrix(plans, markup):
    newest, levels, names = {}, defaultdict(dict), defaultdict(set)
    for key, when, *_ in markup:
        newest[key] = max(newest.get(key, when), when)
    for key, when, required, taught in markup:
        for side, text in (("required", required), ("taught", taught)):
            for x in listed(text) if when == newest[key] else []:
                item = x.get("item") or {}
                if number(item.get("id")) is not None:
                    at = number(item["id"])
                    levels[key, at][side] = max(levels[key, at].get(side, 0), number(x.get("master_level")) or 0)
                    names[key, at] |= {item.get("name")} - {None}
    content = defaultdict(set)
    for plan, blocks in plans:
        content[plan] |= block_ids(blocks)
    out = set()
    for plan, own in content.items():
        for item in {i for d, i in levels if d in own}:
            found = {d: levels[d, item] for d in own if (d, item) in levels}
            taught, required = ({d: x[side] for d, x in found.items() if side in x} for side in ("taught", "required"))
            unmet = sum(all(e == d or taught[e] < level for e in taught) for d, level in required.items())
            out.add((plan, item, min((n for d in found for n in names[d, item]), default=None), len(taught), len(required),
                     max(taught.values(), default=None), max(required.values(), default=None), unmet))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_competence_matrix_matches_brute_force(spark, data_dir, folder):
    w = Warehouse(spark, os.path.join(data_dir, folder))
    rows = curriculum.competence_matrix(w.up_isu, w.markup_history).collect()
    want = brute_matrix(w.up_isu.select("id", "disciplines_blocks").collect(),
                        w.markup_history.select("id", "fetched_at", "prerequisites", "outcomes").collect())
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_requirements_are_met_only_by_other_disciplines_at_their_level(spark):
    def item(key, level, name=None):
        return {"item": {"id": key, "name": name}, "master_level": level}
    markup = [(1, [], [item(5, 3, "b"), item(5, 1)]), (2, [item("5", "3")], [item(5, 2, "a")]), (3, [item(5, 4), item(6, None)], []),
              (4, [item(7, 2)], [item(7, 2)]), (5, [{}, {"item": None}], None)]
    rows = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), json.dumps(a), json.dumps(b)) for k, a, b in markup],
                                 "id bigint, fetched_at timestamp_ntz, prerequisites string, outcomes string")
    plans = spark.createDataFrame([(1, json.dumps([{"modules": [{"disciplines": [{"id": k} for k in range(1, 7)]}]}]))], "id bigint, disciplines_blocks string")
    got = {tuple(r)[1:] for r in curriculum.competence_matrix(plans, rows).collect()}
    assert got == {(5, "a", 2, 2, 3, 4, 1), (6, None, 0, 1, None, 0, 1), (7, None, 1, 1, 2, 2, 1)}


# ---------------------------------------------------------------- registry against constructor

@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_reconciliation_matches_set_differences(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    w = Warehouse(spark, root)
    objects = load_registry_plans(w.api_responses, with_fetch=True).rows.collect()
    newest, registry, constructor = {}, defaultdict(set), defaultdict(set)
    for r in objects:
        newest[r.id] = max(newest.get(r.id, r.fetched_at), r.fetched_at)
    for r in objects:
        if r.id is not None and r.fetched_at == newest[r.id]:
            registry[r.id] |= block_ids(r.disciplines_blocks)
    loads = w.work_programs.collect()
    last = max(r.valid_from for r in loads).date()
    for r in loads:
        if r.valid_from.date() == last and isinstance(parsed(r.wp_in_academic_plan), list):
            for link in listed(r.academic_plan_in_field_of_study):
                constructor[number(link.get("ap_isu_id"))] |= {number(d.get("id")) for d in listed(r.wp_in_academic_plan)} - {None}
    want = {(p, d, name) for p in set(registry) & set(constructor) - {None} for a, b, name in (
        (registry, constructor, "not_in_constructor"), (constructor, registry, "not_in_registry")) for d in a[p] - b[p]}
    got = {tuple(r) for r in jobs.curriculum_reconciliation_job(spark, root).collect()}
    assert got == want and (want or folder == "odd")
