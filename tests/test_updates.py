"""Change log of upserted tables: against a comparison of all records, and a made-up case of every kind."""

import json
import os

from curio import jobs, sinks
from curio.plans import updates
from curio.sources.tables import Warehouse

LOADS = {"up_description": jobs.load_plan_descriptions_job, "wp_markup": jobs.load_markup_job, "evaluation_tools": jobs.load_evaluation_tools_job}


def value(column, text):
    if column in updates.JSON_COLUMNS and text is not None:
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except ValueError:
            return "text", text
    return text


def test_change_log_lists_all_differences(spark, data_dir):
    root, want = os.path.join(data_dir, "odd"), set()
    for name, load in LOADS.items():
        before = {r.id: r.asDict() for r in getattr(Warehouse(spark, root), name).collect()}
        for r in load(spark, root).collect():
            old = before.get(r.id)
            columns = [c for c in r.asDict() if old and value(c, old[c]) != value(c, r[c])]
            if columns or not old:
                want.add((name, r.id, "changed" if old else "added", ",".join(columns) if old else None))
    rows = jobs.staging_change_log_job(spark, root).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_only_parts_with_changes_are_written_and_a_rerun_finds_none(spark, scratch):
    schema, path = "id bigint, title string, outcomes string", f"{scratch}/table"
    stored = [(k, f"t{k}", '[{"a": 1, "b": [1, 2]}]') for k in range(300)]
    new = {1: ("t1", '[{"b":[1,2],"a":1}]'), 2: ("other", '[{"a": 1, "b": [2, 1]}]'), 3: (None, "[{"), 900: ("new", None)}
    sinks.replace(spark.createDataFrame(stored, schema), path, updates.by_record())
    slots = sinks.versions.current_version(spark, path).parts

    def upserted(before):
        return before.where(~before.id.isin(list(new))).unionByName(spark.createDataFrame([(k, *x) for k, x in new.items()], schema))

    got = {tuple(r) for r in updates.update_stored(spark, path, upserted).collect()}
    assert got == {(2, "changed", "title,outcomes"), (3, "changed", "title,outcomes"), (900, "added", None)}
    rewritten = [k for k, slot in sinks.versions.current_version(spark, path).parts.items() if slots.get(k) != slot]
    assert 1 <= len(rewritten) <= 3
    assert {tuple(r) for r in sinks.read_stored(spark, path).collect()} == {
        x for x in stored if x[0] not in (2, 3)} | {(k, *new[k]) for k in (2, 3, 900)}
    assert updates.update_stored(spark, path, upserted).count() == 0
