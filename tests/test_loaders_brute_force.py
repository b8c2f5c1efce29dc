"""Loaders whose output keeps JSON text, against plain-Python parsing of the raw responses."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from curio.plans import checks, staging
from curio.sources.tables import Warehouse

FOLDERS = ("sf0.01", "sf0.1", "odd")
PAGED = ("practice", "online_courses", "evaluation_tools")


def canon(value):
    """One comparable form for JSON text, parsed values and plain text."""
    if value is None:
        return None
    if isinstance(value, str):
        try:
            parsed = json.loads(value)
        except ValueError:
            return value
        if isinstance(parsed, (dict, list)):
            return json.dumps(parsed, sort_keys=True, ensure_ascii=False)
        if isinstance(parsed, bool):
            return parsed
        if isinstance(parsed, (int, float)):
            return float(parsed)
        return value
    if isinstance(value, (dict, list)):
        return json.dumps(value, sort_keys=True, ensure_ascii=False)
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    return canon(str(value))


def responses(root):
    return pq.read_table(os.path.join(root, "api_responses.parquet")).to_pylist()


def page_records(root, endpoint):
    """Yield (response, position, record) for accepted pages of ``endpoint``."""
    for r in responses(root):
        if r["endpoint"] != endpoint or r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("results"), list):
            continue
        for pos, record in enumerate(body["results"]):
            yield r, pos, record if isinstance(record, dict) else {}


def spark_rows(df):
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def expected(records, fields):
    return Counter(tuple(canon(rec.get(f)) for f in fields) for rec in records)


@pytest.mark.parametrize("folder", FOLDERS)
def test_practice(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    widths = {"discipline_code": 20, "language": 20, "practice_base": 20, "ze_v_sem": 30, "structural_unit": 30}

    def fits(rec):
        return all(not isinstance(rec.get(c), str) or len(rec[c]) <= n for c, n in widths.items())

    records = [rec for _, _, rec in page_records(root, "practice") if fits(rec)]
    got = spark_rows(staging.load_practice(Warehouse(spark, root).api_responses).rows)
    assert got == expected(records, list(staging.PRACTICE_FIELDS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_online_courses(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    records = [rec for _, _, rec in page_records(root, "online_courses")]
    got = spark_rows(staging.load_online_courses(Warehouse(spark, root).api_responses).rows)
    assert got == expected(records, list(staging.ONLINE_COURSE_FIELDS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_evaluation_tools_upsert(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    fields = list(staging.EVALUATION_TOOL_FIELDS)
    table = {}
    existing = pq.read_table(os.path.join(root, "evaluation_tools.parquet")).to_pylist()
    kept_null_ids = [r for r in existing if r["id"] is None]
    for r in existing:
        if r["id"] is not None:
            table[r["id"]] = r
    updates = sorted(((r["fetched_at"], r["page"], pos, rec) for r, pos, rec in page_records(root, "evaluation_tools")
                      if rec.get("id") is not None), key=lambda u: u[:3])
    for *_, rec in updates:
        table[int(rec["id"])] = {f: rec.get(f) for f in fields}
    want = Counter(tuple(canon(row.get(f)) for f in fields) for row in list(table.values()) + kept_null_ids)
    w = Warehouse(spark, root)
    got = spark_rows(staging.load_evaluation_tools(w.evaluation_tools, w.api_responses).rows)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_markup_upsert(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    fields = list(staging.MARKUP_FIELDS)
    table = {r["id"]: r for r in pq.read_table(os.path.join(root, "wp_markup.parquet")).to_pylist()}
    updates = []
    for r in responses(root):
        if r["endpoint"] != "markup" or r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(body, list):
            updates += [(r["fetched_at"], r["response_id"], pos, rec) for pos, rec in enumerate(body)
                        if isinstance(rec, dict) and rec.get("id") is not None]
    for *_, rec in sorted(updates, key=lambda u: u[:3]):
        table[int(rec["id"])] = {f: rec.get(f) for f in fields}
    want = Counter(tuple(canon(row.get(f)) for f in fields) for row in table.values())
    w = Warehouse(spark, root)
    assert spark_rows(staging.load_markup(w.wp_markup, w.api_responses).rows) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_registry_plans(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    fields = list(staging.REGISTRY_FIELDS)
    fetches = {}
    for r in sorted(responses(root), key=lambda r: r["response_id"]):
        if r["endpoint"] != "registry" or r["http_status"] != 200:
            continue
        try:
            result = json.loads(r["body"]).get("result")
            plans = json.loads(result) if isinstance(result, str) else None
        except (ValueError, AttributeError):
            continue
        if isinstance(plans, dict):
            plans = [plans]
        if isinstance(plans, list):
            fetches[(r["request_key"], r["fetched_at"])] = [p for p in plans if isinstance(p, dict)]
    records = [p for plans in fetches.values() for p in plans]
    got = spark_rows(staging.load_registry_plans(Warehouse(spark, root).api_responses).rows)
    assert got == expected(records, fields)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_counts_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    editors, disciplines = {}, {}
    for row in pq.read_table(os.path.join(root, "su_wp.parquet")).to_pylist():
        try:
            w = json.loads(row["wp_list"])
        except (TypeError, ValueError):
            continue
        if not isinstance(w, dict):
            continue
        if w.get("id") is not None:
            disciplines.setdefault(row["fak_id"], set()).add(int(w["id"]))
        for e in w.get("editors") or []:
            if isinstance(e, dict) and e.get("id") is not None:
                editors.setdefault(row["fak_id"], set()).add(int(e["id"]))
    got = {r.fak_id: (r.editors, r.disciplines) for r in
           checks.approx_editors_by_unit(Warehouse(spark, root).su_wp).collect()}
    for fak_id, (e, d) in got.items():
        assert abs(e - len(editors.get(fak_id, ()))) <= 0.05 * max(len(editors.get(fak_id, ())), 1)
        assert abs(d - len(disciplines.get(fak_id, ()))) <= 0.05 * max(len(disciplines.get(fak_id, ())), 1)
