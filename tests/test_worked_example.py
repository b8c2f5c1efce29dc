"""The whole chain on a small invented warehouse with known answers."""

import datetime as dt

import pytest

from curio.plans import detail, marts, reports
from tests.example import worked_example


@pytest.fixture(scope="module")
def tables(spark):
    return worked_example(spark)


@pytest.fixture(scope="module")
def layers(tables):
    t = tables
    states = detail.dim_states(t["work_programs"])
    daily = detail.discipline_daily(t["work_programs"], t["su_wp"], states)
    links = detail.discipline_editors(t["su_wp"], daily)
    editors = detail.dim_editors(t["su_wp"])
    units = detail.dim_units(t["su_wp"], t["up_description"])
    plans = detail.plan_daily(t["up_detail"], t["up_description"])
    mart = marts.mart_plans(plans)
    return {"states": states, "daily": daily, "links": links, "editors": editors, "units": units,
            "plans": plans, "mart": mart,
            "status": marts.mart_discipline_status(daily, states, links, editors, units)}


def test_dimensions(layers):
    assert layers["editors"].count() == 2
    states = {r.cop_state: (r.id, r.state_name) for r in layers["states"].collect()}
    assert states == {"AC": (1, "одобрено"), "AR": (2, "архив"), "EX": (3, "на экспертизе"),
                      "RE": (4, "на доработке"), None: (5, "в работе")}
    units = sorted(tuple(r) for r in layers["units"].collect())
    assert units == [(1, "Физика", 70), (2, "Computing", 80), (3, "Arts", None)]


def test_plan_daily(layers):
    rows = layers["plans"].collect()
    assert len(rows) == 7
    assert {r.app_isu_id for r in rows} == {501, 502, 503, 504, 505, 506}
    unit = {r.app_isu_id: r.unit for r in rows}
    assert unit[501] == "Физика" and unit[502] == "Robotics" and unit[503] is None
    year = {r.app_isu_id: r.year for r in rows}
    assert year[502] == 2024


def test_discipline_layers(layers):
    daily = layers["daily"].collect()
    assert len(daily) == 9
    by_key = {(r.wp_id, r.update_ts.date()): r for r in daily}
    assert by_key[(13, dt.date(2024, 12, 28))].wp_status is None
    assert by_key[(12, dt.date(2024, 12, 30))].unit_id == 3
    links = sorted((r.wp_id, r.editor_id, r.update_ts) for r in layers["links"].collect())
    day = dt.datetime(2025, 1, 2)
    assert links == [(10, 1, day), (10, 2, day)]


def test_marts(layers):
    assert layers["mart"].count() == 6
    approval = marts.mart_plan_approval(layers["mart"]).collect()
    assert sorted(r.app_isu_id for r in approval) == [501, 502, 503, 504]
    assert marts.mart_plan_credits(layers["mart"]).count() == 4
    status = layers["status"].collect()
    assert len(status) == 8
    editors = {r.wp_id: r.editor for r in status}
    assert editors[10] == "Ada Lee (111111), Bo Kim ()"
    assert all(editors[w] == "неизвестно" for w in editors if w != 10)


def test_plan_reports(layers):
    approval = marts.mart_plan_approval(layers["mart"])
    counts = {r.status: r["count"] for r in reports.plan_approval_counts(approval).collect()}
    assert counts == {"в работе": 1, "одобрено": 3}
    filtered = {r.status: r["count"] for r in reports.plan_approval_counts(approval, unit="физ").collect()}
    assert filtered == {"одобрено": 2}
    credits = {r.laboriousness_status: r["count"]
               for r in reports.plan_credit_counts(marts.mart_plan_credits(layers["mart"])).collect()}
    assert credits == {"Корректно": 2, "Некорректно": 2}


TRENDS = {
    ("day", "2024-12-28"): (2, 0, 0), ("day", "2024-12-30"): (3, 2, 1), ("day", "2025-01-02"): (3, 2, 2),
    ("week", "2024-52"): (2, 0, 0), ("week", "2025-01"): (6, 4, 3),
    ("month", "2024-12"): (3, 2, 1), ("month", "2025-01"): (3, 2, 2),
    ("year", "2024"): (3, 2, 1), ("year", "2025"): (3, 2, 2),
}


def test_trends(layers):
    filled = {(r.grain, r.period): (r.total, r.filled, r.share_pct)
              for r in reports.annotation_trend(layers["status"]).collect()}
    approved = {(r.grain, r.period): (r.total, r.approved, r.share_pct)
                for r in reports.approval_trend(layers["status"]).collect()}
    assert set(filled) == set(TRENDS) == set(approved)
    for key, (total, f, a) in TRENDS.items():
        assert filled[key][:2] == (total, f)
        assert approved[key][:2] == (total, a)
        assert filled[key][2] == pytest.approx(100.0 * f / total)
