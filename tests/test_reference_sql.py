"""Each job against its reference SQL (DuckDB) over the same tables."""

import os

import pytest

from curio import jobs
from curio.plans import checks_sql, detail_sql, marts_sql, staging_sql, worklists_sql
from tests.oracle import compare

CASES = {
    "dim_states": (jobs.dim_states_job, detail_sql.DIM_STATES_SQL),
    "dim_editors": (jobs.dim_editors_job, detail_sql.DIM_EDITORS_SQL),
    "dim_units": (jobs.dim_units_job, detail_sql.DIM_UNITS_SQL),
    "plan_daily": (jobs.plan_daily_job, detail_sql.PLAN_DAILY_SQL),
    "discipline_daily": (jobs.discipline_daily_job, detail_sql.DISCIPLINE_DAILY_SQL),
    "discipline_editors": (jobs.discipline_editors_job, detail_sql.DISCIPLINE_EDITORS_SQL),
    "plan_disciplines": (jobs.plan_disciplines_job, detail_sql.PLAN_DISCIPLINES_SQL),
    "markup_counts": (jobs.markup_counts_job, detail_sql.MARKUP_COUNTS_SQL),
    "dim_plans": (jobs.dim_plans_job, detail_sql.DIM_PLANS_SQL),
    "dim_directions": (jobs.dim_directions_job, detail_sql.DIM_DIRECTIONS_SQL),
    "dim_levels": (jobs.dim_levels_job, detail_sql.DIM_LEVELS_SQL),
    "mart_plans": (jobs.mart_plans_job, marts_sql.MART_PLANS_SQL),
    "mart_plan_approval": (jobs.mart_plan_approval_job, marts_sql.MART_PLAN_APPROVAL_SQL),
    "mart_plan_credits": (jobs.mart_plan_credits_job, marts_sql.MART_PLAN_CREDITS_SQL),
    "mart_discipline_status": (jobs.mart_discipline_status_job, marts_sql.MART_DISCIPLINE_STATUS_SQL),
    "plan_approval_counts": (jobs.plan_approval_counts_job, marts_sql.PLAN_APPROVAL_COUNTS_SQL),
    "plan_credit_counts": (jobs.plan_credit_counts_job, marts_sql.PLAN_CREDIT_COUNTS_SQL),
    "annotation_trend": (jobs.annotation_trend_job, marts_sql.ANNOTATION_TREND_SQL),
    "approval_trend": (jobs.approval_trend_job, marts_sql.APPROVAL_TREND_SQL),
    "metrics_by_slice": (jobs.metrics_by_slice_job, marts_sql.METRICS_BY_SLICE_SQL),
    "plan_approval_by_unit": (jobs.plan_approval_by_unit_job, marts_sql.PLAN_APPROVAL_BY_UNIT_SQL),
    "credit_mismatch_plans": (jobs.credit_mismatch_plans_job, marts_sql.CREDIT_MISMATCH_PLANS_SQL),
    "stale_plans": (jobs.stale_plans_job, marts_sql.STALE_PLANS_SQL),
    "warehouse_daily_refresh": (jobs.warehouse_daily_refresh_job, marts_sql.WAREHOUSE_DAILY_REFRESH_SQL),
    "active_plan_ids": (jobs.active_plan_ids_job, worklists_sql.ACTIVE_PLAN_IDS_SQL),
    "recent_plan_ids": (jobs.recent_plan_ids_job, worklists_sql.RECENT_PLAN_IDS_SQL),
    "registry_plan_ids": (jobs.registry_plan_ids_job, worklists_sql.REGISTRY_PLAN_IDS_SQL),
    "discipline_ids": (jobs.discipline_ids_job, worklists_sql.DISCIPLINE_IDS_SQL),
    "incomplete_markup": (jobs.incomplete_markup_job, worklists_sql.INCOMPLETE_MARKUP_SQL),
    "new_discipline_codes": (jobs.new_discipline_codes_job, worklists_sql.NEW_DISCIPLINE_CODES_SQL),
    "year_discipline_codes": (jobs.year_discipline_codes_job, worklists_sql.YEAR_DISCIPLINE_CODES_SQL),
    "quarantine_bad_pages": (jobs.quarantine_bad_pages_job, staging_sql.QUARANTINE_BAD_PAGES_SQL),
    "validate_description_files": (jobs.validate_description_files_job, staging_sql.VALIDATE_DESCRIPTION_FILES_SQL),
    "load_plan_descriptions": (jobs.load_plan_descriptions_job, staging_sql.LOAD_PLAN_DESCRIPTIONS_SQL),
    "dim_online_courses": (jobs.dim_online_courses_job, staging_sql.DIM_ONLINE_COURSES_SQL),
    "key_violations": (jobs.key_violations_job, checks_sql.KEY_VIOLATIONS_SQL),
    "orphan_references": (jobs.orphan_references_job, checks_sql.ORPHAN_REFERENCES_SQL),
    "type_violations": (jobs.type_violations_job, checks_sql.TYPE_VIOLATIONS_SQL),
    "duplicate_fetches": (jobs.duplicate_fetches_job, checks_sql.DUPLICATE_FETCHES_SQL),
    "heavy_hitter_plans": (jobs.heavy_hitter_plans_job, checks_sql.HEAVY_HITTER_PLANS_SQL),
    "plan_status_history": (jobs.plan_status_history_job, checks_sql.PLAN_STATUS_HISTORY_SQL),
    "discipline_status_history": (jobs.discipline_status_history_job, checks_sql.DISCIPLINE_STATUS_HISTORY_SQL),
    "registry_plan_latest": (jobs.registry_plan_latest_job, checks_sql.REGISTRY_PLAN_LATEST_SQL),
    "editor_conflicts": (jobs.editor_conflicts_job, detail_sql.EDITOR_CONFLICTS_SQL),
    "metrics_by_editor": (jobs.metrics_by_editor_job, marts_sql.METRICS_BY_EDITOR_SQL),
    "metrics_by_program_year": (jobs.metrics_by_program_year_job, marts_sql.METRICS_BY_PROGRAM_YEAR_SQL),
    "metrics_by_level": (jobs.metrics_by_level_job, marts_sql.METRICS_BY_LEVEL_SQL),
    "fetches_by_year_status": (jobs.fetches_by_year_status_job, checks_sql.FETCHES_BY_YEAR_STATUS_SQL),
    "plan_metrics_by_program": (jobs.plan_metrics_by_program_job, marts_sql.PLAN_METRICS_BY_PROGRAM_SQL),
    "metrics_by_single_editor": (jobs.metrics_by_single_editor_job, marts_sql.METRICS_BY_SINGLE_EDITOR_SQL),
    "metrics_by_program_unit": (jobs.metrics_by_program_unit_job, marts_sql.METRICS_BY_PROGRAM_UNIT_SQL),
    "metrics_by_academic_year": (jobs.metrics_by_academic_year_job, marts_sql.METRICS_BY_ACADEMIC_YEAR_SQL),
}

# sf0.001 is the smallest scale; "odd" is a copy with nulls, repeated rows and keys.
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    ok, message = compare(job(spark, root), sql, root)
    assert ok, message
