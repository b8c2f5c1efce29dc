"""Runnable jobs: each reads the staging tables below a root folder and
returns one result DataFrame.

The functions here only wire tables into the pure DataFrame jobs of
``curio.plans``; every one takes ``(spark, root)``.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio import sinks
from curio.plans import checks, curriculum, detail, history, marts, progress, refresh, reports, staging, updates, worklists
from curio.session import ensure_checkpoint_dir
from curio.sources.responses import rejected
from curio.sources.tables import Warehouse

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- detail layer

def dim_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Status dimension: every discipline status code with its label and id."""
    return detail.dim_states(Warehouse(spark, root).work_programs)


def dim_editors_job(spark: SparkSession, root: str) -> DataFrame:
    """Editor dimension, one row per editor id (the greatest spelling wins).

    Ids spelled in several ways are logged and stored as a report beside
    the dimension.
    """
    su_wp = Warehouse(spark, root).su_wp
    conflicts = sinks.overwrite(detail.editor_conflicts(su_wp), sinks.table_location(spark, "rejects", "editors", root))
    sample = [r.id for r in conflicts.limit(20).collect()]
    if sample:
        log.warning("editor ids with conflicting spellings (first %d): %s", len(sample), sample)
    return sinks.overwrite(detail.dim_editors(su_wp, on_conflict="greatest"),
                           sinks.table_location(spark, "dds", "dim_editors", root))


def dim_units_job(spark: SparkSession, root: str) -> DataFrame:
    """Unit dimension with the faculty id of the same-titled faculty."""
    w = Warehouse(spark, root)
    return detail.dim_units(w.su_wp, w.up_description)


def plan_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per registry plan and fetch day."""
    w = Warehouse(spark, root)
    return detail.plan_daily(w.up_detail, w.up_description)


def discipline_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per discipline and load day."""
    w = Warehouse(spark, root)
    return detail.discipline_daily(w.work_programs, w.su_wp, detail.dim_states(w.work_programs))


def discipline_editors_job(spark: SparkSession, root: str) -> DataFrame:
    """Editor links of known disciplines, stamped with the discipline's latest day."""
    w = Warehouse(spark, root)
    return detail.discipline_editors(w.su_wp, discipline_daily_job(spark, root))


def plan_disciplines_job(spark: SparkSession, root: str) -> DataFrame:
    """Discipline-to-registry-plan bridge of the latest load."""
    return detail.plan_disciplines(Warehouse(spark, root).work_programs)


def markup_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Markup rows with their prerequisite and outcome counts."""
    return detail.markup_counts(Warehouse(spark, root).wp_markup)


def dim_plans_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed plan catalogue."""
    return detail.dim_plans(Warehouse(spark, root).up_description)


def dim_directions_job(spark: SparkSession, root: str) -> DataFrame:
    """Fields of study with surrogate ids."""
    return detail.dim_directions(Warehouse(spark, root).up_description)


def dim_levels_job(spark: SparkSession, root: str) -> DataFrame:
    """Education levels by training period with surrogate ids."""
    return detail.dim_levels(Warehouse(spark, root).up_description)


# ---------------------------------------------------------------- marts

def mart_plans_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan-day mart of the 2023 and 2024 intakes, labelled."""
    return marts.mart_plans(plan_daily_job(spark, root))


def mart_plan_approval_job(spark: SparkSession, root: str) -> DataFrame:
    """Review status of each plan on the mart's latest day."""
    return marts.mart_plan_approval(mart_plans_job(spark, root))


def mart_plan_credits_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit-total verdict of each plan on the mart's latest day."""
    return marts.mart_plan_credits(mart_plans_job(spark, root))


def mart_discipline_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Discipline-day mart with status label, annotation, editors and unit."""
    w = Warehouse(spark, root)
    states = detail.dim_states(w.work_programs)
    daily = detail.discipline_daily(w.work_programs, w.su_wp, states)
    links = detail.discipline_editors(w.su_wp, daily)
    editors = detail.dim_editors(w.su_wp, on_conflict="greatest")
    units = detail.dim_units(w.su_wp, w.up_description)
    return marts.mart_discipline_status(daily, states, links, editors, units)


# ---------------------------------------------------------------- reports

def plan_approval_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day plans per review status (no filters)."""
    return reports.plan_approval_counts(mart_plan_approval_job(spark, root))


def plan_credit_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day plans per credit verdict (no filters)."""
    return reports.plan_credit_counts(mart_plan_credits_job(spark, root))


def annotation_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of annotated disciplines per day, ISO week, month and year."""
    return reports.annotation_trend(mart_discipline_status_job(spark, root))


def approval_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of approved disciplines per day, ISO week, month and year."""
    return reports.approval_trend(mart_discipline_status_job(spark, root))


def metrics_by_slice_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day discipline metrics per unit."""
    return reports.metrics_by_slice(mart_discipline_status_job(spark, root))


def plan_approval_by_unit_job(spark: SparkSession, root: str) -> DataFrame:
    """Approved and total latest-day plans per unit, qualification and year."""
    return reports.plan_approval_by_unit(mart_plan_approval_job(spark, root))


def credit_mismatch_plans_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day plans with a wrong credit total and the expected one."""
    return reports.credit_mismatch_plans(mart_plans_job(spark, root))


def stale_plans_job(spark: SparkSession, root: str) -> DataFrame:
    """Plans missing from the mart's latest day."""
    return reports.stale_plans(mart_plans_job(spark, root))


# ---------------------------------------------------------------- worklists

def active_plan_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist: plan record ids of programs still running."""
    w = Warehouse(spark, root)
    return worklists.active_plan_ids(w.work_programs, w.up_description)


def recent_plan_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist: plan record ids above the threshold."""
    return worklists.recent_plan_ids(Warehouse(spark, root).work_programs)


def registry_plan_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist: registry plan ids of the latest load."""
    return worklists.registry_plan_ids(Warehouse(spark, root).work_programs)


def discipline_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist: discipline ids of the latest load, ascending."""
    return worklists.discipline_ids(Warehouse(spark, root).work_programs)


def incomplete_markup_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist: discipline codes whose markup is incomplete, descending."""
    w = Warehouse(spark, root)
    states = detail.dim_states(w.work_programs)
    daily = detail.discipline_daily(w.work_programs, w.su_wp, states)
    return worklists.incomplete_markup(w.wp_markup, w.work_programs, w.up_description, daily, states)


def new_discipline_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist: discipline codes above the markup high-water mark."""
    w = Warehouse(spark, root)
    return worklists.new_discipline_codes(w.work_programs, w.wp_markup)


def year_discipline_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist: discipline codes of the by-year table."""
    return worklists.year_discipline_codes(Warehouse(spark, root).disc_by_year)


# ---------------------------------------------------------------- staging loaders

def _store(spark: SparkSession, root: str, name: str, load) -> DataFrame:
    """Write a loader's rows (full refresh) and its rejects; return the stored rows."""
    sinks.overwrite(load.rejects, sinks.table_location(spark, "rejects", name, root))
    return sinks.overwrite(load.rows, sinks.table_location(spark, "stg", name, root))


def load_practice_job(spark: SparkSession, root: str) -> DataFrame:
    """Practice pages -> staging practice table (full refresh)."""
    return _store(spark, root, "practice", staging.load_practice(Warehouse(spark, root).api_responses))


def load_online_courses_job(spark: SparkSession, root: str) -> DataFrame:
    """Online course pages -> staging online_courses (full refresh)."""
    return _store(spark, root, "online_courses", staging.load_online_courses(Warehouse(spark, root).api_responses))


def load_evaluation_tools_job(spark: SparkSession, root: str) -> DataFrame:
    """Assessment pages upserted into the evaluation tools table."""
    w = Warehouse(spark, root)
    return _store(spark, root, "evaluation_tools", staging.load_evaluation_tools(w.evaluation_tools, w.api_responses))


def load_markup_job(spark: SparkSession, root: str) -> DataFrame:
    """Markup lookups upserted into wp_markup."""
    w = Warehouse(spark, root)
    return _store(spark, root, "wp_markup", staging.load_markup(w.wp_markup, w.api_responses))


def load_registry_plans_job(spark: SparkSession, root: str) -> DataFrame:
    """Registry lookups appended to up_isu; a fetch already stored is not appended again."""
    load = staging.load_registry_plans(Warehouse(spark, root).api_responses, with_fetch=True)
    sinks.overwrite(load.rejects, sinks.table_location(spark, "rejects", "up_isu", root))
    stored = sinks.append_new(load.rows, sinks.table_location(spark, "stg", "up_isu", root),
                              ["request_key", "fetched_at"], dedupe=False)
    return stored.drop("request_key", "fetched_at")


def load_plan_descriptions_job(spark: SparkSession, root: str) -> DataFrame:
    """Description files validated and upserted into up_description."""
    w = Warehouse(spark, root)
    return _store(spark, root, "up_description", staging.load_plan_descriptions(w.up_description, w.description_files))


def staging_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Records that the newest responses and files add to the upserted staging tables or change there."""
    w = Warehouse(spark, root)
    loads = {"up_description": lambda x: staging.load_plan_descriptions(x, w.description_files),
             "wp_markup": lambda x: staging.load_markup(x, w.api_responses),
             "evaluation_tools": lambda x: staging.load_evaluation_tools(x, w.api_responses)}
    ensure_checkpoint_dir(spark)
    found = []
    for name, load in loads.items():
        path = sinks.table_location(spark, "stg_by_record", name, root)
        sinks.replace(getattr(w, name), path, updates.by_record())
        changes = updates.update_stored(spark, path, lambda x, load=load: load(x).rows)
        found.append(changes.select(F.lit(name).alias("table_name"), "id", "change", "changed_columns"))
    return sinks.overwrite(reduce(DataFrame.unionByName, found), sinks.table_location(spark, "stg", "change_log", root))


def quarantine_bad_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every raw response a loader must reject, with the reason."""
    return rejected(Warehouse(spark, root).api_responses)


def validate_description_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and missing keys of every description file."""
    return staging.description_verdicts(Warehouse(spark, root).description_files).select(
        "path", "modified_at", "verdict", "missing")


def dim_online_courses_job(spark: SparkSession, root: str) -> DataFrame:
    """Online courses with their linked discipline codes."""
    courses = staging.load_online_courses(Warehouse(spark, root).api_responses).rows
    return detail.dim_online_courses(courses)


# ---------------------------------------------------------------- checks

def key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Key values that break declared unique and primary keys."""
    w = Warehouse(spark, root)
    states = detail.dim_states(w.work_programs)
    daily = detail.discipline_daily(w.work_programs, w.su_wp, states)
    return checks.key_report(w.up_description, w.wp_markup, w.evaluation_tools,
                             detail.dim_editors(w.su_wp, on_conflict="greatest"),
                             detail.discipline_editors(w.su_wp, daily), daily)


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Child key values without a parent row."""
    w = Warehouse(spark, root)
    states = detail.dim_states(w.work_programs)
    daily = detail.discipline_daily(w.work_programs, w.su_wp, states)
    return checks.orphan_report(w.up_detail, w.up_description, w.disc_by_year, w.evaluation_tools, daily,
                                detail.discipline_editors(w.su_wp, daily),
                                detail.dim_editors(w.su_wp, on_conflict="greatest"),
                                detail.dim_units(w.su_wp, w.up_description))


def type_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Values too wide for their column or not castable to its type."""
    w = Warehouse(spark, root)
    return checks.type_report(w.su_wp, w.wp_detail, w.up_detail, w.up_description)


def duplicate_fetches_job(spark: SparkSession, root: str) -> DataFrame:
    """Plans fetched more than once a day, with distinct bodies and exact repeats."""
    return checks.duplicate_fetches(Warehouse(spark, root).up_detail)


def heavy_hitter_plans_job(spark: SparkSession, root: str) -> DataFrame:
    """Registry plans taking at least 1 % of all fetches."""
    return checks.heavy_hitter_plans(Warehouse(spark, root).up_detail)


def approx_editors_by_unit_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct editors and disciplines per unit."""
    return checks.approx_editors_by_unit(Warehouse(spark, root).su_wp)


# ---------------------------------------------------------------- history

def plan_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each plan's review status and credits."""
    return history.plan_status_history(plan_daily_job(spark, root))


def discipline_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each discipline's status and annotation."""
    return history.discipline_status_history(discipline_daily_job(spark, root))


def registry_plan_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Current registry version of each plan."""
    return history.registry_plan_latest(Warehouse(spark, root).up_isu)


# ---------------------------------------------------------------- daily run

def warehouse_daily_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily refresh into ``<warehouse>/daily``; rerunning replaces it."""
    return refresh.daily_refresh(spark, root, sinks.table_location(spark, "daily", "run", root))


# ---------------------------------------------------------------- further reports

def editor_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Editor ids that the unit listings spell in more than one way."""
    return detail.editor_conflicts(Warehouse(spark, root).su_wp)


def metrics_by_editor_job(spark: SparkSession, root: str) -> DataFrame:
    """The discipline metrics of the latest day per editor list."""
    return reports.metrics_by(mart_discipline_status_job(spark, root), ["editor"])


def metrics_by_program_year_job(spark: SparkSession, root: str) -> DataFrame:
    """The discipline metrics of the latest day per program and admission year."""
    w = Warehouse(spark, root)
    return reports.metrics_by_program_year(mart_discipline_status_job(spark, root),
                                           detail.plan_disciplines(w.work_programs), w.up_description)


def staging_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Every response, record and file the staging loaders refuse, with the reason."""
    w = Warehouse(spark, root)
    return checks.staging_rejects(w.api_responses, w.description_files)


def metrics_by_level_job(spark: SparkSession, root: str) -> DataFrame:
    """The discipline metrics of the latest day per education level."""
    w = Warehouse(spark, root)
    return reports.metrics_by_level(mart_discipline_status_job(spark, root),
                                    detail.plan_disciplines(w.work_programs), w.up_description)


def fetches_by_year_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan detail fetches and distinct plans per admission year and review status."""
    return checks.fetches_by_year_status(Warehouse(spark, root).up_detail)


def plan_metrics_by_program_job(spark: SparkSession, root: str) -> DataFrame:
    """Approved and credit-correct latest-day plans per program and admission year."""
    mart = mart_plans_job(spark, root)
    return reports.plan_metrics_by_program(marts.mart_plan_approval(mart), marts.mart_plan_credits(mart),
                                           Warehouse(spark, root).up_description)


def metrics_by_single_editor_job(spark: SparkSession, root: str) -> DataFrame:
    """The discipline metrics of the latest day per person."""
    su_wp = Warehouse(spark, root).su_wp
    return reports.metrics_by_single_editor(mart_discipline_status_job(spark, root), detail.editor_links(su_wp),
                                            detail.dim_editors(su_wp, on_conflict="greatest"))


def metrics_by_program_unit_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit errors of plans and metrics of their disciplines per unit that runs the program."""
    return reports.metrics_by_program_unit(
        mart_plan_credits_job(spark, root), mart_discipline_status_job(spark, root),
        detail.plan_disciplines(Warehouse(spark, root).work_programs), plan_daily_job(spark, root))


def metrics_by_academic_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan and discipline metrics of the latest day per academic year that lists them."""
    return reports.metrics_by_academic_year(
        Warehouse(spark, root).year_listings, mart_plan_approval_job(spark, root), mart_plan_credits_job(spark, root),
        mart_discipline_status_job(spark, root))


# ---------------------------------------------------------------- history and structure of the curriculum

def _stored_status_mart(spark: SparkSession, root: str) -> DataFrame:
    """The discipline status mart, written once for jobs that read it several times."""
    return sinks.overwrite(mart_discipline_status_job(spark, root), sinks.table_location(spark, "cdm", "mart_discipline_status", root))


def plan_record_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every plan record with validity times, kept as a staging table."""
    return history.store_record_versions(Warehouse(spark, root).work_programs,
                                         sinks.table_location(spark, "stg", "work_program_versions", root))


def plan_study_order_job(spark: SparkSession, root: str) -> DataFrame:
    """The order in which each registry plan's disciplines can be studied."""
    w = Warehouse(spark, root)
    return curriculum.study_order(w.up_isu, w.markup_history)


def plan_competence_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """What each registry plan's disciplines teach and require, with the requirements that none of them meets."""
    w = Warehouse(spark, root)
    return curriculum.competence_matrix(w.up_isu, w.markup_history)


def curriculum_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Disciplines that only the registry or only the plan constructor lists."""
    w = Warehouse(spark, root)
    return curriculum.reconciliation(w.api_responses, w.work_programs)


def assessment_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """Assessments per plan, semester and week."""
    w = Warehouse(spark, root)
    return curriculum.assessment_calendar(w.evaluation_tools, w.work_programs)


def markup_completeness_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of disciplines with complete markup per month."""
    return progress.markup_completeness_trend(_stored_status_mart(spark, root), Warehouse(spark, root).markup_history)


def plan_approval_progress_job(spark: SparkSession, root: str) -> DataFrame:
    """Approved plans and wrong credit totals on every day."""
    return progress.approval_progress(mart_plans_job(spark, root))


def discipline_approval_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Time to approval per unit."""
    return progress.approval_time(mart_discipline_status_job(spark, root))


def editor_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Disciplines held, edited, annotated and approved per editor and month."""
    # A discipline's links don't depend on the day, so the mart's disciplines stand for the daily table's.
    return progress.editor_activity(_stored_status_mart(spark, root), detail.editor_links(Warehouse(spark, root).su_wp).dropna(
        subset=["wp_id", "editor_id"]))
