"""Staging loaders: raw responses and files into staging tables.

Each loader takes a DataFrame of raw bodies, so it works the same on
freshly fetched and on saved responses, and returns a :class:`Load`: the
rows for the staging table plus the rejected records with a reason.
Writing is left to ``curio.sinks``; the docstrings name the write mode.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.json import canonical, is_json, object_keys
from curio.operators.quality import length_violations
from curio.operators.schema import conform
from curio.operators.top import first_per_key
from curio.operators.upsert import upsert
from curio.schemas import DESCRIPTION_KEYS, OPEN_END, UP_DESCRIPTION_COLUMNS
from curio.sources.responses import (accepted, array_records, page_records, parse_record, registry_records,
                                     rejected)


class Load(NamedTuple):
    """Result of a loader: rows to store and rejected input with a reason."""
    rows: DataFrame
    rejects: DataFrame


def _split_by_width(records: DataFrame, widths: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Split records into those within the column widths and the rest (with reason)."""
    reason = None
    for col, width in widths.items():
        bad = length_violations(F.col(col), width)
        reason = (F.when(bad, F.lit(f"{col} longer than {width}")) if reason is None
                  else reason.when(bad, F.lit(f"{col} longer than {width}")))
    tagged = records.withColumn("_reason", reason)
    return tagged.where(F.col("_reason").isNull()).drop("_reason"), tagged.where(F.col("_reason").isNotNull())


def _page_rejects(responses: DataFrame, endpoint: str) -> DataFrame:
    return rejected(responses.where(F.col("endpoint") == F.lit(endpoint)))


# ---------------------------------------------------------------- paged loaders

# Practice record fields stored in staging, and the widths checked on load.
PRACTICE_FIELDS = {"id": "bigint", "discipline_code": "string", "title": "string", "year": "string",
                   "authors": "string", "language": "string", "qualification": "string",
                   "structural_unit": "string", "editors": "string", "outcomes": "string"}
PRACTICE_WIDTHS = {"discipline_code": 20, "language": 20, "practice_base": 20, "ze_v_sem": 30,
                   "structural_unit": 30}


def load_practice(responses: DataFrame) -> Load:
    """Practice pages into the staging practice table (full refresh).

    One row per record of every accepted page, repeats included; over-wide
    records are rejected.
    """
    fields = dict(PRACTICE_FIELDS, practice_base="string", ze_v_sem="string")
    records = page_records(responses, "practice").select(
        "response_id", "pos", *parse_record("record", fields))
    kept, too_wide = _split_by_width(records, PRACTICE_WIDTHS)
    rejects = _page_rejects(responses, "practice").unionByName(
        too_wide.select("response_id", F.lit("practice").alias("endpoint"), F.lit(None).cast("bigint").alias("page"),
                        F.lit(None).cast("string").alias("request_key"), F.col("_reason").alias("reason")))
    return Load(kept.select(*PRACTICE_FIELDS), rejects)


ONLINE_COURSE_FIELDS = {"id": "bigint", "title": "string", "institution": "string",
                        "topic_with_online_course": "string"}


def load_online_courses(responses: DataFrame) -> Load:
    """Online course pages into staging (full refresh); nested values kept as JSON text."""
    rows = page_records(responses, "online_courses").select(*parse_record("record", ONLINE_COURSE_FIELDS))
    return Load(rows, _page_rejects(responses, "online_courses"))


EVALUATION_TOOL_FIELDS = {"id": "bigint", "type": "string", "name": "string", "description": "string",
                          "check_point": "boolean", "deadline": "bigint", "semester": "bigint",
                          "min": "decimal(38,18)", "max": "decimal(38,18)", "descipline_sections": "string",
                          "evaluation_criteria": "string", "wp_id": "bigint"}


def load_evaluation_tools(existing: DataFrame, responses: DataFrame) -> Load:
    """Upsert assessment records from accepted pages into ``existing`` on id.

    The newest fetched version wins (then the higher page, then the later
    position); a NULL in it overwrites.  Existing ids never disappear.
    """
    updates = (page_records(responses, "evaluation_tools")
               .select("fetched_at", "page", "pos", *parse_record("record", EVALUATION_TOOL_FIELDS))
               .where(F.col("id").isNotNull()))
    winners = first_per_key(updates, ["id"], ["fetched_at", "page", "pos"], descending=True,
                            payload=list(EVALUATION_TOOL_FIELDS))
    merged = upsert(existing.select(*EVALUATION_TOOL_FIELDS), winners, ["id"], unique=True)
    return Load(merged, _page_rejects(responses, "evaluation_tools"))


WORK_PROGRAM_FIELDS = {"id": "bigint", "academic_plan_in_field_of_study": "string", "wp_in_academic_plan": "string"}


# Schema of the work_programs staging table, in table order.
WORK_PROGRAMS_SCHEMA = ("id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, "
                        "update_ts timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                        "is_current boolean")


def conform_work_programs(records: DataFrame, as_of) -> DataFrame:
    """Add the validity defaults of the work_programs table, in table order:
    no update time, valid from ``as_of`` to the open end, current."""
    return conform(records.select("id", "academic_plan_in_field_of_study", "wp_in_academic_plan"),
                   WORK_PROGRAMS_SCHEMA,
                   {"valid_from": as_of, "valid_to": OPEN_END, "is_current": True})


def load_work_programs(responses: DataFrame, as_of) -> Load:
    """Plan pages into the daily work_programs snapshot of ``as_of``.

    Bad pages are skipped with a reason; both discipline arrays stay JSON
    text.  Store with ``sinks.write_snapshot`` so a rerun replaces the day.
    """
    records = page_records(responses, "work_programs").select(*parse_record("record", WORK_PROGRAM_FIELDS))
    return Load(conform_work_programs(records, as_of), _page_rejects(responses, "work_programs"))


# ---------------------------------------------------------------- keyed loaders

MARKUP_FIELDS = {"id": "bigint", "title": "string", "discipline_code": "bigint",
                 "prerequisites": "string", "outcomes": "string"}


def load_markup(existing: DataFrame, responses: DataFrame) -> Load:
    """Upsert keyed markup lookups into ``existing`` on id.

    Of several updates the latest fetch wins (then the higher response id,
    then the later element).
    """
    updates = (array_records(responses, "markup")
               .select("fetched_at", "response_id", "pos", *parse_record("record", MARKUP_FIELDS))
               .where(F.col("id").isNotNull()))
    winners = first_per_key(updates, ["id"], ["fetched_at", "response_id", "pos"], descending=True,
                            payload=list(MARKUP_FIELDS))
    merged = upsert(existing.select(*MARKUP_FIELDS), winners, ["id"], unique=True)
    return Load(merged, rejected(responses.where(F.col("endpoint") == F.lit("markup"))))


REGISTRY_FIELDS = {"id": "bigint", "plan_type": "string", "direction_code": "string", "edu_program_name": "string",
                   "faculty_id": "string", "faculty_name": "string", "training_period": "string",
                   "military_department": "boolean", "total_intensity": "string", "selection_year": "string",
                   "disciplines_blocks": "string"}


def load_registry_plans(responses: DataFrame, *, with_fetch: bool = False) -> Load:
    """Registry lookups into up_isu rows, one per plan object and fetch (append).

    ``with_fetch`` adds the fetch's ``request_key`` and ``fetched_at`` so a
    sink can skip fetches already stored (``sinks.append_new``).
    """
    fetch = ["request_key", "fetched_at"] if with_fetch else []
    rows = registry_records(responses).select(*parse_record("record", REGISTRY_FIELDS), *fetch)
    return Load(rows, rejected(responses.where(F.col("endpoint") == F.lit("registry"))))


def load_unit_disciplines(responses: DataFrame) -> Load:
    """Unit responses (JSON arrays of units with their disciplines) into su_wp.

    One row per unit and discipline, repeats kept; a unit with an empty or
    NULL list gives no row.  Full refresh.
    """
    units = (array_records(responses, "units")
             .select(*parse_record("record", {"id": "bigint", "title": "string", "work_programs": "string"})))
    rows = units.select(F.col("id").alias("fak_id"), F.col("title").alias("fak_title"),
                        F.explode(F.from_json("work_programs", "array<string>")).alias("wp_list"))
    return Load(rows, rejected(responses.where(F.col("endpoint") == F.lit("units"))))


def load_disciplines_by_year(responses: DataFrame) -> Load:
    """By-year responses into disc_by_year rows, one per listed discipline.

    Rows are distinct by value (the discipline JSON compared as a value), so
    a key fetched twice adds nothing.  The JSON is stored in its canonical
    form, so ``sinks.append_new`` finds stored rows whatever order their keys had.
    """
    fields = {"id": "bigint", "ap_isu_id": "bigint", "title": "string", "work_programs": "string"}
    plans = classify_keyed(responses, "disc_by_year").select(*parse_record("body", fields))
    rows = (plans.select("id", "ap_isu_id", "title",
                         F.explode(F.from_json("work_programs", "array<string>")).alias("work_programs"))
            .withColumn("work_programs", F.coalesce(canonical("work_programs"), "work_programs")).distinct())
    return Load(rows, rejected(responses.where(F.col("endpoint") == F.lit("disc_by_year"))))


PLAN_DETAIL_FIELDS = {"id": "bigint", "ap_isu_id": "bigint", "on_check": "string", "laboriousness": "bigint",
                      "academic_plan_in_field_of_study": "string"}


def load_plan_history(responses: DataFrame) -> Load:
    """Plan detail lookups appended to the plan history with their fetch time.

    One row per distinct (body, fetch time); ``on_check`` over 20
    characters is rejected.  Store with ``sinks.write_snapshot`` by fetch
    day so a rerun of a day replaces it.
    """
    bodies = (classify_keyed(responses, "plan_detail")
              .select("fetched_at", "body").dropDuplicates(["fetched_at", "body"]))
    records = bodies.select(*parse_record("body", PLAN_DETAIL_FIELDS), F.col("fetched_at").alias("update_ts"))
    kept, too_wide = _split_by_width(records, {"on_check": 20})
    rejects = rejected(responses.where(F.col("endpoint") == F.lit("plan_detail"))).unionByName(
        too_wide.select(F.lit(None).cast("bigint").alias("response_id"), F.lit("plan_detail").alias("endpoint"),
                        F.lit(None).cast("bigint").alias("page"), F.col("id").cast("string").alias("request_key"),
                        F.col("_reason").alias("reason")))
    return Load(kept, rejects)


def load_plan_detail(responses: DataFrame) -> Load:
    """Latest plan detail lookups into their own table, without timestamp (full refresh).

    One row per id: the last fetch wins, and of several at that time the
    greatest body.
    """
    bodies = classify_keyed(responses, "plan_detail").select(
        F.get_json_object("body", "$.id").alias("_id"), "fetched_at", "body")
    last = first_per_key(bodies, ["_id"], ["fetched_at", "body"], descending=True)
    rows = last.select(*parse_record("body", PLAN_DETAIL_FIELDS))
    return Load(rows, rejected(responses.where(F.col("endpoint") == F.lit("plan_detail"))))


DISCIPLINE_DETAIL_FIELDS = {"id": "bigint", "discipline_code": "string", "title": "string", "description": "string",
                            "structural_unit": "string", "prerequisites": "string", "discipline_sections": "string",
                            "bibliographic_reference": "string", "outcomes": "string",
                            "certification_evaluation_tools": "string", "expertise_status": "string"}
DISCIPLINE_DETAIL_WIDTHS = {"discipline_code": 20, "structural_unit": 100, "expertise_status": 3}


def load_discipline_detail(responses: DataFrame) -> Load:
    """Discipline detail lookups into staging wp_detail (full refresh).

    Records with an over-wide code, unit or status are rejected.
    """
    records = classify_keyed(responses, "wp_detail").select(
        "response_id", *parse_record("body", DISCIPLINE_DETAIL_FIELDS))
    kept, too_wide = _split_by_width(records, DISCIPLINE_DETAIL_WIDTHS)
    rejects = rejected(responses.where(F.col("endpoint") == F.lit("wp_detail"))).unionByName(
        too_wide.select("response_id", F.lit("wp_detail").alias("endpoint"), F.lit(None).cast("bigint").alias("page"),
                        F.col("id").cast("string").alias("request_key"), F.col("_reason").alias("reason")))
    return Load(kept.select(*DISCIPLINE_DETAIL_FIELDS), rejects)


def classify_keyed(responses: DataFrame, endpoint: str) -> DataFrame:
    """Accepted keyed responses of ``endpoint``: each body is one JSON object with an id."""
    return accepted(responses, endpoint)


# ---------------------------------------------------------------- description files

def description_verdicts(files: DataFrame, required=DESCRIPTION_KEYS) -> DataFrame:
    """Each file with a verdict and the required keys it lacks.

    Verdicts: ``skipped`` (not a ``.json`` path), ``malformed`` (not one
    JSON object), ``no_id`` (id absent or null), ``incomplete`` (a required
    key absent; present with null is fine) or ``ok``.
    """
    keys = object_keys("content")
    wanted = F.array(*[F.lit(k) for k in sorted(required)])
    missing_all = F.array_except(wanted, F.coalesce(keys, F.array().cast("array<string>")))
    verdict = (F.when(~F.col("path").endswith(".json"), F.lit("skipped"))
                .when(~F.coalesce(is_json("content") & keys.isNotNull(), F.lit(False)), F.lit("malformed"))
                .when(F.get_json_object("content", "$.id").isNull(), F.lit("no_id"))
                .when(F.size(missing_all) > 0, F.lit("incomplete"))
                .otherwise(F.lit("ok")))
    return files.withColumn("verdict", verdict).withColumn(
        "missing", F.when(F.col("verdict") == F.lit("incomplete"), missing_all)
                    .otherwise(F.array().cast("array<string>")))


DESCRIPTION_FIELDS = {c: ("bigint" if c == "id" else "boolean" if c == "military_department" else "string")
                      for c in UP_DESCRIPTION_COLUMNS}


def accepted_descriptions(files: DataFrame) -> DataFrame:
    """The winning accepted file per plan id: latest ``modified_at``, then greatest path.

    Columns: the up_description columns plus ``modified_at`` and ``path``.
    """
    ok = (description_verdicts(files).where(F.col("verdict") == F.lit("ok"))
          .select("path", "modified_at", *parse_record("content", DESCRIPTION_FIELDS))
          .where(F.col("id").isNotNull()))
    return first_per_key(ok, ["id"], ["modified_at", "path"], descending=True)


def load_plan_descriptions(existing: DataFrame, files: DataFrame) -> Load:
    """Validate description files and upsert the accepted ones into up_description.

    ``disciplines_blocks`` and any extra key are dropped; existing plans
    without a file are kept.  Rejects carry the verdict and missing keys.
    """
    winners = accepted_descriptions(files).select(*UP_DESCRIPTION_COLUMNS)
    merged = upsert(existing.select(*UP_DESCRIPTION_COLUMNS), winners, ["id"], unique=True)
    rejects = (description_verdicts(files).where(~F.col("verdict").isin("ok", "skipped"))
               .select("path", "modified_at", F.col("verdict").alias("reason"), "missing"))
    return Load(merged, rejects)
