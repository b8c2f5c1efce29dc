"""Detail layer: dimensions and daily snapshots built from staging tables.

Chains: up_detail -> plan_daily (plans); work_programs -> dim_states ->
discipline_daily -> discipline_editors (disciplines); su_wp -> dim_editors,
dim_units.  JSON documents are parsed once per job with narrow schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.json import as_bigint, as_int, parse_array, parse_object
from curio.functions.labels import LEVEL_BY_PERIOD, STATUS_IN_PROGRESS, STATUS_LABELS, decode
from curio.operators.history import on_latest
from curio.operators.joins import fill_from
from curio.operators.top import first_per_key
from curio.operators.upsert import KeyConflictError, assign_keys, key_conflicts, upsert
from curio.schemas import PLAN_DETAIL_ELEMENT, PLAN_LINK_ELEMENT, UNIT_DISCIPLINE

EDITOR_FIELDS = ("username", "first_name", "last_name", "email", "isu_number")


# ---------------------------------------------------------------- parsing

def latest_load(work_programs: DataFrame) -> DataFrame:
    """work_programs rows of the latest ``valid_from`` day."""
    return on_latest(work_programs, F.to_date("valid_from"))


DISCIPLINE_FIELDS = ("id", "discipline_code", "title", "description", "status")


def discipline_elements(work_programs: DataFrame, fields=DISCIPLINE_FIELDS) -> DataFrame:
    """One row per discipline element of each plan row (text leaves).

    The row's own id is ``plan_id``.  Only ``fields`` are parsed, which saves
    building the long text fields for jobs that do not need them.  Rows whose
    JSON does not parse, or holds no array, give nothing.
    """
    schema = "struct<" + ",".join(f"{f}:string" for f in fields) + ">"
    return work_programs.select(
        F.col("id").alias("plan_id"), "valid_from",
        F.inline(parse_array("wp_in_academic_plan", schema)))


def plan_links(work_programs: DataFrame) -> DataFrame:
    """One row per registry link of each plan row: ``id``, ``ap_isu_id`` (bigint)."""
    return (work_programs
            .select("id", "valid_from", F.explode(parse_array("academic_plan_in_field_of_study",
                                                               PLAN_LINK_ELEMENT)).alias("_l"))
            .select("id", "valid_from", as_bigint("_l.ap_isu_id").alias("ap_isu_id")))


def unit_disciplines(su_wp: DataFrame) -> DataFrame:
    """su_wp with ``wp_list`` parsed: unit, discipline id, title, code and editors."""
    return (su_wp.select("fak_id", "fak_title", parse_object("wp_list", UNIT_DISCIPLINE).alias("_w"))
                 .select("fak_id", "fak_title",
                         as_bigint("_w.id").alias("wp_id"),
                         F.col("_w.title").alias("title"),
                         F.col("_w.discipline_code").alias("discipline_code"),
                         F.col("_w.editors").alias("editors")))


def editor_links(su_wp: DataFrame) -> DataFrame:
    """One row per editor element of each unit discipline: ``wp_id`` plus the editor fields."""
    return (unit_disciplines(su_wp)
            .select("wp_id", F.explode("editors").alias("_e"))
            .select("wp_id", as_bigint("_e.id").alias("editor_id"),
                    *[F.col(f"_e.{c}").alias(c) for c in EDITOR_FIELDS]))


# ---------------------------------------------------------------- dimensions

def editor_tuples(su_wp: DataFrame) -> DataFrame:
    """Distinct editor tuples with a non-NULL id."""
    return (editor_links(su_wp)
            .select(F.col("editor_id").alias("id"), *EDITOR_FIELDS)
            .where(F.col("id").isNotNull())
            .distinct())


def editor_conflicts(su_wp: DataFrame) -> DataFrame:
    """Editor ids spelled in several ways, with the number of spellings."""
    return key_conflicts(editor_tuples(su_wp), ["id"])


def dim_editors(su_wp: DataFrame, existing: DataFrame | None = None, *,
                on_conflict: str = "error") -> DataFrame:
    """Editor dimension, one row per editor id, upserted into ``existing``.

    ``on_conflict='error'`` raises when an id has several spellings;
    ``'greatest'`` keeps the greatest (email, username, first_name,
    last_name, isu_number), NULLs lowest.
    """
    if on_conflict == "greatest":
        # The per-id pick makes repeated tuples collapse on its own.
        every = (editor_links(su_wp).select(F.col("editor_id").alias("id"), *EDITOR_FIELDS)
                 .where(F.col("id").isNotNull()))
        winners = first_per_key(every, ["id"], ["email", "username", "first_name", "last_name", "isu_number"],
                                descending=True, nulls_last=True)
    elif on_conflict == "error":
        tuples = editor_tuples(su_wp)
        conflicts = key_conflicts(tuples, ["id"])
        if conflicts.limit(1).count() > 0:
            ids = [r["id"] for r in conflicts.limit(10).collect()]
            raise KeyConflictError(f"editor ids with conflicting spellings: {ids}")
        winners = tuples
    else:
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    winners = winners.select("id", *EDITOR_FIELDS)
    if existing is None:
        return winners
    return upsert(existing.select("id", *EDITOR_FIELDS), winners, ["id"], unique=True)


def dim_states(work_programs: DataFrame) -> DataFrame:
    """Status dimension: each distinct status code (NULL included) with its label.

    Ids run 1..n by code, NULL last.  Codes compare exactly.
    """
    codes = discipline_elements(work_programs, ["status"]).select(F.col("status").alias("cop_state")).distinct()
    labelled = codes.select("cop_state",
                            decode("cop_state", STATUS_LABELS, STATUS_IN_PROGRESS).alias("state_name"))
    return assign_keys(labelled, ["cop_state"])


def dim_units(su_wp: DataFrame, up_description: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Unit dimension: each unit with the faculty id of the same-titled faculty.

    The title must match ``faculty_name`` exactly; of several faculty ids the
    least is taken.
    """
    units = su_wp.where(F.col("fak_id").isNotNull()).groupBy("fak_id").agg(F.min("fak_title").alias("unit_title"))
    faculties = (up_description
                 .select("faculty_name", as_bigint("faculty_id").alias("_fid"))
                 .where(F.col("_fid").isNotNull() & F.col("faculty_name").isNotNull())
                 .groupBy("faculty_name").agg(F.min("_fid").alias("faculty_id")))
    out = (units.join(faculties, units["unit_title"] == faculties["faculty_name"], "left")
                .select(F.col("fak_id").alias("id"), "unit_title", "faculty_id"))
    if existing is None:
        return out
    return upsert(existing.select("id", "unit_title", "faculty_id"), out, ["id"], unique=True)


# ---------------------------------------------------------------- snapshots

def plan_daily(up_detail: DataFrame, up_description: DataFrame) -> DataFrame:
    """One row per registry plan and fetch day.

    Of a day's fetches the latest wins (then the lowest record id, then the
    greatest remaining values, NULL lowest, so ties resolve alike everywhere); year,
    qualification and unit come from the first element of its array.  A
    missing unit falls back to the least faculty of same-titled programs.
    """
    parsed = (up_detail
              .where(F.col("ap_isu_id").isNotNull())
              .select("id", "ap_isu_id", "on_check", "laboriousness", "update_ts",
                      parse_array("academic_plan_in_field_of_study", PLAN_DETAIL_ELEMENT).alias("_a")))
    fetches = parsed.select(
        F.col("ap_isu_id").alias("app_isu_id"),
        F.to_date("update_ts").alias("day"),
        # Fetches without elements lose to any other fetch of the day and are
        # dropped after the pick; parsing happens once, before the shuffle.
        F.coalesce(F.size("_a") > 0, F.lit(False)).alias("_ok"),
        "update_ts",
        (-F.col("id")).alias("_neg_id"),
        "on_check", "laboriousness",
        as_int(F.get("_a", 0)["year"]).alias("year"),
        F.get("_a", 0)["qualification"].alias("qualification"),
        F.get("_a", 0)["title"].alias("_title"),
        F.get("_a", 0)["structural_unit"]["title"].alias("_unit"))
    picked = (first_per_key(fetches, ["app_isu_id", "day"], ["_ok", "update_ts", "_neg_id"], descending=True)
              .where(F.col("_ok")))
    filled = fill_from(picked, "_title", up_description, "edu_program_name", "faculty_name", "_unit")
    return filled.select(
        "app_isu_id", "day", "on_check", "laboriousness", "year", "qualification", "update_ts",
        F.col("_unit").alias("unit"))


def discipline_daily(work_programs: DataFrame, su_wp: DataFrame, states: DataFrame) -> DataFrame:
    """One row per discipline and load day (``update_ts`` is midnight of the
    ``valid_from`` day, so a load re-run later the same day adds no row).

    Of several elements the least by (status, code, description), NULLs
    last, wins.  Title and unit come from the unit listing with the same
    discipline code (least unit id, then title); the status id from
    ``states``.
    """
    elements = (discipline_elements(work_programs, ["id", "discipline_code", "description", "status"])
                .select(as_bigint("id").alias("wp_id"),
                        F.to_date("valid_from").cast("timestamp_ntz").alias("update_ts"),
                        "status", "discipline_code", "description")
                .where(F.col("wp_id").isNotNull()))
    picked = first_per_key(elements, ["wp_id", "update_ts"], ["status", "discipline_code", "description"],
                           descending=False, nulls_last=True)
    listing = (unit_disciplines(su_wp)
               .where(F.col("discipline_code").isNotNull())
               .select("discipline_code", "fak_id", "title"))
    by_code = first_per_key(listing, ["discipline_code"], ["fak_id", "title"], descending=False, nulls_last=True)
    state_ids = states.select(F.col("id").alias("wp_status"), F.col("cop_state").alias("status"))
    return (picked.join(by_code, "discipline_code", "left")
                  .join(state_ids, "status", "left")
                  .select("wp_id", "update_ts", "discipline_code",
                          F.col("title").alias("wp_title"), "wp_status",
                          F.col("fak_id").alias("unit_id"),
                          F.col("description").alias("wp_description")))


def discipline_editors(su_wp: DataFrame, daily: DataFrame) -> DataFrame:
    """Editor links of disciplines present in ``daily``, stamped with the
    discipline's latest ``update_ts``."""
    pairs = (editor_links(su_wp).select("wp_id", "editor_id")
             .where(F.col("wp_id").isNotNull() & F.col("editor_id").isNotNull())
             .distinct())
    latest = daily.groupBy("wp_id").agg(F.max("update_ts").alias("update_ts"))
    return pairs.join(latest, "wp_id").select("wp_id", "editor_id", "update_ts")


def plan_disciplines(work_programs: DataFrame) -> DataFrame:
    """Bridge of (discipline, registry plan) pairs listed together in a row
    of the latest load."""
    latest = latest_load(work_programs)
    return (latest
            .select(F.explode(parse_array("academic_plan_in_field_of_study", PLAN_LINK_ELEMENT)).alias("_l"),
                    parse_array("wp_in_academic_plan", "struct<id:string>").alias("_d"))
            .select(as_bigint("_l.ap_isu_id").alias("up_id"), F.explode("_d").alias("_e"))
            .select(as_bigint("_e.id").alias("wp_id"), "up_id")
            .where(F.col("wp_id").isNotNull() & F.col("up_id").isNotNull())
            .distinct())


# ---------------------------------------------------------------- catalogue

def markup_counts(wp_markup: DataFrame) -> DataFrame:
    """Markup rows with the number of prerequisites and outcomes (NULL when
    the value is not an array)."""
    return wp_markup.select("id", "discipline_code", "title",
                            F.json_array_length("prerequisites").alias("prerequisites_count"),
                            F.json_array_length("outcomes").alias("outcomes_count"))


def dim_plans(up_description: DataFrame) -> DataFrame:
    """Typed plan catalogue with integer admission year and level."""
    return up_description.select(
        "id", "edu_program_name", as_int("selection_year").alias("selection_year"),
        "direction_code", as_bigint("faculty_id").alias("faculty_id"), "training_period",
        decode("training_period", LEVEL_BY_PERIOD, None).alias("level"))


def dim_directions(up_description: DataFrame) -> DataFrame:
    """Fields of study, one per direction code, with the least name."""
    dirs = (up_description.where(F.col("direction_code").isNotNull())
            .groupBy("direction_code").agg(F.min("direction_name").alias("direction_name")))
    # The catalogue grows with the registry, so it is numbered range by range.
    return assign_keys(dirs, ["direction_code"], distributed=True)


def dim_levels(up_description: DataFrame) -> DataFrame:
    """Education levels by training period (NULL is one value)."""
    periods = up_description.select("training_period").distinct()
    labelled = periods.select("training_period",
                              decode("training_period", LEVEL_BY_PERIOD, "unknown").alias("level"))
    return assign_keys(labelled, ["training_period"])


def dim_online_courses(courses: DataFrame) -> DataFrame:
    """One row per online course and linked discipline code, with the institution title.

    A course without topics gives one row with a NULL code.
    """
    topics = F.from_json("topic_with_online_course", "array<struct<discipline:struct<discipline_code:string>>>")
    return (courses.select(F.col("id").alias("course_id"), "title",
                           F.get_json_object("institution", "$.title").alias("institution_title"),
                           F.explode_outer(topics).alias("_t"))
            .select("course_id", "title", "institution_title",
                    F.col("_t.discipline.discipline_code").alias("discipline_code"))
            .distinct())
