"""A small hand-made warehouse: every plan, discipline and editor here is invented.

Nested values are serialised to JSON text as the staging tables store them.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

UP_DESCRIPTION_SCHEMA = (
    "id bigint, plan_type string, direction_id string, ns_id string, direction_code string, "
    "direction_name string, edu_program_id string, edu_program_name string, faculty_id string, "
    "faculty_name string, training_period string, university_partner string, up_country string, lang string, "
    "military_department boolean, total_intensity string, ognp_id string, ognp_name string, selection_year string")
UP_DETAIL_SCHEMA = ("id bigint, ap_isu_id bigint, on_check string, laboriousness bigint, "
                    "academic_plan_in_field_of_study string, update_ts timestamp_ntz")
SU_WP_SCHEMA = "fak_id bigint, fak_title string, wp_list string"
WORK_PROGRAMS_SCHEMA = ("id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, "
                        "update_ts timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def up_description(spark: SparkSession, rows) -> DataFrame:
    cols = ["id", "edu_program_name", "faculty_id", "faculty_name", "training_period", "selection_year"]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(c) for c in UP_DESCRIPTION_SCHEMA_COLUMNS))
    return spark.createDataFrame(full, UP_DESCRIPTION_SCHEMA)


UP_DESCRIPTION_SCHEMA_COLUMNS = [c.split()[0] for c in UP_DESCRIPTION_SCHEMA.split(", ")]


def up_detail(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(i, a, o, lab, None if arr is None else (arr if isinstance(arr, str) else json.dumps(arr)), ts(t))
         for i, a, o, lab, t, arr in rows], UP_DETAIL_SCHEMA)


def su_wp(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(f, t, json.dumps(w)) for f, t, w in rows], SU_WP_SCHEMA)


def work_programs(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(i, json.dumps(links), wp if isinstance(wp, str) else json.dumps(wp), None, ts(vf),
          ts("2999-12-31 00:00:00"), True) for i, vf, links, wp in rows], WORK_PROGRAMS_SCHEMA)


def worked_example(spark: SparkSession) -> dict[str, DataFrame]:
    """Three daily work_programs loads, nine plan fetches, three unit listings."""
    descriptions = up_description(spark, [
        (501, "Optics", "70", "Физика", "4", "2023"),
        (502, "Data", "80", "Computing", "2", "2020"),
    ])
    details = up_detail(spark, [
        (7301, 501, "in_work", 236, "2025-01-01 04:00:01",
         [{"year": 2023, "qualification": "bachelor", "title": "Optics"}]),
        (7301, 501, "verified", 240, "2025-01-02 04:00:01",
         [{"year": 2023, "qualification": "bachelor", "title": "Optics", "structural_unit": None}]),
        (7302, 502, "verified", 240, "2025-01-02 04:00:02",
         [{"year": "2024", "qualification": "master", "title": "Data", "structural_unit": {"title": "Robotics"}}]),
        (7303, 503, None, 300, "2025-01-02 04:00:03",
         [{"year": 2024, "qualification": "specialist", "title": "Other"}]),
        (7304, 504, "verified", 240, "2025-01-02 04:00:04",
         [{"year": 2023, "qualification": "bachelor", "title": "Optics"}]),
        (7305, 505, "verified", 120, "2025-01-01 04:00:05",
         [{"year": 2024, "qualification": "master", "title": "Data"}]),
        (7306, 506, "verified", 240, "2025-01-03 04:00:06",
         [{"year": 2018, "qualification": "bachelor", "title": "Optics"}]),
        (7307, None, "verified", 120, "2025-01-02 04:00:07",
         [{"year": 2024, "qualification": "master", "title": "Data"}]),
        (7308, 508, "verified", 120, "2025-01-02 04:00:08", []),
    ])
    units = su_wp(spark, [
        (1, "Физика", {"id": 10, "title": "Waves", "discipline_code": "100", "editors": [
            {"id": 2, "username": "bk", "first_name": "Bo", "last_name": "Kim", "email": None, "isu_number": None},
            {"id": 1, "username": "al", "first_name": "Ada", "last_name": "Lee", "email": "al@example.org",
             "isu_number": "111111"}]}),
        (2, "Computing", {"id": 11, "title": "Graphs", "discipline_code": "110", "editors": []}),
        (3, "Arts", {"id": 99, "title": "Drawing", "discipline_code": "120", "editors": [
            {"id": 1, "username": "al", "first_name": "Ada", "last_name": "Lee", "email": "al@example.org",
             "isu_number": "111111"}]}),
    ])
    programs = work_programs(spark, [
        (7001, "2024-12-28 01:00:00", [{"ap_isu_id": 501}], [
            {"id": 10, "discipline_code": "100", "status": "RE", "description": ""},
            {"id": 11, "discipline_code": "110", "status": "EX", "description": None},
            {"id": 13, "discipline_code": "130", "status": None, "description": "lost"}]),
        (7001, "2024-12-30 01:00:00", [{"ap_isu_id": 501}], [
            {"id": 10, "discipline_code": "100", "status": "AC", "description": "text"},
            {"id": 11, "discipline_code": "110", "status": "EX", "description": " "}]),
        (7002, "2024-12-30 01:00:05", [{"ap_isu_id": 502}], [
            {"id": 10, "discipline_code": "100", "status": "AC", "description": "text"},
            {"id": 12, "discipline_code": "120", "status": "AR", "description": None}]),
        (7001, "2025-01-02 01:00:00", [{"ap_isu_id": 501}], [
            {"id": 10, "discipline_code": "100", "status": "AC", "description": "text"},
            {"id": 11, "discipline_code": "110", "status": "AC", "description": "done"},
            {"id": 14, "discipline_code": "140", "status": "RE", "description": ""}]),
    ])
    return {"up_description": descriptions, "up_detail": details, "su_wp": units, "work_programs": programs}
