"""Schemas of staging tables and of the JSON documents they hold.

Leaves of JSON documents are declared as strings: numbers and quoted numbers
then read alike, and nested values read as strings keep their JSON text.
"""

# Disciplines of a plan, in work_programs.wp_in_academic_plan (the jobs parse
# only the fields they need, see ``curio.plans.detail.discipline_elements``).
DISCIPLINE_ELEMENT = "struct<id:string,discipline_code:string,title:string,description:string,status:string>"

# Registry plan links, in work_programs.academic_plan_in_field_of_study.
PLAN_LINK_ELEMENT = "struct<ap_isu_id:string>"

# One discipline of a unit with its editors, in su_wp.wp_list.
EDITOR = "struct<id:string,username:string,first_name:string,last_name:string,email:string,isu_number:string>"
UNIT_DISCIPLINE = f"struct<id:string,title:string,discipline_code:string,editors:array<{EDITOR}>>"

# Fields of study of a plan detail, in up_detail.academic_plan_in_field_of_study.
PLAN_DETAIL_ELEMENT = "struct<year:string,qualification:string,title:string,structural_unit:struct<title:string>>"

# Discipline reference in disc_by_year.work_programs.
YEAR_DISCIPLINE = "struct<id:string,title:string,discipline_code:string,academic_year:string>"

# Description keys a plan description file must carry (``id`` is separate),
# in up_description column order.
DESCRIPTION_KEYS = (
    "plan_type", "direction_id", "ns_id", "direction_code", "direction_name",
    "edu_program_id", "edu_program_name", "faculty_id", "faculty_name",
    "training_period", "university_partner", "up_country", "lang",
    "military_department", "total_intensity", "ognp_id", "ognp_name",
    "selection_year",
)

# up_description columns in table order.
UP_DESCRIPTION_COLUMNS = ("id",) + DESCRIPTION_KEYS

# Date used as the open end of validity intervals.
OPEN_END = "2999-12-31 00:00:00"

# Endpoints by body: pages {count, next, previous, results}, lists of records, and single records with an id.
PAGED_ENDPOINTS = ("practice", "online_courses", "evaluation_tools", "work_programs")
LIST_ENDPOINTS = ("markup", "units")
RECORD_ENDPOINTS = ("plan_detail", "wp_detail", "disc_by_year")
