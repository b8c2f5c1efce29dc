"""Reference SQL (DuckDB dialect) for the detail-layer jobs.

Each constant states, over the staging tables registered as views under
their own names, what the job of the same name returns.  The tests compare
the Spark jobs with these statements; they are written without the Spark
code's helpers so that each side checks the other.
"""

# Discipline elements of work_programs rows holding a JSON array.
DISCIPLINE_ELEMENTS_CTE = """
discipline_elements AS (
  SELECT w.id AS plan_id, w.valid_from,
         json_extract_string(e.value, '$.id') AS id,
         json_extract_string(e.value, '$.discipline_code') AS discipline_code,
         json_extract_string(e.value, '$.description') AS description,
         json_extract_string(e.value, '$.status') AS status
  FROM work_programs w,
       json_each(CASE WHEN json_valid(w.wp_in_academic_plan)
                       AND json_type(w.wp_in_academic_plan) = 'ARRAY'
                      THEN w.wp_in_academic_plan END) e
)"""

DIM_STATES_CTE = """
dim_states AS (
  SELECT CAST(row_number() OVER (ORDER BY cop_state ASC NULLS LAST) AS INTEGER) AS id,
         cop_state,
         CASE cop_state WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив'
                        WHEN 'EX' THEN 'на экспертизе' WHEN 'RE' THEN 'на доработке'
                        ELSE 'в работе' END AS state_name
  FROM (SELECT DISTINCT status AS cop_state FROM discipline_elements) s
)"""

UNIT_DISCIPLINES_CTE = """
unit_disciplines AS (
  SELECT fak_id, fak_title,
         TRY_CAST(json_extract_string(wp_list, '$.id') AS BIGINT) AS wp_id,
         json_extract_string(wp_list, '$.title') AS title,
         json_extract_string(wp_list, '$.discipline_code') AS discipline_code,
         CASE WHEN json_valid(wp_list) AND json_type(wp_list) = 'OBJECT'
              THEN json_extract(wp_list, '$.editors') END AS editors
  FROM su_wp
  WHERE json_valid(wp_list) AND json_type(wp_list) = 'OBJECT'
),
editor_links AS (
  SELECT u.wp_id,
         TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) AS editor_id,
         json_extract_string(e.value, '$.username') AS username,
         json_extract_string(e.value, '$.first_name') AS first_name,
         json_extract_string(e.value, '$.last_name') AS last_name,
         json_extract_string(e.value, '$.email') AS email,
         json_extract_string(e.value, '$.isu_number') AS isu_number
  FROM unit_disciplines u,
       json_each(CASE WHEN json_type(u.editors) = 'ARRAY' THEN u.editors END) e
)"""

DIM_EDITORS_CTE = """
dim_editors AS (
  SELECT id, username, first_name, last_name, email, isu_number FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY email DESC NULLS LAST, username DESC NULLS LAST,
                                 first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                                 isu_number DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT editor_id AS id, username, first_name, last_name, email, isu_number
          FROM editor_links WHERE editor_id IS NOT NULL) t
  ) r WHERE rn = 1
)"""

DIM_UNITS_CTE = """
dim_units AS (
  SELECT u.fak_id AS id, u.unit_title, f.faculty_id
  FROM (SELECT fak_id, min(fak_title) AS unit_title FROM su_wp WHERE fak_id IS NOT NULL GROUP BY fak_id) u
  LEFT JOIN (SELECT faculty_name, min(TRY_CAST(faculty_id AS BIGINT)) AS faculty_id
             FROM up_description
             WHERE TRY_CAST(faculty_id AS BIGINT) IS NOT NULL AND faculty_name IS NOT NULL
             GROUP BY faculty_name) f
    ON f.faculty_name = u.unit_title
)"""

DISCIPLINE_DAILY_CTE = """
discipline_daily AS (
  SELECT p.wp_id, p.update_ts, p.discipline_code, c.title AS wp_title, s.id AS wp_status,
         c.fak_id AS unit_id, p.description AS wp_description
  FROM (
    SELECT * FROM (
      SELECT TRY_CAST(id AS BIGINT) AS wp_id, CAST(CAST(valid_from AS DATE) AS TIMESTAMP) AS update_ts,
             status, discipline_code, description,
             row_number() OVER (PARTITION BY TRY_CAST(id AS BIGINT), CAST(valid_from AS DATE)
                                ORDER BY status ASC NULLS LAST, discipline_code ASC NULLS LAST,
                                         description ASC NULLS LAST) AS rn
      FROM discipline_elements WHERE TRY_CAST(id AS BIGINT) IS NOT NULL
    ) x WHERE rn = 1
  ) p
  LEFT JOIN (
    SELECT discipline_code, fak_id, title FROM (
      SELECT discipline_code, fak_id, title,
             row_number() OVER (PARTITION BY discipline_code ORDER BY fak_id ASC NULLS LAST,
                                title ASC NULLS LAST) AS rn
      FROM unit_disciplines WHERE discipline_code IS NOT NULL
    ) y WHERE rn = 1
  ) c ON c.discipline_code = p.discipline_code
  LEFT JOIN dim_states s ON s.cop_state = p.status
)"""

DISCIPLINE_EDITORS_CTE = """
discipline_editors AS (
  SELECT l.wp_id, l.editor_id, d.update_ts
  FROM (SELECT DISTINCT wp_id, editor_id FROM editor_links
        WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL) l
  JOIN (SELECT wp_id, max(update_ts) AS update_ts FROM discipline_daily GROUP BY wp_id) d
    ON d.wp_id = l.wp_id
)"""

PLAN_DAILY_CTE = """
plan_daily AS (
  SELECT f.ap_isu_id AS app_isu_id, f.day, f.on_check, f.laboriousness,
         TRY_CAST(json_extract_string(f.a, '$[0].year') AS INTEGER) AS year,
         json_extract_string(f.a, '$[0].qualification') AS qualification,
         f.update_ts,
         coalesce(json_extract_string(f.a, '$[0].structural_unit.title'), p.fallback) AS unit
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY ap_isu_id, day
             ORDER BY update_ts DESC, id ASC, on_check DESC NULLS LAST, laboriousness DESC NULLS LAST,
                      TRY_CAST(json_extract_string(a, '$[0].year') AS INTEGER) DESC NULLS LAST,
                      json_extract_string(a, '$[0].qualification') DESC NULLS LAST,
                      json_extract_string(a, '$[0].title') DESC NULLS LAST,
                      json_extract_string(a, '$[0].structural_unit.title') DESC NULLS LAST) AS rn
    FROM (SELECT id, ap_isu_id, on_check, laboriousness, update_ts, CAST(update_ts AS DATE) AS day,
                 academic_plan_in_field_of_study AS a
          FROM up_detail
          WHERE ap_isu_id IS NOT NULL
            AND CASE WHEN json_valid(academic_plan_in_field_of_study)
                      AND json_type(academic_plan_in_field_of_study) = 'ARRAY'
                     THEN json_array_length(academic_plan_in_field_of_study) > 0 ELSE false END) t
  ) f
  LEFT JOIN (SELECT edu_program_name, min(faculty_name) AS fallback FROM up_description
             WHERE faculty_name IS NOT NULL GROUP BY edu_program_name) p
    ON p.edu_program_name = json_extract_string(f.a, '$[0].title')
  WHERE f.rn = 1
)"""

LATEST_LOAD_CTE = """
latest_load AS (
  SELECT * FROM work_programs
  WHERE CAST(valid_from AS DATE) = (SELECT max(CAST(valid_from AS DATE)) FROM work_programs)
)"""

PLAN_DAILY_SQL = f"WITH {PLAN_DAILY_CTE.strip()}\nSELECT * FROM plan_daily"

DIM_STATES_SQL = f"WITH {DISCIPLINE_ELEMENTS_CTE.strip()},\n{DIM_STATES_CTE.strip()}\nSELECT * FROM dim_states"

DIM_EDITORS_SQL = (f"WITH {UNIT_DISCIPLINES_CTE.strip()},\n{DIM_EDITORS_CTE.strip()}\n"
                   "SELECT * FROM dim_editors")

DIM_UNITS_SQL = f"WITH {DIM_UNITS_CTE.strip()}\nSELECT * FROM dim_units"

DISCIPLINE_DAILY_SQL = (f"WITH {DISCIPLINE_ELEMENTS_CTE.strip()},\n{DIM_STATES_CTE.strip()},\n"
                        f"{UNIT_DISCIPLINES_CTE.strip()},\n{DISCIPLINE_DAILY_CTE.strip()}\n"
                        "SELECT * FROM discipline_daily")

DISCIPLINE_EDITORS_SQL = (f"WITH {DISCIPLINE_ELEMENTS_CTE.strip()},\n{DIM_STATES_CTE.strip()},\n"
                          f"{UNIT_DISCIPLINES_CTE.strip()},\n{DISCIPLINE_DAILY_CTE.strip()},\n"
                          f"{DISCIPLINE_EDITORS_CTE.strip()}\nSELECT * FROM discipline_editors")

PLAN_DISCIPLINES_SQL = f"""WITH {LATEST_LOAD_CTE.strip()}
SELECT DISTINCT TRY_CAST(json_extract_string(d.value, '$.id') AS BIGINT) AS wp_id,
       TRY_CAST(json_extract_string(l.value, '$.ap_isu_id') AS BIGINT) AS up_id
FROM latest_load w,
     json_each(CASE WHEN json_valid(w.academic_plan_in_field_of_study)
                     AND json_type(w.academic_plan_in_field_of_study) = 'ARRAY'
                    THEN w.academic_plan_in_field_of_study END) l,
     json_each(CASE WHEN json_valid(w.wp_in_academic_plan) AND json_type(w.wp_in_academic_plan) = 'ARRAY'
                    THEN w.wp_in_academic_plan END) d
WHERE TRY_CAST(json_extract_string(d.value, '$.id') AS BIGINT) IS NOT NULL
  AND TRY_CAST(json_extract_string(l.value, '$.ap_isu_id') AS BIGINT) IS NOT NULL"""

MARKUP_COUNTS_SQL = """
SELECT id, discipline_code, title,
       CAST(CASE WHEN json_valid(prerequisites) AND json_type(prerequisites) = 'ARRAY'
                 THEN json_array_length(prerequisites) END AS INTEGER) AS prerequisites_count,
       CAST(CASE WHEN json_valid(outcomes) AND json_type(outcomes) = 'ARRAY'
                 THEN json_array_length(outcomes) END AS INTEGER) AS outcomes_count
FROM wp_markup""".strip()

LEVEL_CASE = ("CASE training_period WHEN '4' THEN 'bachelor' WHEN '2' THEN 'master' "
              "WHEN '5.5' THEN 'specialist' WHEN '6' THEN 'specialist' ELSE {default} END")

DIM_PLANS_SQL = f"""
SELECT id, edu_program_name, TRY_CAST(selection_year AS INTEGER) AS selection_year, direction_code,
       TRY_CAST(faculty_id AS BIGINT) AS faculty_id, training_period,
       {LEVEL_CASE.format(default='NULL')} AS level
FROM up_description""".strip()

DIM_DIRECTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY direction_code) AS INTEGER) AS id, direction_code, direction_name
FROM (SELECT direction_code, min(direction_name) AS direction_name FROM up_description
      WHERE direction_code IS NOT NULL GROUP BY direction_code) d""".strip()

DIM_LEVELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY training_period ASC NULLS LAST) AS INTEGER) AS id, training_period,
       {LEVEL_CASE.format(default="'unknown'")} AS level
FROM (SELECT DISTINCT training_period FROM up_description) p""".strip()

EDITOR_CONFLICTS_SQL = (f"WITH {UNIT_DISCIPLINES_CTE.strip()}\n"
                        "SELECT id, count(*) AS variants FROM ("
                        "SELECT DISTINCT editor_id AS id, username, first_name, last_name, email, isu_number "
                        "FROM editor_links WHERE editor_id IS NOT NULL) t GROUP BY id HAVING count(*) > 1")
