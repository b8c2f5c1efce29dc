"""Reference SQL (DuckDB dialect) for the worklists.

Each constant states what the Spark job of the same name returns, over the
staging tables registered as views under their own names.
"""

from curio.plans.detail_sql import (DIM_STATES_CTE, DISCIPLINE_DAILY_CTE, DISCIPLINE_ELEMENTS_CTE,
                                    LATEST_LOAD_CTE, UNIT_DISCIPLINES_CTE)

_LINKS = f"""WITH {LATEST_LOAD_CTE.strip()},
links AS (
  SELECT w.id, json_extract_string(l.value, '$.ap_isu_id') AS ap_isu_id
  FROM latest_load w,
       json_each(CASE WHEN json_valid(w.academic_plan_in_field_of_study)
                       AND json_type(w.academic_plan_in_field_of_study) = 'ARRAY'
                      THEN w.academic_plan_in_field_of_study END) l
)
"""

ACTIVE_PLAN_IDS_SQL = _LINKS + """SELECT id FROM links
WHERE id < 7256 AND ap_isu_id IN (
  SELECT CAST(id AS VARCHAR) FROM up_description
  WHERE (training_period = '2' AND selection_year > '2020')
     OR (training_period = '4' AND selection_year > '2018'))"""

RECENT_PLAN_IDS_SQL = f"WITH {LATEST_LOAD_CTE.strip()}\nSELECT id FROM latest_load WHERE id > 7220"

REGISTRY_PLAN_IDS_SQL = _LINKS + ("SELECT TRY_CAST(ap_isu_id AS BIGINT) AS ap_isu_id FROM links "
                                  "WHERE TRY_CAST(ap_isu_id AS BIGINT) IS NOT NULL")

_LATEST_ELEMENTS = DISCIPLINE_ELEMENTS_CTE.replace("FROM work_programs w", "FROM latest_load w")

DISCIPLINE_IDS_SQL = (f"WITH {LATEST_LOAD_CTE.strip()},\n{_LATEST_ELEMENTS.strip()}\n"
                      "SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id FROM discipline_elements "
                      "WHERE TRY_CAST(id AS BIGINT) IS NOT NULL")

NEW_DISCIPLINE_CODES_SQL = (f"WITH {LATEST_LOAD_CTE.strip()},\n{_LATEST_ELEMENTS.strip()}\n"
                            "SELECT DISTINCT discipline_code FROM discipline_elements "
                            "WHERE discipline_code IS NOT NULL AND ("
                            "(SELECT max(discipline_code) FROM wp_markup) IS NULL OR "
                            "discipline_code > CAST((SELECT max(discipline_code) FROM wp_markup) AS VARCHAR))")

YEAR_DISCIPLINE_CODES_SQL = """
SELECT DISTINCT json_extract_string(work_programs, '$.discipline_code') AS discipline_code
FROM disc_by_year
WHERE json_valid(work_programs) AND json_type(work_programs) = 'OBJECT'
  AND json_extract_string(work_programs, '$.discipline_code') IS NOT NULL""".strip()

INCOMPLETE_MARKUP_SQL = (f"WITH {LATEST_LOAD_CTE.strip()},\n{DISCIPLINE_ELEMENTS_CTE.strip()},\n"
                         f"{DIM_STATES_CTE.strip()},\n{UNIT_DISCIPLINES_CTE.strip()},\n"
                         f"{DISCIPLINE_DAILY_CTE.strip()},\n" + """
bridge AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(d.value, '$.id') AS BIGINT) AS wp_id,
         TRY_CAST(json_extract_string(l.value, '$.ap_isu_id') AS BIGINT) AS up_id
  FROM latest_load w,
       json_each(CASE WHEN json_valid(w.academic_plan_in_field_of_study)
                       AND json_type(w.academic_plan_in_field_of_study) = 'ARRAY'
                      THEN w.academic_plan_in_field_of_study END) l,
       json_each(CASE WHEN json_valid(w.wp_in_academic_plan) AND json_type(w.wp_in_academic_plan) = 'ARRAY'
                      THEN w.wp_in_academic_plan END) d
)
SELECT DISTINCT m.discipline_code
FROM wp_markup m
WHERE (coalesce((json_valid(m.prerequisites) AND json_type(m.prerequisites) = 'ARRAY'
                 AND json_array_length(m.prerequisites) = 0), false)
       OR coalesce((json_valid(m.outcomes) AND json_type(m.outcomes) = 'ARRAY'
                    AND json_array_length(m.outcomes) = 0), false))
  AND m.discipline_code IS NOT NULL
  AND m.id IN (SELECT b.wp_id FROM bridge b JOIN up_description u ON u.id = b.up_id
               WHERE u.selection_year > '2018')
  AND m.id NOT IN (SELECT d.wp_id FROM discipline_daily d JOIN dim_states s ON s.id = d.wp_status
                   WHERE s.cop_state = 'AR')""")
