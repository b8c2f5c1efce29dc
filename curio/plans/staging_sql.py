"""Reference SQL (DuckDB dialect) for staging loaders and input checks.

Each constant states what the Spark job of the same name returns, over the
staging tables registered as views under their own names.  Loaders whose
output keeps JSON text have no statement here: JSON text is compared by
value in the tests instead.
"""

from curio.schemas import DESCRIPTION_KEYS, UP_DESCRIPTION_COLUMNS

QUARANTINE_BAD_PAGES_SQL = """
SELECT response_id, endpoint, page, request_key, reason FROM (
  SELECT *,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'status'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN endpoint IN ('practice', 'online_courses', 'evaluation_tools')
                   AND coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'no_results'
              WHEN endpoint = 'registry'
                   AND NOT (coalesce(json_type(body, '$.result'), '') = 'VARCHAR'
                            AND coalesce(json_valid(json_extract_string(body, '$.result')), false)) THEN 'no_result'
              WHEN endpoint = 'markup' AND json_type(body) <> 'ARRAY' THEN 'not_array'
         END AS reason
  FROM api_responses) t
WHERE reason IS NOT NULL""".strip()

_KEYS = "[" + ", ".join(f"'{k}'" for k in sorted(DESCRIPTION_KEYS)) + "]"

DESCRIPTION_VERDICTS_CTE = f"""
verdicts AS (
  SELECT path, content, modified_at,
         CASE WHEN NOT suffix(path, '.json') THEN 'skipped'
              WHEN NOT json_valid(content) THEN 'malformed'
              WHEN json_type(content) <> 'OBJECT' THEN 'malformed'
              WHEN json_extract_string(content, '$.id') IS NULL THEN 'no_id'
              WHEN len(list_filter({_KEYS}, lambda k: NOT list_contains(json_keys(content), k))) > 0 THEN 'incomplete'
              ELSE 'ok' END AS verdict
  FROM description_files
)"""

VALIDATE_DESCRIPTION_FILES_SQL = f"""WITH {DESCRIPTION_VERDICTS_CTE.strip()}
SELECT path, modified_at, verdict,
       CASE WHEN verdict = 'incomplete'
            THEN list_filter({_KEYS}, lambda k: NOT list_contains(json_keys(content), k))
            ELSE []::VARCHAR[] END AS missing
FROM verdicts"""


def _field(name: str) -> str:
    if name == "id":
        return "TRY_CAST(json_extract_string(content, '$.id') AS BIGINT) AS id"
    if name == "military_department":
        return "TRY_CAST(json_extract_string(content, '$.military_department') AS BOOLEAN) AS military_department"
    return f"json_extract_string(content, '$.{name}') AS {name}"


_COLS = ", ".join(UP_DESCRIPTION_COLUMNS)

LOAD_PLAN_DESCRIPTIONS_SQL = f"""WITH {DESCRIPTION_VERDICTS_CTE.strip()},
accepted AS (
  SELECT {", ".join(_field(c) for c in UP_DESCRIPTION_COLUMNS)}, modified_at, path
  FROM verdicts WHERE verdict = 'ok'
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, path DESC) AS rn
    FROM accepted WHERE id IS NOT NULL) w
  WHERE rn = 1
)
SELECT {_COLS} FROM up_description WHERE id NOT IN (SELECT id FROM winners)
UNION ALL
SELECT {_COLS} FROM winners"""

DIM_ONLINE_COURSES_SQL = """
WITH records AS (
  SELECT r.value AS record
  FROM api_responses a, json_each(json_extract(a.body, '$.results')) r
  WHERE a.endpoint = 'online_courses' AND a.http_status = 200 AND json_valid(a.body)
    AND coalesce(json_type(a.body, '$.results'), '') = 'ARRAY'
),
courses AS (
  SELECT TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS course_id,
         json_extract_string(record, '$.title') AS title,
         json_extract_string(record, '$.institution.title') AS institution_title,
         json_extract(record, '$.topic_with_online_course') AS topics
  FROM records
)
SELECT DISTINCT c.course_id, c.title, c.institution_title,
       json_extract_string(t.value, '$.discipline.discipline_code') AS discipline_code
FROM courses c
LEFT JOIN LATERAL (SELECT value FROM json_each(CASE WHEN json_type(c.topics) = 'ARRAY' THEN c.topics END)) t
  ON true""".strip()
