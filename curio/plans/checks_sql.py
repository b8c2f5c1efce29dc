"""Reference SQL (DuckDB dialect) for the data-quality reports and history jobs.

Each constant states what the Spark job of the same name returns, over the
staging tables registered as views under their own names.
"""

from curio.plans.detail_sql import (DIM_EDITORS_CTE, DIM_STATES_CTE, DIM_UNITS_CTE, DISCIPLINE_DAILY_CTE,
                                    DISCIPLINE_EDITORS_CTE, DISCIPLINE_ELEMENTS_CTE, PLAN_DAILY_CTE,
                                    UNIT_DISCIPLINES_CTE)

_DETAIL = (f"WITH {DISCIPLINE_ELEMENTS_CTE.strip()},\n{DIM_STATES_CTE.strip()},\n{UNIT_DISCIPLINES_CTE.strip()},\n"
           f"{DISCIPLINE_DAILY_CTE.strip()},\n{DISCIPLINE_EDITORS_CTE.strip()},\n{DIM_EDITORS_CTE.strip()},\n"
           f"{DIM_UNITS_CTE.strip()}\n")


def _dupes(table: str, cols: list[str], name: str, primary: bool) -> str:
    key = " || ',' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    sql = (f"SELECT '{name}' AS check_name, '[' || {key} || ']' AS key_value, count(*) AS rows "
           f"FROM {table} WHERE {not_null} GROUP BY {', '.join(cols)} HAVING count(*) > 1")
    if primary:
        sql += (f"\nUNION ALL SELECT '{name}', NULL, count(*) FROM {table} WHERE {any_null} "
                "HAVING count(*) > 0")
    return sql


KEY_VIOLATIONS_SQL = _DETAIL + "\nUNION ALL\n".join([
    _dupes("up_description", ["id"], "up_description.id unique", False),
    _dupes("wp_markup", ["id"], "wp_markup.id unique", False),
    _dupes("evaluation_tools", ["id"], "evaluation_tools.id unique", False),
    _dupes("dim_editors", ["id"], "dim_editors.id primary", True),
    _dupes("discipline_editors", ["wp_id", "editor_id"], "discipline_editors.wp_id,editor_id primary", True),
    _dupes("discipline_daily", ["wp_id", "update_ts"], "discipline_daily.wp_id,update_ts primary", True),
])


def _orphans(child: str, ckey: str, parent: str, pkey: str, name: str) -> str:
    return (f"SELECT '{name}' AS check_name, {ckey} AS key_value, count(*) AS rows FROM {child} "
            f"WHERE {ckey} IS NOT NULL AND {ckey} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL) "
            f"GROUP BY {ckey}")


ORPHAN_REFERENCES_SQL = _DETAIL + "\nUNION ALL\n".join([
    _orphans("up_detail", "ap_isu_id", "up_description", "id", "up_detail.ap_isu_id -> up_description.id"),
    _orphans("disc_by_year", "ap_isu_id", "up_description", "id", "disc_by_year.ap_isu_id -> up_description.id"),
    _orphans("evaluation_tools", "wp_id", "discipline_daily", "wp_id",
             "evaluation_tools.wp_id -> discipline_daily.wp_id"),
    _orphans("discipline_editors", "editor_id", "dim_editors", "id", "discipline_editors.editor_id -> dim_editors.id"),
    _orphans("discipline_daily", "unit_id", "dim_units", "id", "discipline_daily.unit_id -> dim_units.id"),
])


def _width(table: str, col: str, n: int, name: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST({col} AS VARCHAR) AS value, count(*) AS rows FROM {table} "
            f"WHERE {col} IS NOT NULL AND length({col}) > {n} GROUP BY {col}")


def _castable(table: str, col: str, name: str) -> str:
    return (f"SELECT '{name}' AS check_name, {col} AS value, count(*) AS rows FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} <> '' AND TRY_CAST({col} AS INTEGER) IS NULL GROUP BY {col}")


TYPE_VIOLATIONS_SQL = f"WITH {UNIT_DISCIPLINES_CTE.strip()}\n" + "\nUNION ALL\n".join(
    [_width("editor_links", c, n, f"su_wp.editors.{c} width {n}")
     for c, n in (("isu_number", 6), ("username", 50), ("first_name", 50), ("last_name", 50), ("email", 50))]
    + [_width("wp_detail", c, n, f"wp_detail.{c} width {n}")
       for c, n in (("expertise_status", 3), ("discipline_code", 20), ("structural_unit", 100))]
    + [_width("up_detail", "on_check", 20, "up_detail.on_check width 20")]
    + [_castable("up_description", c, f"up_description.{c} integer") for c in ("faculty_id", "selection_year")])

DUPLICATE_FETCHES_SQL = """
SELECT id, day, fetches, distinct_bodies, fetches - distinct_rows AS exact_repeats FROM (
  SELECT id, CAST(update_ts AS DATE) AS day, count(*) AS fetches,
         count(DISTINCT (ap_isu_id, on_check, laboriousness, academic_plan_in_field_of_study)) AS distinct_bodies,
         count(DISTINCT (ap_isu_id, on_check, laboriousness, academic_plan_in_field_of_study, update_ts))
           AS distinct_rows
  FROM up_detail GROUP BY id, CAST(update_ts AS DATE)) t
WHERE fetches > 1""".strip()

HEAVY_HITTER_PLANS_SQL = """
SELECT ap_isu_id, count(*) AS est_rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM up_detail) AS share
FROM up_detail GROUP BY ap_isu_id
HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM up_detail) >= 0.01""".strip()

PLAN_STATUS_HISTORY_SQL = f"""WITH {PLAN_DAILY_CTE.strip()},
marked AS (
  SELECT *, row_number() OVER w = 1
            OR on_check IS DISTINCT FROM lag(on_check) OVER w
            OR laboriousness IS DISTINCT FROM lag(laboriousness) OVER w AS start
  FROM plan_daily WINDOW w AS (PARTITION BY app_isu_id ORDER BY update_ts)
), starts AS (SELECT * FROM marked WHERE start)
SELECT app_isu_id, update_ts AS valid_from,
       coalesce(lead(update_ts) OVER (PARTITION BY app_isu_id ORDER BY update_ts),
                TIMESTAMP '2999-12-31 00:00:00') AS valid_to,
       lead(update_ts) OVER (PARTITION BY app_isu_id ORDER BY update_ts) IS NULL AS is_current,
       on_check, laboriousness
FROM starts"""

DISCIPLINE_STATUS_HISTORY_SQL = (f"WITH {DISCIPLINE_ELEMENTS_CTE.strip()},\n{DIM_STATES_CTE.strip()},\n"
                                 f"{UNIT_DISCIPLINES_CTE.strip()},\n{DISCIPLINE_DAILY_CTE.strip()},\n" + """
marked AS (
  SELECT *, row_number() OVER w = 1
            OR wp_status IS DISTINCT FROM lag(wp_status) OVER w
            OR wp_description IS DISTINCT FROM lag(wp_description) OVER w AS start
  FROM discipline_daily WINDOW w AS (PARTITION BY wp_id ORDER BY update_ts)
), starts AS (SELECT * FROM marked WHERE start)
SELECT wp_id, update_ts AS valid_from,
       coalesce(lead(update_ts) OVER (PARTITION BY wp_id ORDER BY update_ts),
                TIMESTAMP '2999-12-31 00:00:00') AS valid_to,
       lead(update_ts) OVER (PARTITION BY wp_id ORDER BY update_ts) IS NULL AS is_current,
       wp_status, wp_description
FROM starts""")

REGISTRY_PLAN_LATEST_SQL = """
SELECT id, count(*) AS versions,
       CASE WHEN count(*) = 1 THEN min(total_intensity) END AS total_intensity,
       CASE WHEN count(*) = 1 THEN min(disciplines_blocks) END AS disciplines_blocks
FROM (SELECT DISTINCT * FROM up_isu) v GROUP BY id""".strip()


FETCHES_BY_YEAR_STATUS_SQL = """
SELECT year, on_check, count(*) AS fetches, count(DISTINCT ap_isu_id) AS plans FROM (
  SELECT CASE WHEN json_valid(academic_plan_in_field_of_study)
               AND json_type(academic_plan_in_field_of_study) = 'ARRAY'
              THEN TRY_CAST(json_extract_string(academic_plan_in_field_of_study, '$[0].year') AS INTEGER) END AS year,
         on_check, ap_isu_id
  FROM up_detail) t
GROUP BY year, on_check""".strip()
