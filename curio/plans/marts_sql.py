"""Reference SQL (DuckDB dialect) for the marts and the reports built on them.

Each constant states what the Spark job of the same name returns, over the
staging tables registered as views under their own names.
"""

from curio.plans.detail_sql import (DIM_EDITORS_CTE, DIM_STATES_CTE, DIM_UNITS_CTE, DISCIPLINE_DAILY_CTE,
                                    DISCIPLINE_EDITORS_CTE, DISCIPLINE_ELEMENTS_CTE, PLAN_DAILY_CTE,
                                    UNIT_DISCIPLINES_CTE)

MART_PLANS_CTE = """
mart_plans AS (
  SELECT app_isu_id, day,
         CASE WHEN on_check = 'verified' THEN 'одобрено' ELSE 'в работе' END AS on_check,
         laboriousness, year,
         CASE qualification WHEN 'master' THEN 'магистратура' WHEN 'bachelor' THEN 'бакалавриат'
                            WHEN 'specialist' THEN 'специалитет' ELSE qualification END AS qualification,
         update_ts, unit
  FROM plan_daily WHERE year IN (2023, 2024)
),
latest_plans AS (
  SELECT * FROM mart_plans WHERE day = (SELECT max(day) FROM mart_plans)
),
mart_plan_approval AS (
  SELECT app_isu_id, on_check AS status, qualification, year, unit, update_ts FROM latest_plans
),
mart_plan_credits AS (
  SELECT app_isu_id,
         CASE WHEN (laboriousness = 240 AND qualification = 'бакалавриат')
                OR (laboriousness = 120 AND qualification = 'магистратура')
              THEN 'Корректно' ELSE 'Некорректно' END AS laboriousness_status,
         qualification, year, unit, update_ts
  FROM latest_plans
)"""

_PLANS = f"WITH {PLAN_DAILY_CTE.strip()},\n{MART_PLANS_CTE.strip()}\n"

MART_PLANS_SQL = _PLANS + "SELECT * FROM mart_plans"
MART_PLAN_APPROVAL_SQL = _PLANS + "SELECT * FROM mart_plan_approval"
MART_PLAN_CREDITS_SQL = _PLANS + "SELECT * FROM mart_plan_credits"
PLAN_APPROVAL_COUNTS_SQL = _PLANS + "SELECT status, count(*) AS count FROM mart_plan_approval GROUP BY status"
PLAN_CREDIT_COUNTS_SQL = _PLANS + ("SELECT laboriousness_status, count(*) AS count FROM mart_plan_credits "
                                   "GROUP BY laboriousness_status")
PLAN_APPROVAL_BY_UNIT_SQL = _PLANS + """SELECT unit, qualification, year, count(*) AS plans,
       CAST(count(*) FILTER (WHERE status = 'одобрено') AS BIGINT) AS approved,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'одобрено') / count(*) AS approved_pct
FROM mart_plan_approval GROUP BY unit, qualification, year"""
CREDIT_MISMATCH_PLANS_SQL = _PLANS + """SELECT app_isu_id, qualification, year, unit, laboriousness,
       CAST(CASE qualification WHEN 'бакалавриат' THEN 240 WHEN 'магистратура' THEN 120 END AS INTEGER) AS expected
FROM latest_plans
WHERE NOT coalesce((laboriousness = 240 AND qualification = 'бакалавриат')
                   OR (laboriousness = 120 AND qualification = 'магистратура'), false)"""
STALE_PLANS_SQL = _PLANS + """SELECT app_isu_id, last_day,
       CAST(date_diff('day', last_day, (SELECT max(day) FROM mart_plans)) AS INTEGER) AS days_behind, on_check
FROM (SELECT app_isu_id, day AS last_day, on_check,
             row_number() OVER (PARTITION BY app_isu_id ORDER BY day DESC) AS rn FROM mart_plans) t
WHERE rn = 1 AND last_day < (SELECT max(day) FROM mart_plans)"""

MART_DISCIPLINE_STATUS_CTE = """
mart_discipline_status AS (
  SELECT d.wp_id, d.update_ts, s.state_name, d.wp_description,
         coalesce(e.editor, 'неизвестно') AS editor, u.unit_title AS unit
  FROM discipline_daily d
  JOIN dim_states s ON s.id = d.wp_status
  LEFT JOIN (
    SELECT l.wp_id,
           string_agg(coalesce(x.first_name, '') || ' ' || coalesce(x.last_name, '') || ' ('
                      || coalesce(x.isu_number, '') || ')', ', ' ORDER BY l.editor_id) AS editor
    FROM discipline_editors l JOIN dim_editors x ON x.id = l.editor_id
    GROUP BY l.wp_id
  ) e ON e.wp_id = d.wp_id
  LEFT JOIN dim_units u ON u.id = d.unit_id
)"""

_DISCIPLINES = (f"WITH {DISCIPLINE_ELEMENTS_CTE.strip()},\n{DIM_STATES_CTE.strip()},\n"
                f"{UNIT_DISCIPLINES_CTE.strip()},\n{DISCIPLINE_DAILY_CTE.strip()},\n"
                f"{DISCIPLINE_EDITORS_CTE.strip()},\n{DIM_EDITORS_CTE.strip()},\n{DIM_UNITS_CTE.strip()},\n"
                f"{MART_DISCIPLINE_STATUS_CTE.strip()}\n")

MART_DISCIPLINE_STATUS_SQL = _DISCIPLINES + "SELECT * FROM mart_discipline_status"


def _trend_sql(flag: str, name: str) -> str:
    return _DISCIPLINES + f""", periods AS (
  SELECT wp_id, update_ts, CAST({flag} AS INTEGER) AS f, g.grain,
         CASE g.grain WHEN 'day' THEN strftime(update_ts, '%Y-%m-%d')
                      WHEN 'week' THEN strftime(update_ts, '%G-%V')
                      WHEN 'month' THEN strftime(update_ts, '%Y-%m')
                      ELSE strftime(update_ts, '%Y') END AS period
  FROM mart_discipline_status,
       (VALUES ('day'), ('week'), ('month'), ('year')) g(grain)
), kept AS (
  SELECT * FROM periods WHERE grain IN ('day', 'week')
  UNION ALL
  SELECT wp_id, update_ts, f, grain, period FROM (
    SELECT *, row_number() OVER (PARTITION BY grain, period, wp_id ORDER BY update_ts DESC) AS rn
    FROM periods WHERE grain IN ('month', 'year')) n
  WHERE rn = 1
)
SELECT grain, period, count(*) AS total, CAST(sum(f) AS BIGINT) AS {name},
       100.0::DOUBLE * sum(f) / count(*) AS share_pct
FROM kept GROUP BY grain, period"""


ANNOTATION_TREND_SQL = _trend_sql("wp_description IS NOT NULL AND wp_description <> ''", "filled")
APPROVAL_TREND_SQL = _trend_sql("coalesce(state_name = 'одобрено', false)", "approved")

def _metrics_sql(dim: str) -> str:
    return _DISCIPLINES + f""", latest AS (
  SELECT * FROM mart_discipline_status
  WHERE CAST(update_ts AS DATE) = (SELECT max(CAST(update_ts AS DATE)) FROM mart_discipline_status)
), per AS (
  SELECT {dim}, wp_id,
         max(CASE WHEN wp_description IS NOT NULL AND wp_description <> '' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN state_name = 'одобрено' THEN 1 ELSE 0 END) AS p
  FROM latest GROUP BY {dim}, wp_id
)
SELECT {dim}, count(*) AS disciplines, CAST(sum(a) AS BIGINT) AS annotated, CAST(sum(p) AS BIGINT) AS approved,
       100.0::DOUBLE * sum(a) / count(*) AS annotated_pct, 100.0::DOUBLE * sum(p) / count(*) AS approved_pct
FROM per GROUP BY {dim}"""


METRICS_BY_SLICE_SQL = _metrics_sql("unit")


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) q) AS row_count"


def _refresh_sql() -> str:
    from curio.plans import detail_sql
    parts = {
        "dim_editors": detail_sql.DIM_EDITORS_SQL, "dim_states": detail_sql.DIM_STATES_SQL,
        "dim_units": detail_sql.DIM_UNITS_SQL, "plan_daily": detail_sql.PLAN_DAILY_SQL,
        "discipline_daily": detail_sql.DISCIPLINE_DAILY_SQL, "discipline_editors": detail_sql.DISCIPLINE_EDITORS_SQL,
        "mart_plans": MART_PLANS_SQL, "mart_plan_approval": MART_PLAN_APPROVAL_SQL,
        "mart_plan_credits": MART_PLAN_CREDITS_SQL, "mart_discipline_status": MART_DISCIPLINE_STATUS_SQL,
        "plan_approval_counts": PLAN_APPROVAL_COUNTS_SQL, "plan_credit_counts": PLAN_CREDIT_COUNTS_SQL,
        "annotation_trend": ANNOTATION_TREND_SQL, "approval_trend": APPROVAL_TREND_SQL,
    }
    return "\nUNION ALL\n".join(_count(n, s) for n, s in parts.items())


# Row count of every table the daily refresh writes.
WAREHOUSE_DAILY_REFRESH_SQL = _refresh_sql()

METRICS_BY_EDITOR_SQL = _metrics_sql("editor")


_BRIDGE_CTE = """latest_load AS (
  SELECT * FROM work_programs
  WHERE CAST(valid_from AS DATE) = (SELECT max(CAST(valid_from AS DATE)) FROM work_programs)
), bridge AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(d.value, '$.id') AS BIGINT) AS wp_id,
         TRY_CAST(json_extract_string(l.value, '$.ap_isu_id') AS BIGINT) AS up_id
  FROM latest_load w,
       json_each(CASE WHEN json_valid(w.academic_plan_in_field_of_study)
                       AND json_type(w.academic_plan_in_field_of_study) = 'ARRAY'
                      THEN w.academic_plan_in_field_of_study END) l,
       json_each(CASE WHEN json_valid(w.wp_in_academic_plan) AND json_type(w.wp_in_academic_plan) = 'ARRAY'
                      THEN w.wp_in_academic_plan END) d
)"""


def _bridge_metrics_sql(slice_columns: str, dims: str) -> str:
    """Latest-day discipline metrics per slice of the plans listing each discipline."""
    return _DISCIPLINES + f""", {_BRIDGE_CTE}, latest AS (
  SELECT m.*, {slice_columns}
  FROM mart_discipline_status m
  JOIN bridge b ON b.wp_id = m.wp_id
  JOIN up_description p ON p.id = b.up_id
  WHERE CAST(m.update_ts AS DATE) = (SELECT max(CAST(update_ts AS DATE)) FROM mart_discipline_status)
), per AS (
  SELECT {dims}, wp_id,
         max(CASE WHEN wp_description IS NOT NULL AND wp_description <> '' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN state_name = 'одобрено' THEN 1 ELSE 0 END) AS p
  FROM latest GROUP BY {dims}, wp_id
)
SELECT {dims}, count(*) AS disciplines, CAST(sum(a) AS BIGINT) AS annotated,
       CAST(sum(p) AS BIGINT) AS approved,
       100.0::DOUBLE * sum(a) / count(*) AS annotated_pct, 100.0::DOUBLE * sum(p) / count(*) AS approved_pct
FROM per GROUP BY {dims}"""


METRICS_BY_PROGRAM_YEAR_SQL = _bridge_metrics_sql("p.edu_program_name, p.selection_year",
                                                  "edu_program_name, selection_year")

METRICS_BY_LEVEL_SQL = _bridge_metrics_sql(
    "CASE p.training_period WHEN '4' THEN 'bachelor' WHEN '2' THEN 'master' WHEN '5.5' THEN 'specialist' "
    "WHEN '6' THEN 'specialist' ELSE 'unknown' END AS level", "level")


PLAN_METRICS_BY_PROGRAM_SQL = _PLANS + """SELECT d.edu_program_name, d.selection_year, count(*) AS plans,
       CAST(count(*) FILTER (WHERE a.status = 'одобрено') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE c.laboriousness_status = 'Корректно') AS BIGINT) AS credits_correct,
       100.0::DOUBLE * count(*) FILTER (WHERE a.status = 'одобрено') / count(*) AS approved_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE c.laboriousness_status = 'Корректно') / count(*) AS credits_correct_pct
FROM mart_plan_approval a
LEFT JOIN mart_plan_credits c ON c.app_isu_id = a.app_isu_id
LEFT JOIN up_description d ON d.id = a.app_isu_id
GROUP BY d.edu_program_name, d.selection_year"""

_BOTH = f"{_DISCIPLINES}, {PLAN_DAILY_CTE.strip()},\n{MART_PLANS_CTE.strip()}"

_LATEST_DISCIPLINES_CTE = """latest AS (
  SELECT * FROM mart_discipline_status
  WHERE CAST(update_ts AS DATE) = (SELECT max(CAST(update_ts AS DATE)) FROM mart_discipline_status)
)"""

_DISCIPLINE_COUNTS = """count(DISTINCT wp_id) AS disciplines,
         count(DISTINCT wp_id) FILTER (WHERE wp_description <> '') AS annotated,
         count(DISTINCT wp_id) FILTER (WHERE state_name = 'одобрено') AS approved"""

_DISCIPLINE_SHARES = """coalesce(disciplines, 0) AS disciplines, coalesce(annotated, 0) AS annotated,
       coalesce(approved, 0) AS approved, 100.0::DOUBLE * annotated / disciplines AS annotated_pct,
       100.0::DOUBLE * approved / disciplines AS approved_pct"""

METRICS_BY_SINGLE_EDITOR_SQL = _DISCIPLINES + f""", {_LATEST_DISCIPLINES_CTE}, counts AS (
  SELECT l.editor_id, {_DISCIPLINE_COUNTS.replace("wp_id", "m.wp_id")}
  FROM latest m LEFT JOIN discipline_editors l ON l.wp_id = m.wp_id
  GROUP BY l.editor_id
)
SELECT editor_id, CASE WHEN editor_id IS NULL THEN 'неизвестно'
                       ELSE coalesce(x.first_name, '') || ' ' || coalesce(x.last_name, '') || ' ('
                            || coalesce(x.isu_number, '') || ')' END AS editor, {_DISCIPLINE_SHARES}
FROM counts LEFT JOIN dim_editors x ON x.id = editor_id"""

METRICS_BY_PROGRAM_UNIT_SQL = _BOTH + f""", {_LATEST_DISCIPLINES_CTE}, {_BRIDGE_CTE}, units AS (
  SELECT app_isu_id, unit FROM plan_daily
  QUALIFY row_number() OVER (PARTITION BY app_isu_id ORDER BY day DESC) = 1
), discipline_counts AS (
  SELECT u.unit, {_DISCIPLINE_COUNTS.replace("wp_id", "m.wp_id")}
  FROM latest m JOIN bridge b ON b.wp_id = m.wp_id JOIN units u ON u.app_isu_id = b.up_id
  GROUP BY u.unit
), plan_counts AS (
  SELECT unit, count(*) AS plans, count(*) FILTER (WHERE laboriousness_status = 'Некорректно') AS wrong_credits
  FROM mart_plan_credits GROUP BY unit
), every_unit AS (
  SELECT unit FROM discipline_counts UNION SELECT unit FROM plan_counts
)
SELECT e.unit, coalesce(plans, 0) AS plans, coalesce(wrong_credits, 0) AS wrong_credits,
       100.0::DOUBLE * wrong_credits / plans AS wrong_credits_pct, {_DISCIPLINE_SHARES}
FROM every_unit e
LEFT JOIN plan_counts p ON p.unit IS NOT DISTINCT FROM e.unit
LEFT JOIN discipline_counts d ON d.unit IS NOT DISTINCT FROM e.unit"""

METRICS_BY_ACADEMIC_YEAR_SQL = _BOTH + f""", {_LATEST_DISCIPLINES_CTE}, readable AS (
  SELECT * FROM year_listings
  WHERE CASE WHEN json_valid(work_programs) THEN json_type(work_programs) = 'ARRAY' ELSE false END
), listings AS (
  SELECT * FROM readable
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id, academic_year)
), plan_counts AS (
  SELECT academic_year, count(*) AS plans, count(*) FILTER (WHERE a.status = 'одобрено') AS approved_plans,
         count(*) FILTER (WHERE c.laboriousness_status = 'Некорректно') AS wrong_credits
  FROM (SELECT DISTINCT academic_year, ap_isu_id FROM listings) l
  JOIN mart_plan_credits c ON c.app_isu_id = l.ap_isu_id
  LEFT JOIN mart_plan_approval a ON a.app_isu_id = l.ap_isu_id
  GROUP BY academic_year
), discipline_counts AS (
  SELECT academic_year, {_DISCIPLINE_COUNTS.replace("wp_id", "m.wp_id")}
  FROM (SELECT academic_year, TRY_CAST(json_extract_string(d.value, '$.id') AS BIGINT) AS wp_id
        FROM listings, json_each(CASE WHEN json_valid(work_programs) THEN work_programs END) d) l
  JOIN latest m ON m.wp_id = l.wp_id
  GROUP BY academic_year
)
SELECT academic_year, coalesce(plans, 0) AS plans, coalesce(approved_plans, 0) AS approved_plans,
       coalesce(wrong_credits, 0) AS wrong_credits, 100.0::DOUBLE * approved_plans / plans AS approved_plans_pct,
       100.0::DOUBLE * wrong_credits / plans AS wrong_credits_pct, {_DISCIPLINE_SHARES}
FROM (SELECT DISTINCT academic_year FROM listings)
LEFT JOIN plan_counts USING (academic_year) LEFT JOIN discipline_counts USING (academic_year)"""
