"""Reference SQL (DuckDB dialect) for the jobs of ``progress`` and ``curriculum``."""

from curio.plans.marts_sql import ANNOTATION_TREND_SQL, MART_DISCIPLINE_STATUS_SQL, MART_PLANS_SQL
from curio.plans.detail_sql import DISCIPLINE_EDITORS_SQL, PLAN_DISCIPLINES_SQL


def _elements(column: str) -> str:
    return f"CASE WHEN json_valid({column}) AND json_type({column}) = 'ARRAY' THEN json_array_length({column}) ELSE 0 END"


MARKUP_COMPLETENESS_TREND_SQL = f"""WITH mart AS ({MART_DISCIPLINE_STATUS_SQL}), trend AS ({ANNOTATION_TREND_SQL}),
months AS (
  SELECT DISTINCT wp_id, strftime(update_ts, '%Y-%m') AS month, date_trunc('month', update_ts) + INTERVAL 1 MONTH AS month_end FROM mart
), fetched AS (
  SELECT id, fetched_at, bool_or({_elements('prerequisites')} > 0 AND {_elements('outcomes')} > 0) AS complete
  FROM markup_history GROUP BY ALL
), flagged AS (
  SELECT m.month, m.wp_id, coalesce((SELECT f.complete FROM fetched f WHERE f.id = m.wp_id AND f.fetched_at < m.month_end
                                     ORDER BY f.fetched_at DESC LIMIT 1), false) AS complete
  FROM months m
)
SELECT month, count(*) AS disciplines, count(*) FILTER (WHERE complete) AS complete,
       100.0::DOUBLE * count(*) FILTER (WHERE complete) / count(*) AS complete_pct, any_value(t.share_pct) AS annotated_pct
FROM flagged JOIN trend t ON t.grain = 'month' AND t.period = month GROUP BY month"""

DISCIPLINE_APPROVAL_TIME_SQL = f"""WITH mart AS ({MART_DISCIPLINE_STATUS_SQL}), each AS (
  SELECT wp_id, min(update_ts) AS start, min(update_ts) FILTER (WHERE state_name = 'одобрено') AS approval,
         (SELECT n.unit FROM mart n WHERE n.wp_id = m.wp_id ORDER BY n.update_ts DESC LIMIT 1) AS unit
  FROM mart m GROUP BY wp_id
)
SELECT unit, count(*) AS disciplines, count(*) FILTER (WHERE approval = start) AS approved_at_start,
       count(*) FILTER (WHERE approval > start) AS approved_later, count(*) FILTER (WHERE approval IS NULL) AS waiting,
       CAST(median(date_diff('day', start, approval)) FILTER (WHERE approval > start) AS DOUBLE) AS median_days
FROM each GROUP BY unit"""

EDITOR_ACTIVITY_SQL = f"""WITH mart AS ({MART_DISCIPLINE_STATUS_SQL}), links AS ({DISCIPLINE_EDITORS_SQL}), rows AS (
  SELECT *, strftime(update_ts, '%Y-%m') AS month,
         row_number() OVER line > 1 AND (state_name IS DISTINCT FROM lag(state_name) OVER line
                                         OR wp_description IS DISTINCT FROM lag(wp_description) OVER line) AS edit,
         row_number() OVER (PARTITION BY wp_id, strftime(update_ts, '%Y-%m') ORDER BY update_ts DESC) = 1 AS newest
  FROM mart WINDOW line AS (PARTITION BY wp_id ORDER BY update_ts)
)
SELECT editor_id, month, count(DISTINCT r.wp_id) AS disciplines, count(DISTINCT r.wp_id) FILTER (WHERE edit) AS edited,
       100.0::DOUBLE * count(*) FILTER (WHERE newest AND wp_description <> '') / count(DISTINCT r.wp_id) AS annotated_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE newest AND state_name = 'одобрено') / count(DISTINCT r.wp_id) AS approved_pct
FROM (SELECT DISTINCT wp_id, editor_id FROM links) l JOIN rows r ON r.wp_id = l.wp_id GROUP BY editor_id, month"""

ASSESSMENT_CALENDAR_SQL = f"""WITH bridge AS ({PLAN_DISCIPLINES_SQL})
SELECT up_id, semester, deadline, count(*) AS assessments, count(*) FILTER (WHERE check_point) AS checkpoints,
       count(DISTINCT e.wp_id) AS disciplines, CAST(sum(max) AS DOUBLE) AS max_points
FROM bridge b JOIN evaluation_tools e ON e.wp_id = b.wp_id GROUP BY ALL"""

PLAN_APPROVAL_PROGRESS_SQL = f"""WITH mart AS ({MART_PLANS_SQL}), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM mart
), newest AS (
  SELECT d.day, m.on_check = 'одобрено' AS approved,
         NOT coalesce((laboriousness = 240 AND qualification = 'бакалавриат')
                      OR (laboriousness = 120 AND qualification = 'магистратура'), false) AS wrong
  FROM days d JOIN mart m ON m.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, m.app_isu_id ORDER BY m.day DESC) = 1
)
SELECT day, count(*) AS plans, count(*) FILTER (WHERE approved) AS approved, count(*) FILTER (WHERE wrong) AS wrong_credits,
       100.0::DOUBLE * count(*) FILTER (WHERE approved) / count(*) AS approved_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE wrong) / count(*) AS wrong_credits_pct
FROM newest GROUP BY day"""
