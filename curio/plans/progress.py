"""How disciplines develop over time, from the discipline status mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.functions.labels import APPROVED, CREDITS_INCORRECT
from curio.functions.periods import period_label
from curio.functions.predicates import is_filled
from curio.operators.history import in_force
from curio.plans.marts import credit_verdict
from curio.plans.reports import annotation_trend, share_pct


def markup_completeness_trend(mart: DataFrame, markup_history: DataFrame) -> DataFrame:
    """Share of disciplines per month whose markup names prerequisites and outcomes, beside the annotation share.

    What counts is the markup in force at the end of the month, be it from an earlier one.
    """
    month = F.date_trunc("month", "update_ts")
    months = mart.select("wp_id", period_label("update_ts", "month").alias("month"),
                         F.add_months(F.to_date(month), 1).cast("timestamp_ntz").alias("month_end")).distinct()
    both = (F.json_array_length("prerequisites") > 0) & (F.json_array_length("outcomes") > 0)
    fetched = (markup_history.groupBy(F.col("id").alias("wp_id"), "fetched_at")
               .agg(F.max(F.coalesce(both, F.lit(False))).alias("complete")))
    counts = (in_force(months, fetched, ["wp_id"], "month_end", "fetched_at", "complete")
              .groupBy("month").agg(F.count("*").alias("disciplines"), F.count_if("complete").alias("complete")))
    annotated = annotation_trend(mart, grains=("month",)).select(F.col("period").alias("month"), F.col("share_pct").alias("annotated_pct"))
    return (counts.join(annotated, "month")
            .select("month", "disciplines", "complete", share_pct("complete", "disciplines").alias("complete_pct"), "annotated_pct"))


def approval_time(mart: DataFrame) -> DataFrame:
    """Days from a discipline's first load to its first approval, per unit of its newest row.

    Disciplines approved from the start have no known waiting time, and those never approved still wait.
    """
    approved = F.col("state_name") == APPROVED
    each = mart.groupBy("wp_id").agg(F.min("update_ts").alias("start"), F.min(F.when(approved, F.col("update_ts"))).alias("approval"),
                                     F.max_by("unit", "update_ts").alias("unit"))
    later = F.col("approval") > F.col("start")
    return each.groupBy("unit").agg(
        F.count("*").alias("disciplines"), F.count_if(F.col("approval") == F.col("start")).alias("approved_at_start"),
        F.count_if(later).alias("approved_later"), F.count_if(F.col("approval").isNull()).alias("waiting"),
        F.median(F.when(later, F.date_diff("approval", "start"))).alias("median_days"))


def editor_activity(mart: DataFrame, links: DataFrame) -> DataFrame:
    """Per editor and month: disciplines held and edited, and how many are annotated and approved at its end.

    A discipline is edited where its status or annotation differs from its row before.
    """
    now, line = F.struct("state_name", "wp_description"), Window.partitionBy("wp_id").orderBy("update_ts")
    rows = mart.select("wp_id", "update_ts", period_label("update_ts", "month").alias("month"), "state_name", "wp_description",
                       F.lag(now).over(line).alias("before"))
    edited = F.col("before").isNotNull() & ~now.eqNullSafe(F.col("before"))
    last = F.max_by(F.struct(is_filled("wp_description").alias("filled"), F.coalesce(F.col("state_name") == APPROVED, F.lit(False)).alias("approved")),
                    "update_ts")
    monthly = rows.groupBy("wp_id", "month").agg(F.max(edited).alias("edited"), last.alias("last"))
    counts = (links.select("wp_id", "editor_id").distinct().join(monthly, "wp_id").groupBy("editor_id", "month")
              .agg(F.count("*").alias("disciplines"), F.count_if("edited").alias("edited"),
                   F.count_if("last.filled").alias("filled"), F.count_if("last.approved").alias("approved")))
    return counts.select("editor_id", "month", "disciplines", "edited", share_pct("filled", "disciplines").alias("annotated_pct"),
                         share_pct("approved", "disciplines").alias("approved_pct"))


def approval_progress(mart_plans: DataFrame) -> DataFrame:
    """Approved plans and plans with wrong credits on every day, from the first fetch to the last.

    A plan that isn't fetched on a day counts with its newest row before it.  Each row is turned into
    its difference from the plan's row before, so that the days' counts are running sums and no
    plan is repeated for the days between its fetches.
    """
    counts, before = ["plans", "approved", "wrong_credits"], Window.partitionBy("app_isu_id").orderBy("day")
    flags = mart_plans.select("app_isu_id", "day", F.lit(1).alias("plans"), (F.col("on_check") == APPROVED).cast("int").alias("approved"),
                              (credit_verdict("laboriousness", "qualification") == CREDITS_INCORRECT).cast("int").alias("wrong_credits"))
    changes = flags.select("day", *[(F.col(x) - F.lag(x, 1, 0).over(before)).alias(x) for x in counts])
    days = Window.orderBy("day")  # one row per day
    totals = changes.groupBy("day").agg(*[F.sum(x).alias(x) for x in counts]).select(
        "day", *[F.sum(x).over(days).alias(x) for x in counts], F.date_sub(F.lead("day").over(days), 1).alias("until"))
    return totals.select(F.explode(F.sequence("day", F.coalesce("until", "day"))).alias("day"), *counts,
                         share_pct("approved", "plans").alias("approved_pct"), share_pct("wrong_credits", "plans").alias("wrong_credits_pct"))
