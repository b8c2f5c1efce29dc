"""Dashboard reports over the marts.

Each report takes the dashboard's filter values as arguments; an unset
optional filter adds no predicate at all.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.json import as_bigint, parse_array
from curio.functions.labels import (ALL_VALUES, APPROVED, CREDITS_CORRECT, LEVEL_BY_PERIOD, UNKNOWN_EDITOR, decode,
                                    person_label)
from curio.functions.periods import GRAINS, period_label
from curio.functions.predicates import (filter_contains, filter_equals_or_all, filter_equals_text,
                                        is_filled)
from curio.operators.history import on_latest
from curio.plans.marts import expected_credits, latest_plans


def share_pct(part, whole) -> F.Column:
    """100 * part / whole as a double."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return (F.lit(100.0) * p.cast("double")) / w.cast("double")


def _plan_filters(df: DataFrame, qualification: str | None, year, unit: str | None) -> DataFrame:
    df = filter_equals_or_all(df, "qualification", qualification, ALL_VALUES)
    df = filter_equals_text(df, "year", year)
    return filter_contains(df, "unit", unit)


def plan_approval_counts(approval: DataFrame, qualification: str | None = ALL_VALUES,
                         year=None, unit: str | None = None) -> DataFrame:
    """Latest-day plans per review status, after the dashboard filters."""
    return (_plan_filters(approval, qualification, year, unit)
            .groupBy("status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("status").asc_nulls_last()))


def plan_credit_counts(credits: DataFrame, qualification: str | None = ALL_VALUES,
                       year=None, unit: str | None = None) -> DataFrame:
    """Latest-day plans per credit verdict, after the dashboard filters."""
    return (_plan_filters(credits, qualification, year, unit)
            .groupBy("laboriousness_status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("laboriousness_status").asc_nulls_last()))


def _trend(mart: DataFrame, flag, flag_name: str, editor: str | None, unit: str | None,
           grains=GRAINS, newest_grains=("month", "year")) -> DataFrame:
    rows = filter_contains(filter_contains(mart, "editor", editor), "unit", unit)
    rows = rows.select("wp_id", "update_ts", flag.cast("int").alias("_f"))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_label("update_ts", g).alias("period"))
                        for g in grains])
    expanded = rows.select("wp_id", "update_ts", "_f", F.inline(periods))
    every = expanded.where(~F.col("grain").isin(list(newest_grains)))
    # Month and year keep each discipline's newest row per period.
    newest = (expanded.where(F.col("grain").isin(list(newest_grains)))
              .groupBy("grain", "period", "wp_id")
              .agg(F.max(F.struct("update_ts", "_f")).alias("_n"))
              .select("grain", "period", "wp_id", F.col("_n.update_ts").alias("update_ts"),
                      F.col("_n._f").alias("_f")))
    counted = every.unionByName(newest.select(*every.columns))
    return (counted.groupBy("grain", "period")
            .agg(F.count(F.lit(1)).alias("total"), F.sum("_f").cast("bigint").alias(flag_name))
            .select("grain", "period", "total", flag_name, share_pct(flag_name, "total").alias("share_pct")))


def annotation_trend(mart: DataFrame, editor: str | None = None, unit: str | None = None,
                     grains=GRAINS, newest_grains=("month", "year")) -> DataFrame:
    """Share of disciplines with a filled annotation per day, ISO week, month and year.

    Filters apply first.  Day and week count every discipline-day; the
    ``newest_grains`` keep each discipline's newest row per period.  An
    unknown grain raises.
    """
    return _trend(mart, is_filled("wp_description"), "filled", editor, unit, grains, newest_grains)


def approval_trend(mart: DataFrame, editor: str | None = None, unit: str | None = None,
                   grains=GRAINS, newest_grains=("month", "year")) -> DataFrame:
    """Share of disciplines in approved status per day, ISO week, month and year."""
    return _trend(mart, F.coalesce(F.col("state_name") == F.lit(APPROVED), F.lit(False)),
                  "approved", editor, unit, grains, newest_grains)


def metrics_by(mart: DataFrame, dims=("unit",)) -> DataFrame:
    """Discipline metrics per slice ``dims`` of the mart's latest day.

    Each discipline counts once per slice, as annotated or approved if any of
    its rows that day is.  Two aggregates (per slice and discipline, then per
    slice) replace a distinct count and pre-aggregate before each shuffle.
    """
    return _metrics(on_latest(mart, F.to_date("update_ts")), list(dims))


def _metrics(latest: DataFrame, dims: list[str]) -> DataFrame:
    per_discipline = (latest.groupBy(*dims, "wp_id")
                      .agg(F.max(is_filled("wp_description").cast("int")).alias("_a"),
                           F.max(F.coalesce(F.col("state_name") == F.lit(APPROVED), F.lit(False))
                                 .cast("int")).alias("_p")))
    return (per_discipline.groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("disciplines"),
                 F.sum("_a").cast("bigint").alias("annotated"),
                 F.sum("_p").cast("bigint").alias("approved"))
            .select(*dims, "disciplines", "annotated", "approved",
                    share_pct("annotated", "disciplines").alias("annotated_pct"),
                    share_pct("approved", "disciplines").alias("approved_pct")))


def metrics_by_slice(mart: DataFrame) -> DataFrame:
    """Discipline metrics per discipline unit on the latest day."""
    return metrics_by(mart, ["unit"])


def plan_approval_by_unit(approval: DataFrame) -> DataFrame:
    """Approved and total latest-day plans per unit, qualification and year."""
    return (approval.groupBy("unit", "qualification", "year")
            .agg(F.count(F.lit(1)).alias("plans"),
                 F.count_if(F.col("status") == F.lit(APPROVED)).alias("approved"))
            .select("unit", "qualification", "year", "plans", "approved",
                    share_pct("approved", "plans").alias("approved_pct")))


def credit_mismatch_plans(mart: DataFrame) -> DataFrame:
    """Latest-day plans whose credit total is wrong, with the expected total."""
    latest = latest_plans(mart)
    expected = expected_credits("qualification")
    return (latest.where(~F.coalesce(F.col("laboriousness") == expected, F.lit(False)))
            .select("app_isu_id", "qualification", "year", "unit", "laboriousness",
                    expected.alias("expected")))


def stale_plans(mart: DataFrame) -> DataFrame:
    """Plans with no row on the mart's latest day: last day seen, days behind
    and status label that day."""
    latest_day = mart.select(F.max("day")).scalar()
    last = (mart.groupBy("app_isu_id")
            .agg(F.max(F.struct("day", "on_check")).alias("_l"))
            .select("app_isu_id", F.col("_l.day").alias("last_day"), F.col("_l.on_check").alias("on_check")))
    return (last.where(F.col("last_day") < latest_day)
            .select("app_isu_id", "last_day",
                    F.datediff(latest_day, F.col("last_day")).alias("days_behind"), "on_check"))


def _metrics_by_plan(mart: DataFrame, bridge: DataFrame, plans: DataFrame, dims: list[str]) -> DataFrame:
    """Metrics per slice of the plans that list a discipline.

    The latest day is that of the whole mart, taken before the join: it stays
    the latest even when none of its disciplines has a plan.
    """
    latest = on_latest(mart, F.to_date("update_ts"))
    return _metrics(latest.join(bridge.select("wp_id", "up_id").distinct(), "wp_id").join(plans, "up_id"), dims)


def metrics_by_program_year(mart: DataFrame, bridge: DataFrame, up_description: DataFrame) -> DataFrame:
    """Discipline metrics of the latest day per program and admission year.

    Disciplines reach programs through the plan-discipline bridge; a
    discipline counts once per (program, year) however many of its plans
    list it.
    """
    plans = up_description.select(F.col("id").alias("up_id"), "edu_program_name", "selection_year")
    return _metrics_by_plan(mart, bridge, plans, ["edu_program_name", "selection_year"])


def metrics_by_level(mart: DataFrame, bridge: DataFrame, up_description: DataFrame) -> DataFrame:
    """Discipline metrics of the latest day per education level of the listing plans."""
    plans = up_description.select(F.col("id").alias("up_id"),
                                  decode("training_period", LEVEL_BY_PERIOD, "unknown").alias("level"))
    return _metrics_by_plan(mart, bridge, plans, ["level"])


def plan_metrics_by_program(approval: DataFrame, credits: DataFrame, up_description: DataFrame) -> DataFrame:
    """Latest-day plans per program and admission year: total, approved and with a
    correct credit total, with their shares.  Plans without a description are
    their own (NULL) program."""
    verdicts = credits.select("app_isu_id", "laboriousness_status")
    programs = up_description.select(F.col("id").alias("app_isu_id"), "edu_program_name", "selection_year")
    plans = approval.join(verdicts, "app_isu_id", "left").join(programs, "app_isu_id", "left")
    return (plans.groupBy("edu_program_name", "selection_year")
            .agg(F.count(F.lit(1)).alias("plans"),
                 F.count_if(F.col("status") == F.lit(APPROVED)).alias("approved"),
                 F.count_if(F.col("laboriousness_status") == F.lit(CREDITS_CORRECT)).alias("credits_correct"))
            .select("edu_program_name", "selection_year", "plans", "approved", "credits_correct",
                    share_pct("approved", "plans").alias("approved_pct"),
                    share_pct("credits_correct", "plans").alias("credits_correct_pct")))


def metrics_by_single_editor(mart: DataFrame, links: DataFrame, editors: DataFrame) -> DataFrame:
    """Discipline metrics of the latest day per person.

    A discipline with several editors counts in full for each of them; those
    without editors form a row with a NULL id.
    """
    people = editors.select(F.col("id").alias("editor_id"),
                            person_label("first_name", "last_name", "isu_number").alias("editor"))
    held = links.select("wp_id", "editor_id").distinct().join(people, "editor_id")
    latest = on_latest(mart, F.to_date("update_ts")).drop("editor").join(held, "wp_id", "left")
    return _metrics(latest.withColumn("editor", F.coalesce("editor", F.lit(UNKNOWN_EDITOR))), ["editor_id", "editor"])


def _side_by_side(key: str, counts: list[str], *parts: DataFrame) -> DataFrame:
    """Counts from several frames in one row per ``key`` (NULL is a value); missing counts are 0."""
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return rows.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def _share_or_null(part: str, whole: str) -> F.Column:
    return share_pct(part, F.nullif(F.col(whole), F.lit(0))).alias(f"{part}_pct")


def metrics_by_program_unit(credits: DataFrame, mart: DataFrame, bridge: DataFrame, plan_days: DataFrame) -> DataFrame:
    """Credit errors of plans, and metrics of their disciplines, per unit that runs the program.

    Disciplines reach units through the plans that list them; a plan belongs to
    the unit of its newest day.
    """
    units = plan_days.groupBy(F.col("app_isu_id").alias("up_id")).agg(F.max_by("unit", "day").alias("unit"))
    plans = credits.groupBy("unit").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_if(F.col("laboriousness_status") != F.lit(CREDITS_CORRECT)).alias("wrong_credits"))
    disciplines = _metrics_by_plan(mart.drop("unit"), bridge, units, ["unit"])
    counts = ["plans", "wrong_credits", "disciplines", "annotated", "approved"]
    return (_side_by_side("unit", counts, plans, disciplines.select("unit", *counts[2:]))
            .select("unit", "plans", "wrong_credits", _share_or_null("wrong_credits", "plans"), *counts[2:],
                    _share_or_null("annotated", "disciplines"), _share_or_null("approved", "disciplines")))


def metrics_by_academic_year(year_listings: DataFrame, approval: DataFrame, credits: DataFrame,
                             mart: DataFrame) -> DataFrame:
    """Plan and discipline metrics of the latest day per academic year that lists them.

    Of each plan record and year the newest readable listing counts.
    """
    readable = year_listings.where(F.json_array_length("work_programs").isNotNull())
    newest = readable.groupBy("id", "academic_year").agg(F.max("fetched_at").alias("fetched_at"))
    listings = readable.join(newest, ["id", "academic_year", "fetched_at"])
    verdicts = credits.select("app_isu_id", "laboriousness_status").join(
        approval.select("app_isu_id", "status"), "app_isu_id", "left")
    plans = (listings.select("academic_year", F.col("ap_isu_id").alias("app_isu_id")).distinct()
             .join(verdicts, "app_isu_id").groupBy("academic_year")
             .agg(F.count(F.lit(1)).alias("plans"),
                  F.count_if(F.col("status") == F.lit(APPROVED)).alias("approved_plans"),
                  F.count_if(F.col("laboriousness_status") != F.lit(CREDITS_CORRECT)).alias("wrong_credits")))
    listed = (listings.select("academic_year", F.explode(parse_array("work_programs", "struct<id:string>")).alias("_d"))
              .select("academic_year", as_bigint("_d.id").alias("wp_id")).distinct())
    disciplines = _metrics(on_latest(mart, F.to_date("update_ts")).join(listed, "wp_id"), ["academic_year"])
    counts = ["plans", "approved_plans", "wrong_credits", "disciplines", "annotated", "approved"]
    return (_side_by_side("academic_year", counts, listings.select("academic_year").distinct()
                          .withColumn("plans", F.lit(0).cast("bigint")), plans,
                          disciplines.select("academic_year", *counts[3:]))
            .select("academic_year", *counts[:3], _share_or_null("approved_plans", "plans"),
                    _share_or_null("wrong_credits", "plans"), *counts[3:],
                    _share_or_null("annotated", "disciplines"), _share_or_null("approved", "disciplines")))
