"""Marts built from the detail layer for the dashboard reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.labels import (APPROVED, CREDITS_CORRECT, CREDITS_INCORRECT, EXPECTED_CREDITS,
                                    PLAN_VERIFIED_CODE, QUALIFICATION_LABELS, STATUS_IN_PROGRESS,
                                    UNKNOWN_EDITOR, decode, person_label)
from curio.operators.history import on_latest

DEFAULT_YEARS = (2023, 2024)


def mart_plans(plan_daily: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Plan-days of the given admission years with labelled status and qualification."""
    return (plan_daily.where(F.col("year").isin(list(years)))
            .select("app_isu_id", "day",
                    F.when(F.col("on_check") == F.lit(PLAN_VERIFIED_CODE), F.lit(APPROVED))
                     .otherwise(F.lit(STATUS_IN_PROGRESS)).alias("on_check"),
                    "laboriousness", "year",
                    decode("qualification", QUALIFICATION_LABELS, pass_through=True).alias("qualification"),
                    "update_ts", "unit"))


def latest_plans(mart: DataFrame) -> DataFrame:
    """Rows of the single greatest day of the plan mart.

    A plan not fetched on that day is absent (see ``stale_plans``).
    """
    return on_latest(mart, "day")


def mart_plan_approval(mart: DataFrame, *, collapse: bool = False) -> DataFrame:
    """Review status of each plan on the mart's latest day.

    ``collapse=True`` drops the plan id and keeps distinct rows, merging
    plans that look alike (same status, labels, unit and fetch time).
    """
    out = latest_plans(mart).select("app_isu_id", F.col("on_check").alias("status"),
                                    "qualification", "year", "unit", "update_ts")
    return out.drop("app_isu_id").distinct() if collapse else out


def expected_credits(qualification) -> F.Column:
    """Expected credit total for a labelled qualification; NULL when there is no rule."""
    return decode(qualification, EXPECTED_CREDITS, None).cast("int")


def credit_verdict(laboriousness, qualification) -> F.Column:
    """'correct' only when the credits equal the expected total; NULLs are incorrect."""
    lab = F.col(laboriousness) if isinstance(laboriousness, str) else laboriousness
    return (F.when(lab == expected_credits(qualification), F.lit(CREDITS_CORRECT))
             .otherwise(F.lit(CREDITS_INCORRECT)))


def mart_plan_credits(mart: DataFrame, *, collapse: bool = False) -> DataFrame:
    """Credit-total verdict of each plan on the mart's latest day (``collapse``
    as for :func:`mart_plan_approval`)."""
    out = latest_plans(mart).select(
        "app_isu_id", credit_verdict("laboriousness", "qualification").alias("laboriousness_status"),
        "qualification", "year", "unit", "update_ts")
    return out.drop("app_isu_id").distinct() if collapse else out


def editor_labels(links: DataFrame, editors: DataFrame) -> DataFrame:
    """Per discipline, its editors as ``First Last (number)`` ordered by editor id, joined by ', '."""
    labelled = links.select("wp_id", "editor_id").distinct().join(
        editors.select(F.col("id").alias("editor_id"),
                       person_label("first_name", "last_name", "isu_number").alias("label")),
        "editor_id")
    return labelled.groupBy("wp_id").agg(
        F.expr("listagg(label, ', ') WITHIN GROUP (ORDER BY editor_id)").alias("editor"))


def mart_discipline_status(daily: DataFrame, states: DataFrame, links: DataFrame,
                           editors: DataFrame, units: DataFrame, *, keep_null_status: bool = False) -> DataFrame:
    """Each discipline-day with status label, annotation, editor list and unit.

    Disciplines whose status has no dimension row (a NULL status) drop out;
    ``keep_null_status=True`` keeps them with the label of the NULL code.
    Today's editor list applies to every day of a discipline.
    """
    unit_titles = units.select(F.col("id").alias("unit_id"), F.col("unit_title").alias("unit"))
    if keep_null_status:
        null_label = states.where(F.col("cop_state").isNull()).select(F.max("state_name")).scalar()
        state_names = states.select(F.col("id").alias("wp_status"), "state_name")
        labelled = (daily.join(state_names, "wp_status", "left")
                    .withColumn("state_name", F.coalesce("state_name", null_label))
                    .where(F.col("state_name").isNotNull()))
    else:
        labelled = daily.join(states.select(F.col("id").alias("wp_status"), "state_name"), "wp_status")
    return (labelled
                 .join(editor_labels(links, editors), "wp_id", "left")
                 .join(unit_titles, "unit_id", "left")
                 .select("wp_id", "update_ts", "state_name", "wp_description",
                         F.coalesce("editor", F.lit(UNKNOWN_EDITOR)).alias("editor"), "unit"))
