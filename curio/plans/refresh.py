"""The stored warehouse: its daily run and the backfill of past days.

The daily run rebuilds every table from staging, layer by layer; each step reads the
tables written before it, so a layer is computed once.  The plan chain and the
discipline chain share no table and run as two concurrent Spark jobs.  A table is replaced in
one step (``curio.sinks.versions``): a run that stops leaves every table old or new, and the
next run completes it.

The four tables with daily rows are kept in parts by day.  A backfill rebuilds only
the days that a range of loads affects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.plans import detail, marts, reports
from curio.sinks import versions
from curio.sources.tables import Warehouse


class Step(NamedTuple):
    layer: str
    name: str
    build: Callable[[Warehouse, Callable[[str], DataFrame]], DataFrame]   # from staging and stored tables
    day: str = ""                                                         # column whose date splits the table


PLANS = (
    Step("dds", "plan_daily", lambda w, t: detail.plan_daily(w.up_detail, w.up_description), "day"),
    Step("cdm", "mart_plans", lambda w, t: marts.mart_plans(t("plan_daily")), "day"),
    Step("cdm", "mart_plan_approval", lambda w, t: marts.mart_plan_approval(t("mart_plans"))),
    Step("cdm", "mart_plan_credits", lambda w, t: marts.mart_plan_credits(t("mart_plans"))),
    Step("reports", "plan_approval_counts", lambda w, t: reports.plan_approval_counts(t("mart_plan_approval"))),
    Step("reports", "plan_credit_counts", lambda w, t: reports.plan_credit_counts(t("mart_plan_credits"))),
)
DISCIPLINES = (
    Step("dds", "dim_editors", lambda w, t: detail.dim_editors(w.su_wp, on_conflict="greatest")),
    Step("dds", "dim_states", lambda w, t: detail.dim_states(w.work_programs)),
    Step("dds", "dim_units", lambda w, t: detail.dim_units(w.su_wp, w.up_description)),
    Step("dds", "discipline_daily", lambda w, t: detail.discipline_daily(w.work_programs, w.su_wp, t("dim_states")), "update_ts"),
    Step("dds", "discipline_editors", lambda w, t: detail.discipline_editors(w.su_wp, t("discipline_daily"))),
    Step("cdm", "mart_discipline_status", lambda w, t: marts.mart_discipline_status(
        *map(t, ("discipline_daily", "dim_states", "discipline_editors", "dim_editors", "dim_units"))), "update_ts"),
    Step("reports", "annotation_trend", lambda w, t: reports.annotation_trend(t("mart_discipline_status"))),
    Step("reports", "approval_trend", lambda w, t: reports.approval_trend(t("mart_discipline_status"))),
)
STEPS = {x.name: x for x in (*PLANS, *DISCIPLINES)}


def location(warehouse_root: str, name: str) -> str:
    return f"{warehouse_root.rstrip('/')}/{STEPS[name].layer}/{name}"


def stored_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    """The current rows of a warehouse table."""
    return versions.read_stored(spark, location(warehouse_root, name))


def _day(step: Step) -> Column | None:
    return F.to_date(step.day) if step.day else None


def refresh_tables(staging: Warehouse, warehouse_root: str, names: Collection[str] = tuple(STEPS),
                   watch: Callable[[str, str], None] | None = None) -> None:
    """Rebuild the tables ``names`` in order; the others are read as they are stored.

    ``watch(name, step)`` is called when a table's new rows are 'written' and when they
    are 'current'.  An exception that it raises stops the run there.
    """
    for step in STEPS.values():
        if step.name in names:
            rows = step.build(staging, lambda x: stored_table(staging.spark, warehouse_root, x))
            versions.replace(rows, location(warehouse_root, step.name), _day(step),
                             watch and (lambda done, name=step.name: watch(name, done)))


def by_chain(work: Callable[[list[str]], object]) -> list:
    """What ``work`` returns for the plan tables and for the discipline tables, which run side by side."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        return list(pool.map(work, [[x.name for x in chain] for chain in (PLANS, DISCIPLINES)]))


def daily_refresh(spark: SparkSession, staging_root: str, warehouse_root: str) -> DataFrame:
    """Rebuild every detail table, mart and default report; return (table_name, row_count)."""
    staging = Warehouse(spark, staging_root)
    by_chain(lambda names: refresh_tables(staging, warehouse_root, names))
    counts = [(name, stored_table(spark, warehouse_root, name).count()) for name in sorted(STEPS)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def month_before(up_detail: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last day of the calendar month before the newest fetch."""
    newest = up_detail.agg(F.max("update_ts")).first()[0]
    if newest is None:
        return None
    last = newest.date().replace(day=1) - dt.timedelta(days=1)
    return last.replace(day=1), last


class Staged:
    """Staging tables of which the two with daily loads hold only some days."""

    def __init__(self, staging: Warehouse, days: Collection[str]):
        self.spark, self._staging, self._days = staging.spark, staging, list(days)

    def __getattr__(self, name: str) -> DataFrame:
        loaded = {"up_detail": "update_ts", "work_programs": "valid_from"}.get(name)
        table = getattr(self._staging, name)
        return table.where(F.to_date(loaded).cast("string").isin(self._days)) if loaded else table


def backfill(staging: Warehouse, warehouse_root: str, first: dt.date, last: dt.date) -> dict[str, list[str]]:
    """Bring the loads of ``first`` to ``last`` into the stored warehouse; return the days rewritten per table.

    Only days that the range has staging rows for are rebuilt, and of these only days whose
    rows differ are written.  A plan day depends on that day's fetches alone.  A discipline day also
    depends on the dimensions: if the range brings a status that renumbers them, every day that
    is stored is rebuilt.  ``up_description`` must be as it was at the last refresh.  A
    second run changes nothing, and neither does a range without staging rows.
    """
    spark, done = staging.spark, {}

    def loaded(table: DataFrame, column: str) -> set[str]:
        day = F.to_date(column)
        return {str(x[0]) for x in table.where(day.between(F.lit(first), F.lit(last))).select(day).distinct().collect()}

    def update(name: str, days: Collection[str], source: str | None = None) -> None:
        """Rebuild ``days`` of a table, from staging or from the same days of ``source``."""
        def read(table: str) -> DataFrame:
            return versions.read_stored(spark, location(warehouse_root, table), days if table == source else None)
        rows = STEPS[name].build(Staged(staging, days), read)
        done[name] = versions.update_parts(rows, location(warehouse_root, name), _day(STEPS[name]), days)

    plan_days = loaded(staging.up_detail, "update_ts")
    if plan_days:
        update("plan_daily", plan_days)
        update("mart_plans", plan_days, "plan_daily")
        refresh_tables(staging, warehouse_root, [x.name for x in PLANS if not x.day])
    days = loaded(staging.work_programs, "valid_from")
    if days:
        dimensions = [x for x in DISCIPLINES if x.name.startswith("dim_")]
        changed = [x.name for x in dimensions if not versions.same_rows(x.build(staging, None), location(warehouse_root, x.name))]
        if changed:
            refresh_tables(staging, warehouse_root, changed)
            days |= set(versions.stored_parts(spark, location(warehouse_root, "discipline_daily")))
        update("discipline_daily", days)
        refresh_tables(staging, warehouse_root, ["discipline_editors"])
        update("mart_discipline_status", days, "discipline_daily")
        refresh_tables(staging, warehouse_root, ["annotation_trend", "approval_trend"])
    return done


def rows_per_day(spark: SparkSession, warehouse_root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Row count of every stored day of the tables kept by day, and whether it lies ``in_range``."""
    out = None
    for step in STEPS.values():
        if step.day:
            days = (stored_table(spark, warehouse_root, step.name).groupBy(F.to_date(step.day).alias("day"))
                    .agg(F.count("*").alias("row_count"))
                    .select(F.lit(step.name).alias("table_name"), "day", "row_count",
                            F.col("day").between(F.lit(first), F.lit(last)).alias("in_range")))
            out = days if out is None else out.unionByName(days)
    return out
