"""How plans and disciplines fit together: study order, registry against constructor, assessment load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.functions.json import as_bigint, parse_array
from curio.operators.history import newest_rows
from curio.plans.detail import latest_load, plan_disciplines
from curio.plans.staging import load_registry_plans
from curio.schemas import PLAN_LINK_ELEMENT
from curio.session import ensure_checkpoint_dir

BLOCK = "struct<modules:array<struct<disciplines:array<struct<id:string>>>>>"


def _block_disciplines(blocks: str) -> Column:
    """Ids of the disciplines in the modules of a plan's blocks, as text; empty where the text doesn't parse."""
    modules = F.flatten(F.transform(parse_array(blocks, BLOCK), lambda x: F.coalesce(x.modules, F.array())))
    found = F.flatten(F.transform(modules, lambda x: F.coalesce(x.disciplines, F.array())))
    return F.coalesce(F.transform(found, lambda x: x.id), F.array())


def _listed(up_isu: DataFrame) -> DataFrame:
    """Distinct (``up_id``, ``wp_id``) pairs of registry plans and their disciplines."""
    return (up_isu.select(F.col("id").alias("up_id"), F.explode(_block_disciplines("disciplines_blocks")).alias("_d"))
            .select("up_id", as_bigint("_d").alias("wp_id")).dropna().distinct())


def _items(markup: DataFrame, column: str) -> DataFrame:
    """Distinct (``wp_id``, ``item``) pairs of a markup column."""
    return (markup.select(F.col("id").alias("wp_id"), F.explode(parse_array(column, "struct<item:struct<id:string>>")).alias("_e"))
            .select("wp_id", as_bigint("_e.item.id").alias("item")).dropna().distinct())


def study_order(up_isu: DataFrame, markup_history: DataFrame) -> DataFrame:
    """The stage at which each discipline of a registry plan can be studied.

    A discipline requires and teaches the items of its newest markup.  An item is known from the
    stage after the first of the plan's other disciplines that teach it; one that none of them teaches
    counts as known and in ``untaught``.  ``stage`` is 1 where everything required is known at the start, and null
    for disciplines in or behind a circle of requirements.

    Every round finds the disciplines of one stage and joins only the items that they
    newly teach, so the rounds are as many as the longest chain of requirements.
    """
    ensure_checkpoint_dir(up_isu.sparkSession)
    listed = _listed(up_isu).checkpoint()
    markup = newest_rows(markup_history, ["id"], "fetched_at").join(listed.select(F.col("wp_id").alias("id")), "id", "left_semi")
    taught = listed.join(_items(markup, "outcomes"), "wp_id").checkpoint()
    teachers = taught.groupBy("up_id", "item").agg(F.count("*").alias("teachers"))
    own = taught.select("up_id", "wp_id", "item", F.lit(1).alias("own"))
    required = (listed.join(_items(markup, "prerequisites"), "wp_id").join(teachers, ["up_id", "item"], "left")
                .join(own, ["up_id", "wp_id", "item"], "left")
                .select("up_id", "wp_id", "item", (F.coalesce("teachers", F.lit(0)) > F.coalesce("own", F.lit(0))).alias("taught"))
                .checkpoint())
    untaught = required.where(~F.col("taught")).groupBy("up_id", "wp_id").agg(F.count("*").alias("untaught"))
    plan = ["up_id", "wp_id"]
    waiting = required.where("taught").select(*plan, "item").checkpoint()
    stages = [listed.join(waiting, plan, "left_anti").withColumn("stage", F.lit(1)).checkpoint()]
    while not waiting.isEmpty():
        known = taught.join(stages[-1], plan, "left_semi").select("up_id", "item").distinct()
        left = waiting.join(known, ["up_id", "item"], "left_anti").checkpoint()
        ready = waiting.select(plan).distinct().join(left, plan, "left_anti").withColumn("stage", F.lit(len(stages) + 1)).checkpoint()
        if ready.isEmpty():
            break
        stages.append(ready)
        waiting = left
    return (listed.join(reduce(DataFrame.unionByName, stages), plan, "left").join(untaught, plan, "left")
            .select(*plan, "stage", F.coalesce("untaught", F.lit(0)).cast("bigint").alias("untaught")))


def competence_matrix(up_isu: DataFrame, markup_history: DataFrame) -> DataFrame:
    """What the disciplines of each registry plan teach and require, and at which level.

    ``unmet`` counts the disciplines that require an item which no other discipline of the plan
    teaches at that level or above.  The best level among the others is the greatest of the plan,
    or for the discipline that has it the second greatest, so disciplines aren't compared in pairs.
    """
    markup = newest_rows(markup_history, ["id"], "fetched_at")

    def levels(column: str, name: str) -> DataFrame:
        element = "struct<item:struct<id:string,name:string>,master_level:string>"
        return (markup.select(F.col("id").alias("wp_id"), F.explode(parse_array(column, element)).alias("_e"))
                .select("wp_id", as_bigint("_e.item.id").alias("item_id"), F.col("_e.item.name").alias("item_name"),
                        F.coalesce(as_bigint("_e.master_level"), F.lit(0)).alias(name)))

    items = (levels("outcomes", "taught").unionByName(levels("prerequisites", "required"), allowMissingColumns=True)
             .where("wp_id is not null and item_id is not null").groupBy("wp_id", "item_id")
             .agg(F.min("item_name").alias("item_name"), F.max("taught").alias("taught"), F.max("required").alias("required")))
    best = Window.partitionBy("up_id", "item_id").orderBy(F.desc_nulls_last("taught"), "wp_id")
    elsewhere = F.when(F.row_number().over(best) == 1, F.lead("taught").over(best)).otherwise(F.first("taught").over(best))
    unmet = F.col("required").isNotNull() & F.coalesce(F.col("elsewhere") < F.col("required"), F.lit(True))
    return (_listed(up_isu).join(items, "wp_id").withColumn("elsewhere", elsewhere).groupBy("up_id", "item_id")
            .agg(F.min("item_name").alias("item_name"), F.count("taught").alias("taught_by"), F.count("required").alias("required_by"),
                 F.max("taught").alias("taught_level"), F.max("required").alias("required_level"), F.count_if(unmet).alias("unmet")))


def reconciliation(responses: DataFrame, work_programs: DataFrame) -> DataFrame:
    """Disciplines that only the registry or only the plan constructor lists for a plan.

    The registry side is each plan's newest accepted lookup, the constructor side the latest
    load.  Plans that one side doesn't have at all are left out; an empty list is still a list.
    """
    registry = (newest_rows(load_registry_plans(responses, with_fetch=True).rows.where("id is not null"), ["id"], "fetched_at")
                .select(F.col("id").alias("up_id"), F.explode_outer(_block_disciplines("disciplines_blocks")).alias("wp_id"), F.lit(1).alias("side")))
    constructor = (latest_load(work_programs)
                   .select(F.explode(parse_array("academic_plan_in_field_of_study", PLAN_LINK_ELEMENT)).alias("_l"),
                           parse_array("wp_in_academic_plan", "struct<id:string>").alias("_d"))
                   .where(F.col("_d").isNotNull())
                   .select(as_bigint("_l.ap_isu_id").alias("up_id"), F.explode_outer("_d.id").alias("wp_id"), F.lit(2).alias("side"))
                   .where("up_id is not null"))
    # One pass over both sides: which of them has the plan, and which the discipline.
    found = (registry.unionByName(constructor).withColumn("wp_id", as_bigint("wp_id"))
             .groupBy("up_id", "wp_id").agg(F.bit_or("side").alias("sides")))
    both = found.groupBy("up_id").agg(F.bit_or("sides").alias("_all")).where("_all = 3").select("up_id")
    return (found.where("wp_id is not null and sides != 3").join(both, "up_id", "left_semi")
            .select("up_id", "wp_id", F.when(F.col("sides") == 1, "not_in_constructor").otherwise("not_in_registry").alias("finding")))


def assessment_calendar(evaluation_tools: DataFrame, work_programs: DataFrame) -> DataFrame:
    """Assessments that students of each plan face per semester and week (``deadline``).

    Tools are summed per discipline and week first, so what is joined to the plans is small.  A
    missing semester or week is a value of its own.
    """
    week = ["semester", "deadline"]
    tools = evaluation_tools.groupBy("wp_id", *week).agg(
        F.count("*").alias("assessments"), F.count_if("check_point").alias("checkpoints"), F.sum("max").alias("max_points"))
    return (plan_disciplines(work_programs).join(tools, "wp_id").groupBy("up_id", *week)
            .agg(F.sum("assessments").alias("assessments"), F.sum("checkpoints").alias("checkpoints"),
                 F.count("*").alias("disciplines"), F.sum("max_points").cast("double").alias("max_points")))
