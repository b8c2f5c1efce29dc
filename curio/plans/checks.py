"""Data-quality reports over staging and detail tables.

Parquet tables enforce no keys, references or widths, so these jobs report
what a database would have refused, as rows a team can act on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.json import as_bigint, parse_object
from curio.operators.quality import cast_violations, key_violations, length_violations, orphans, value_report
from curio.plans.detail import editor_links


def key_report(up_description: DataFrame, wp_markup: DataFrame, evaluation_tools: DataFrame,
               editors: DataFrame, links: DataFrame, daily: DataFrame) -> DataFrame:
    """Keys that break the declared unique and primary keys."""
    parts = [
        key_violations(up_description, ["id"], "up_description.id unique"),
        key_violations(wp_markup, ["id"], "wp_markup.id unique"),
        key_violations(evaluation_tools, ["id"], "evaluation_tools.id unique"),
        key_violations(editors, ["id"], "dim_editors.id primary", primary=True),
        key_violations(links, ["wp_id", "editor_id"], "discipline_editors.wp_id,editor_id primary", primary=True),
        key_violations(daily, ["wp_id", "update_ts"], "discipline_daily.wp_id,update_ts primary", primary=True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_report(up_detail: DataFrame, up_description: DataFrame, disc_by_year: DataFrame,
                  evaluation_tools: DataFrame, daily: DataFrame, links: DataFrame, editors: DataFrame,
                  units: DataFrame) -> DataFrame:
    """Child key values without a parent row; NULL keys pass."""
    parts = [
        orphans(up_detail, "ap_isu_id", up_description, "id", "up_detail.ap_isu_id -> up_description.id"),
        orphans(disc_by_year, "ap_isu_id", up_description, "id", "disc_by_year.ap_isu_id -> up_description.id"),
        orphans(evaluation_tools, "wp_id", daily, "wp_id", "evaluation_tools.wp_id -> discipline_daily.wp_id"),
        orphans(links, "editor_id", editors, "id", "discipline_editors.editor_id -> dim_editors.id"),
        orphans(daily, "unit_id", units, "id", "discipline_daily.unit_id -> dim_units.id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared widths of editor fields, checked on every editor element.
EDITOR_WIDTHS = {"isu_number": 6, "username": 50, "first_name": 50, "last_name": 50, "email": 50}
# Declared widths of discipline detail columns.
DISCIPLINE_DETAIL_WIDTHS = {"expertise_status": 3, "discipline_code": 20, "structural_unit": 100}


def type_report(su_wp: DataFrame, wp_detail: DataFrame, up_detail: DataFrame, up_description: DataFrame) -> DataFrame:
    """Values too long for their declared width, or not castable to their type."""
    def too_long(prefix: str, widths: dict[str, int]) -> list:
        return [(f"{prefix}.{c} width {n}", F.col(c), length_violations(F.col(c), n)) for c, n in widths.items()]

    numbers = [(f"up_description.{c} integer", F.col(c), cast_violations(F.col(c), "int"))
               for c in ("faculty_id", "selection_year")]
    return (value_report(editor_links(su_wp), too_long("su_wp.editors", EDITOR_WIDTHS))
            .unionByName(value_report(wp_detail, too_long("wp_detail", DISCIPLINE_DETAIL_WIDTHS)))
            .unionByName(value_report(up_detail, too_long("up_detail", {"on_check": 20})))
            .unionByName(value_report(up_description, numbers)))


def duplicate_fetches(up_detail: DataFrame) -> DataFrame:
    """Plans fetched more than once on one day, with distinct bodies and exact repeats.

    Three stacked aggregates, each pre-aggregated before its shuffle, so a
    plan fetched over and over never lands whole in one task.
    """
    body = ["ap_isu_id", "on_check", "laboriousness", "academic_plan_in_field_of_study"]
    rows = up_detail.withColumn("day", F.to_date("update_ts"))
    per_row = rows.groupBy("id", "day", *body, "update_ts").agg(F.count(F.lit(1)).alias("_n"))
    per_body = per_row.groupBy("id", "day", *body).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    return (per_body.groupBy("id", "day")
            .agg(F.sum("_n").cast("bigint").alias("fetches"),
                 F.count(F.lit(1)).alias("distinct_bodies"),
                 F.sum("_rows").cast("bigint").alias("_distinct_rows"))
            .where(F.col("fetches") > 1)
            .select("id", "day", "fetches", "distinct_bodies",
                    (F.col("fetches") - F.col("_distinct_rows")).alias("exact_repeats")))


def heavy_hitter_plans(up_detail: DataFrame, phi: float = 0.01) -> DataFrame:
    """Registry plans taking at least ``phi`` of all fetches (NULL is a value).

    Counts are exact: a grouped count is combined map-side, so the work per
    task stays bounded however skewed the plans are, and the output has one
    row per plan at most.
    """
    counts = up_detail.groupBy("ap_isu_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = up_detail.select(F.count(F.lit(1))).scalar()
    share = F.col("est_rows").cast("double") / total.cast("double")
    return counts.select("ap_isu_id", "est_rows", share.alias("share")).where(F.col("share") >= F.lit(phi))


def approx_editors_by_unit(su_wp: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct editors and disciplines per unit (HyperLogLog++)."""
    listing = parse_object("wp_list", "struct<id:string,editors:array<struct<id:string>>>")
    parsed = su_wp.select("fak_id", as_bigint(listing["id"]).alias("wp_id"),
                          listing["editors"]["id"].alias("_editor_ids"))
    editors = parsed.select("fak_id", F.explode("_editor_ids").alias("_e")).select(
        "fak_id", F.col("_e").try_cast("bigint").alias("editor_id"))
    e = editors.groupBy("fak_id").agg(F.approx_count_distinct("editor_id", relative_sd).alias("editors"))
    d = parsed.groupBy("fak_id").agg(F.approx_count_distinct("wp_id", relative_sd).alias("disciplines"))
    return (d.join(e, "fak_id", "left")
            .select("fak_id", F.coalesce("editors", F.lit(0)).cast("bigint").alias("editors"),
                    F.col("disciplines").cast("bigint").alias("disciplines")))


def staging_rejects(api_responses: DataFrame, description_files: DataFrame) -> DataFrame:
    """Every record a staging loader refuses, with the reason.

    Covers bad responses of every endpoint, over-wide practice records and
    description files that are malformed, lack an id or miss required keys.
    """
    from curio.plans import staging
    from curio.sources.responses import rejected

    responses = rejected(api_responses).select(
        F.lit("api_responses").alias("source"), "endpoint",
        F.col("response_id").cast("string").alias("item"), "reason")
    practice = staging.load_practice(api_responses).rejects.where(~F.col("reason").isin(
        "status", "not_json", "no_results", "no_result", "not_array")).select(
        F.lit("api_responses").alias("source"), "endpoint",
        F.col("response_id").cast("string").alias("item"), "reason")
    files = (staging.description_verdicts(description_files)
             .where(~F.col("verdict").isin("ok", "skipped"))
             .select(F.lit("description_files").alias("source"), F.lit(None).cast("string").alias("endpoint"),
                     F.col("path").alias("item"),
                     F.when(F.size("missing") > 0,
                            F.concat(F.col("verdict"), F.lit(": "), F.array_join("missing", ", ")))
                      .otherwise(F.col("verdict")).alias("reason")))
    return responses.unionByName(practice).unionByName(files)


def fetches_by_year_status(up_detail: DataFrame) -> DataFrame:
    """Plan detail fetches per admission year and review status, with distinct plans.

    The year comes from the first element of each fetch (quoted numbers
    accepted; NULL when the array is empty or does not parse).  Distinct
    plans are counted in two stacked aggregates, each combined map-side.
    """
    from curio.functions.json import as_int, parse_array
    from curio.schemas import PLAN_DETAIL_ELEMENT
    rows = up_detail.select(
        as_int(F.get(parse_array("academic_plan_in_field_of_study", PLAN_DETAIL_ELEMENT), 0)["year"]).alias("year"),
        "on_check", "ap_isu_id")
    per_plan = rows.groupBy("year", "on_check", "ap_isu_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_plan.groupBy("year", "on_check")
            .agg(F.sum("_n").cast("bigint").alias("fetches"), F.count("ap_isu_id").alias("plans")))
