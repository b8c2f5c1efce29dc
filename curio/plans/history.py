"""Versioned history built from daily snapshots and appended fetches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.functions.json import canonical
from curio.operators.history import scd2
from curio.operators.top import first_per_key
from curio.sinks import key_bucket, read_stored, replace, update_parts

PLAN_RECORD = ("academic_plan_in_field_of_study", "wp_in_academic_plan")
#: Parts of the stored version table, by a hash of the plan record's id.
BUCKETS = 64


def plan_status_history(plan_daily: DataFrame) -> DataFrame:
    """Versions of each plan's review status and credits with validity intervals."""
    return scd2(plan_daily, ["app_isu_id"], "update_ts", ["on_check", "laboriousness"])


def discipline_status_history(discipline_daily: DataFrame) -> DataFrame:
    """Versions of each discipline's status and annotation across load times."""
    return scd2(discipline_daily, ["wp_id"], "update_ts", ["wp_status", "wp_description"])


def registry_plan_latest(up_isu: DataFrame) -> DataFrame:
    """Current registry version per plan.

    Fetches carry no time, so the versions of a plan are its distinct rows;
    with one version its values are current, with several the current one
    cannot be told and both values are NULL.
    """
    versions = up_isu.distinct()
    return (versions.groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.first("total_intensity").alias("_ti"), F.first("disciplines_blocks").alias("_db"))
            .select("id", "versions",
                    F.when(F.col("versions") == 1, F.col("_ti")).alias("total_intensity"),
                    F.when(F.col("versions") == 1, F.col("_db")).alias("disciplines_blocks")))


# ---------------------------------------------------------------- plan records

def _content() -> Column:
    """Equal for plan records whose JSON columns hold the same values; text that doesn't parse stands for itself."""
    return F.sha2(F.to_json(F.array(*[F.coalesce(canonical(x), x) for x in PLAN_RECORD])), 256)


def _snapshots(work_programs: DataFrame) -> DataFrame:
    """One row per plan record and load time: the greatest of repeated ones."""
    rows = work_programs.select("id", "valid_from", *PLAN_RECORD)
    return (first_per_key(rows, ["id", "valid_from"], PLAN_RECORD[::-1], descending=True)
            .withColumn("_content", _content()))


def plan_record_versions(work_programs: DataFrame) -> DataFrame:
    """Versions of every plan record, from its daily snapshots.

    A version starts at the first snapshot and wherever the content differs from the
    snapshot before; white space and key order in the JSON don't matter.  A day
    on which a plan is missing neither ends nor starts a version.
    """
    return scd2(_snapshots(work_programs), ["id"], "valid_from", ["_content"], carried=PLAN_RECORD).drop("_content")


def store_record_versions(work_programs: DataFrame, path: str) -> DataFrame:
    """Write the versions of all plan records as a table and return it."""
    replace(plan_record_versions(work_programs), path, key_bucket(["id"], BUCKETS))
    return read_stored(work_programs.sparkSession, path)


def update_record_versions(work_programs: DataFrame, path: str, days: Collection[str]) -> list[str]:
    """Bring the loads of ``days``, already in ``work_programs``, into the stored versions.

    A load that agrees with the version in force at its time changes nothing, so a plan costs
    a comparison on most days.  Only plans with another content then, or a load before their
    first version, get their versions anew from all their snapshots: a late day can split a version,
    extend it back or join two.  Returns the parts of the table that were rewritten.
    """
    spark = work_programs.sparkSession
    loaded = _snapshots(work_programs.where(F.to_date("valid_from").cast("string").isin(list(days)))).alias("new")
    versions = read_stored(spark, path).withColumn("_content", _content()).alias("old")
    during = ((F.col("new.id") == F.col("old.id")) & (F.col("new.valid_from") >= F.col("old.valid_from"))
              & (F.col("new.valid_from") < F.col("old.valid_to")))
    same_text = F.lit(True)
    for column in PLAN_RECORD:
        same_text = same_text & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    agrees = (F.col("new._content") == F.col("old._content")) & ((F.col("new.valid_from") > F.col("old.valid_from")) | same_text)
    bucket = key_bucket(["id"], BUCKETS)
    changed = (loaded.join(versions, during & agrees, "left_anti").select("id").distinct()
               .withColumn("_bucket", bucket)).checkpoint()
    touched = [x[0] for x in changed.select("_bucket").distinct().collect()]  # at most BUCKETS
    if not touched:
        return []
    others = read_stored(spark, path, touched).join(changed, "id", "left_anti")
    anew = plan_record_versions(work_programs.join(changed, "id", "left_semi"))
    return update_parts(others.unionByName(anew), path, bucket, touched)
