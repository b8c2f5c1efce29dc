"""Jobs on input where one plan holds a third of all fetches."""

import pytest
from pyspark.sql import functions as F

from curio import jobs
from curio.plans import checks_sql, detail_sql
from tests.oracle import compare


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    n = 30000
    rows = spark.range(n).select(
        F.col("id").alias("n"),
        # Every third row belongs to plan 1; the rest spread over 500 plans.
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("ap_isu_id"))
    up_detail = rows.select(
        (F.col("n") % 97).alias("id"),
        F.when(F.col("n") % 211 == 0, F.lit(None)).otherwise(F.col("ap_isu_id")).cast("bigint").alias("ap_isu_id"),
        F.when(F.col("n") % 5 == 0, F.lit("verified")).otherwise(F.lit("in_work")).alias("on_check"),
        F.when(F.col("n") % 7 == 0, F.lit(None)).otherwise(F.lit(240)).cast("bigint").alias("laboriousness"),
        F.when(F.col("n") % 13 == 0, F.lit("[]"))
         .otherwise(F.concat(F.lit('[{"year": '), (2020 + F.col("n") % 6).cast("string"),
                             F.lit(', "qualification": "bachelor", "title": "T'), (F.col("n") % 4).cast("string"),
                             F.lit('"}]'))).alias("academic_plan_in_field_of_study"),
        (F.lit("2024-09-02 00:00:00").cast("timestamp_ntz")
         + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("n") % 2000).cast("int"), F.lit(0))).alias("update_ts"))
    up_detail.repartition(8).write.parquet(f"{root}/up_detail.parquet")
    spark.createDataFrame([(2, "T1", "F1")], "id bigint, edu_program_name string, faculty_name string") \
        .write.parquet(f"{root}/up_description.parquet")
    return root


@pytest.mark.parametrize("name,job,sql", [
    ("plan_daily", jobs.plan_daily_job, detail_sql.PLAN_DAILY_SQL),
    ("heavy_hitter_plans", jobs.heavy_hitter_plans_job, checks_sql.HEAVY_HITTER_PLANS_SQL),
    ("duplicate_fetches", jobs.duplicate_fetches_job, checks_sql.DUPLICATE_FETCHES_SQL),
])
def test_skewed_input_matches_reference_sql(spark, skewed_root, name, job, sql):
    ok, message = compare(job(spark, skewed_root), sql, skewed_root)
    assert ok, message


def test_hot_plan_is_a_heavy_hitter(spark, skewed_root):
    shares = {r.ap_isu_id: r.share for r in jobs.heavy_hitter_plans_job(spark, skewed_root).collect()}
    assert shares[1] == pytest.approx(1 / 3, abs=0.01)


def test_orphans_with_a_hot_key(spark, skewed_root):
    from curio.operators.quality import orphans
    from curio.sources.tables import Warehouse
    w = Warehouse(spark, skewed_root)
    got = {r.key_value: r.rows for r in orphans(w.up_detail, "ap_isu_id", w.up_description, "id", "o").collect()}
    assert got[1] == 10000 - len([i for i in range(0, 30000, 3) if i % 211 == 0])
    assert 2 not in got
