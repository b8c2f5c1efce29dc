"""The command line lists and runs jobs."""

import os

from curio.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "plan_approval_counts" in listed and listed == job_names()


def test_runs_a_job_into_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["run", "plan_credit_counts", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert {r.laboriousness_status for r in spark.read.parquet(out).collect()} <= {"Корректно", "Некорректно"}
