"""The command line writes one report, or runs all top-disease reports."""

from __future__ import annotations

import os

from table_views import tables_dir

from epicohort.__main__ import main


def test_single_report(spark, scratch):
    out = os.path.join(scratch, "top")
    assert main(["report", "top_diseases", "--tables", tables_dir("0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_report_run_returns_failure_status_when_a_report_fails(spark, scratch):
    # The top disease's cohort in these tables has unreadable birth years, so the two age
    # reports fail by rule and the run reports it.
    code = main(["reports", "--tables", tables_dir("0.001"), "--out", os.path.join(scratch, "run")])
    assert code == 1
    assert os.path.exists(os.path.join(scratch, "run", "top_disease_causes"))
