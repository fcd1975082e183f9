"""The command line lists jobs and runs one into a stored table."""

from __future__ import annotations

import os

from stageflow.__main__ import jobs, main


def test_lists_jobs():
    table = jobs()
    assert {"stage_floor", "score_visits", "parse_uploads", "clean_visits_stream"} <= set(table)


def test_runs_a_job_into_a_table(spark, sf_small, scratch):
    out = os.path.join(scratch, "floor")
    assert main(["run", "stage_floor", sf_small, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["record_id", "score", "updrs_iii", "adjusted", "lifted"]
    assert stored.count() > 0
