"""Screening of participants at risk, by its laws and on odd inputs."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from stageflow.operators.model import model_features
from stageflow.plans import screening
from stageflow.sources.model_store import load_model
from stageflow.spec import UPDRS_ITEMS


def test_diagnosed_score_above_healthy_and_scores_follow_signs(spark, sf_mid, scratch):
    path = os.path.join(scratch, "model")
    rows = screening.early_signs_screening(spark, sf_mid, path).collect()
    assert len({r.participant_code for r in rows}) == len(rows) and all(0 <= r.score <= 1 for r in rows)
    diagnosed, healthy = ([r.score for r in rows if r.cohort == c] for c in (screening.DIAGNOSED, screening.HEALTHY))
    assert sum(d > h for d in diagnosed for h in healthy) >= 0.85 * len(diagnosed) * len(healthy)
    at_risk = spark.createDataFrame([r for r in rows if r.cohort == screening.AT_RISK])
    assert at_risk.stat.corr("score", "item_sum") > 0.5
    # The saved model gives those at risk the same scores again.
    model = load_model(path)
    assert model_features(model) == list(UPDRS_ITEMS)
    again = screening.score_exams(model, screening.complete_exams(spark, sf_mid).filter(F.col("cohort") == screening.AT_RISK))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows if r.cohort == screening.AT_RISK}


def exams(spark, folder, rows):
    data = spark.createDataFrame([(*r, datetime(2023, 1, 1)) for r in rows],
                                 "record_id long, participant_code string, visit_ts timestamp, item string, exported_at timestamp")
    data.withColumns({c: F.col("item") for c in UPDRS_ITEMS}).drop("item").write.parquet(os.path.join(folder, "visit_records.parquet"))


def test_latest_complete_examination_counts(spark, scratch):
    day = [datetime(2023, 1, d) for d in (1, 2, 3)]
    exams(spark, scratch, [(1, " rbd1", day[0], "1"), (2, "RBD1", day[1], " 2 "), (3, "RBD1", day[1], "3"), (4, "RBD1", day[2], "2.0"),
                           (5, "XX1", day[0], "1"), (6, None, day[0], "1")])
    rows = screening.early_signs_screening(spark, scratch, os.path.join(scratch, "model")).collect()
    # Nobody diagnosed or healthy to compare with, so there is no score.
    assert [tuple(r) for r in rows] == [("RBD1", "RBD", 3, 81, None)]


def test_no_visits_give_no_rows(spark, scratch):
    exams(spark, scratch, [])
    assert screening.early_signs_screening(spark, scratch, os.path.join(scratch, "model")).collect() == []
