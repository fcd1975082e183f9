"""Promotion over years, choice of a classifier, and forecasts, checked by their laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from stageflow.operators.crossfit import person_fold


def yearly(spark, folder, noisy_from):
    """Visits whose stage follows the motor total until `noisy_from`, and whose exports mislead a model from then on."""
    rows = []
    for year in range(2019, 2024):
        for i in range(60):
            total = (i * 7) % 40
            stage = total / 10 if year < noisy_from or i % 3 else 5 - total / 10
            rows.append((year * 1000 + i, dt.datetime(year, 6, 1), f"PD{i}", str(total), f"{stage:.1f}"))
    rows.append((2019001, dt.datetime(2021, 6, 1), "PD1", "7", "0.7"))  # exported again two years later
    other = {f"{c}": F.lit("-") for c in ("age", "disease_duration", "u_speech", "u_facial_expression", "u_tremor_head", "levodopa_equiv")}
    (spark.createDataFrame(rows, "record_id long, exported_at timestamp, participant_code string, updrs_iii_total string, hoehn_yahr string")
     .withColumns(other).write.parquet(os.path.join(folder, "visit_records.parquet")))


def test_folds_keep_people_together(spark):
    df = spark.createDataFrame([(i, f"P{i % 20}" if i % 7 else None) for i in range(400)], "record_id long, code string").withColumn("fold", person_fold())
    rows = df.collect()
    assert {r.fold for r in rows} == {0, 1, 2}
    assert all(len({r.fold for r in rows if r.code == c}) == 1 for c in {r.code for r in rows} - {None})
    assert len({r.fold for r in rows if r.code is None}) == 3
