"""Physical plans: assessment runs without shuffles or Python; scans read only needed columns."""

from __future__ import annotations

import re

import pytest

from stageflow.operators.model import fit_stage_model
from stageflow.operators.requests import fill_defaults, validate_ranges
from stageflow.plans import requests, summaries, visits


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def test_assessment_has_no_exchange_and_no_python(spark, sf_small):
    model = fit_stage_model(visits.training_table(spark, sf_small), trees=3, depth=2)
    raw = spark.read.parquet(f"{sf_small}/score_requests.parquet")
    out = requests.assess(model, validate_ranges(fill_defaults(raw)))
    text = plan_text(out)
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("job,allowed", [
    (visits.stage_floor, {"record_id", "exported_at", "hoehn_yahr", "updrs_iii_total"}),
    (visits.explain_visit_indicators, {"record_id", "exported_at", "updrs_iii_total", "u_tremor_head",
                                       "u_facial_expression", "u_speech", "disease_duration", "levodopa_equiv"}),
    (summaries.band_counts_by_site, {"record_id", "exported_at", "site_code", "hoehn_yahr", "updrs_iii_total",
                                     "site_name"}),
])
def test_scans_read_only_needed_columns(spark, sf_small, job, allowed):
    df = job(spark, sf_small)
    for schema in read_schemas(df):
        cols = set(re.findall(r"(\w+):", schema))
        assert cols <= allowed, cols - allowed


def test_rules_need_one_shuffle(spark, sf_small):
    text = plan_text(visits.rated_assessment(spark, sf_small))
    assert text.count("Exchange hashpartitioning(record_id") == 1
    assert "Python" not in text
