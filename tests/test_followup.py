"""Jobs that follow participants: hand-worked rows, brute force and laws."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stageflow.functions import rules as R
from stageflow.functions.numbers import clean_number
from stageflow.operators.effects import input_effects
from stageflow.operators.header_match import match_headers
from stageflow.operators.model import predict_stage
from stageflow.plans import followup, models, requests, uploads
from stageflow.plans.common import current_visits
from stageflow.plans.summaries import latest_visit_per_participant
from stageflow.sources.model_store import load_model
from stageflow.spec import FEATURES, RULES


@pytest.fixture(scope="module")
def model_dir(spark, sf_small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stage-model"))
    models.train_stage_model(spark, sf_small, model_dir=path, trees=10, depth=5).collect()
    return path


def test_kaplan_meier_on_known_visits(spark, scratch):
    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    visits = [("PD1", 0, "1"), ("PD1", 10, "3"), ("PD1", 20, "2"),    # reached on day 10
              ("pd2 ", 0, "2"), ("PD2", 5, "2.5"),                    # last seen on day 5
              ("PD3", 3, "2"), ("PD3", 13, "4"),                      # reached on day 10 after the first visit
              ("PD4", 0, "1"), ("PD4", 30, "1"), ("PD4", 40, "5"),    # reached on day 40
              ("PD5", 0, "3"), ("PD5", 9, "1"),                       # advanced from the start: left out
              ("HC1", 0, "-"), (None, 0, "4")]
    spark.createDataFrame([(i, day(50), code, day(d), stage, "10") for i, (code, d, stage) in enumerate(visits)],
                          "record_id long, exported_at timestamp, participant_code string, visit_ts timestamp, hoehn_yahr string, updrs_iii_total string"
                          ).write.parquet(os.path.join(scratch, "visit_records.parquet"))
    rows = sorted(map(tuple, followup.time_to_advanced_stage(spark, scratch).collect()))
    assert rows == [("PD", 10, 3, 2, pytest.approx(1 / 3)), ("PD", 40, 1, 1, 0.0)]


def test_reports_say_what_holds(spark, sf_small, model_dir):
    rows = followup.participant_reports(spark, sf_small, model_dir=model_dir).collect()
    latest = {r.participant_code: r for r in latest_visit_per_participant(spark, sf_small).collect()}
    stages = {r.record_id: r for r in models.score_visits_hybrid(spark, sf_small, model_dir=model_dir).collect()}
    assert {r.participant_code: r.record_id for r in rows} == {c: r.record_id for c, r in latest.items()}
    motor = next(r.message for r in RULES if r.code == "motor")
    for r in rows:
        assert r.stage == stages[r.record_id].stage
        assert r.severity in r.report and f"{r.stage:.2f}" in r.report and all(m in r.report for m in r.messages)
        assert (motor in r.messages) == (latest[r.participant_code].updrs_iii > 30) and r.messages


def test_effects_are_differences_of_predictions(spark, model_dir):
    model = load_model(model_dir)
    asked = [(1, 70.0, 45.0, 8.0, 3.0, 2.0, 1.0, 600.0), (2, 30.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (3, 70.0, 0.0, 0.0, 0.0, 0.0, 0.0, 600.0)]
    names = [f.name for f in FEATURES]
    df = spark.createDataFrame(asked, ["request_id", *names])
    got = {r.request_id: r for r in input_effects(model, df, "request_id").collect()}
    predict = lambda frame: {r.request_id: r.p for r in predict_stage(model, frame, "p").collect()}
    base = predict(df)
    effects = {f.name: predict(df.withColumn(f.name, F.lit(f.default))) for f in FEATURES}
    for i, row in got.items():
        expected = {n: base[i] - effects[n][i] for n in names}
        assert row.stage == base[i] and {n: row[f"{n}_effect"] for n in names} == expected
        greatest = max(map(abs, expected.values()))
        assert row.main_input == (next(n for n in names if abs(expected[n]) == greatest) if greatest else None)
    assert got[2].main_input is None and got[1].main_input is not None


def test_every_valid_request_is_explained(spark, sf_small, model_dir):
    rows = requests.explain_predicted_stage(spark, sf_small, model_dir=model_dir).collect()
    valid = {r.request_id for r in requests.validate_request_ranges(spark, sf_small).filter("valid").collect()}
    assert len(rows) == len(valid) and {r.request_id for r in rows} == valid and any(r.main_input for r in rows)


def test_stages_of_any_days_are_within_their_error(spark, sf_mid, model_dir, scratch):
    rows = followup.stage_distribution_any_days(spark, sf_mid, model_dir=model_dir, out_dir=scratch).collect()
    model = load_model(model_dir)
    scored = predict_stage(model, models.scoring_frame(spark, sf_mid, [f.name for f in FEATURES], ["visit_ts"]), "p")
    exact = sorted((r.visit_ts.date(), r.p) for r in scored.select("visit_ts", "p").collect())
    assert len(rows) > 12
    for r in rows:
        inside = [p for d, p in exact if r.last_day - dt.timedelta(days=364) <= d <= r.last_day]
        assert r.n == len(inside) and (r.last_day + dt.timedelta(days=1)).day == 1
        for name, q in followup.QUANTILES.items():
            assert sum(p < r[name] for p in inside) <= (q + 0.01) * r.n and sum(p <= r[name] for p in inside) >= (q - 0.01) * r.n
        assert r.q10 <= r.q25 <= r.q50 <= r.q75 <= r.q90
    first, last = exact[0][0], exact[len(exact) // 2][0]
    one = followup.stages_between(spark.read.parquet(scratch), first, last).first()
    assert one.n == sum(first <= d <= last for d, _ in exact)


def test_sets_of_indicators_equal_brute_force(spark, sf_small):
    names = {f.name: f.visit_column for f in FEATURES}
    signs = F.array_compact(F.array(*[F.when(clean_number(u) > 2, F.lit(u)) for u in followup.MOTOR_SIGNS]))
    reasons = F.array_except(R.reason_codes({n: clean_number(c) for n, c in names.items()}), F.array(F.lit("all_low")))
    records = [r[0] for r in current_visits(spark, sf_small, [*names.values(), *followup.MOTOR_SIGNS]).select(F.concat(reasons, signs)).collect()]
    total, least = len(records), 0.1 * len(records)
    single = Counter(i for r in records for i in r)
    expected, level = {}, [(i,) for i in sorted(single) if single[i] >= least]
    while level:  # sets of each size, grown from frequent smaller ones
        longer = sorted({tuple(sorted({*a, *b})) for a, b in itertools.combinations(level, 2) if len({*a, *b}) == len(a) + 1})
        counts = {s: sum(set(s) <= set(r) for r in records) for s in longer}
        level = [s for s, n in counts.items() if n >= least]
        expected |= {"+".join(s): (len(s), counts[s]) for s in level}
    got = followup.indicators_found_together(spark, sf_small, min_percent=10).collect()
    assert {r.indicators: (r["size"], r.n) for r in got} == expected and len(got) == len(expected) > 3
    for r in got:
        chance = 1.0
        for i in r.indicators.split("+"):
            chance *= single[i] / total
        assert r.share == pytest.approx(r.n / total) and r.lift == pytest.approx(r.n / total / chance)


def test_misspelled_headers_are_found_or_left_open(spark):
    files = spark.createDataFrame([(1, ["Code", "Agee", "Speech", "Stagf"]), (2, ["Age", "Agee", "Spech", "Speec", "xx"]), (3, []), (4, ["Age", "Age"])],
                                  "upload_id long, header array<string>")
    got = {(r.upload_id, r.wanted): tuple(r)[2:] for r in match_headers(files, ["Age", "Speech", "Stage"]).collect()}
    assert got == {
        (1, "Age"): ("repaired", "Agee", 2), (1, "Speech"): ("exact", "Speech", 3), (1, "Stage"): ("repaired", "Stagf", 4),
        (2, "Age"): ("exact", "Age", 1), (2, "Speech"): ("ambiguous", None, None), (2, "Stage"): ("missing", None, None),
        (3, "Age"): ("missing", None, None), (3, "Speech"): ("missing", None, None), (3, "Stage"): ("missing", None, None),
        (4, "Age"): ("exact", "Age", 1), (4, "Speech"): ("missing", None, None), (4, "Stage"): ("missing", None, None)}


def test_uploaded_headers_match_as_they_are(spark, sf_small):
    rows = uploads.match_upload_headers(spark, sf_small).collect()
    headers = {r.upload_id: list(r.header) for r in uploads.parsed_files(spark, sf_small).collect()}
    for r in rows:
        assert (r.outcome == "exact") == (r.wanted in headers[r.upload_id])
