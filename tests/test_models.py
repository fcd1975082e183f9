"""Training, saving, loading and scoring with small forests, checked by their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stageflow.operators.model import _training_rows, assemble_features, fit_stage_model, model_features, n_trees, predict_stage, trees_at_once
from stageflow.plans import models, visits
from stageflow.sources.model_store import ModelNotFoundError, load_model, save_model
from stageflow.spec import FEATURE_NAMES, STATUS_NEGATIVE, STATUS_POSITIVE


@pytest.fixture(scope="module")
def model_dir(spark, sf_small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stage-model"))
    rows = models.train_stage_model(spark, sf_small, model_dir=path, trees=10, depth=4).collect()
    assert [r.feature for r in rows] == list(FEATURE_NAMES)
    assert {r.n_trees for r in rows} == {10}
    return path


def test_saved_feature_order(model_dir):
    assert model_features(load_model(model_dir)) == list(FEATURE_NAMES)


def test_missing_model_says_train_first(scratch):
    with pytest.raises(ModelNotFoundError, match="train the model first") as err:
        load_model(os.path.join(scratch, "nothing-here"))
    assert err.value.__cause__ is not None


def test_score_visits_laws(spark, sf_small, model_dir):
    out = models.score_visits(spark, sf_small, model_dir=model_dir)
    rows = out.orderBy("record_id").collect()
    current = visits.derive_stage_label(spark, sf_small)
    assert len(rows) == current.count()
    assert [r.patient for r in rows] == list(range(1, len(rows) + 1))
    lo, hi = current.agg(F.min("hoehn_yahr"), F.max("hoehn_yahr")).first()
    assert all(lo - 0.01 <= r.stage <= hi + 0.01 for r in rows)
    again = models.score_visits(spark, sf_small, model_dir=model_dir).orderBy("record_id").collect()
    assert [r.stage for r in again] == [r.stage for r in rows]


def test_hybrid_never_below_bulk(spark, sf_small, model_dir):
    bulk = {r.record_id: r.stage for r in models.score_visits(spark, sf_small, model_dir=model_dir).collect()}
    for r in models.score_visits_hybrid(spark, sf_small, model_dir=model_dir).collect():
        assert r.stage >= bulk[r.record_id]
        if r.updrs_iii > 50:
            assert r.stage >= 3.5 and r.status == "Parkinson's"


def test_single_vs_bulk_gap_laws(spark, sf_small, model_dir):
    for r in models.single_vs_bulk_gap(spark, sf_small, model_dir=model_dir).collect():
        assert r.updrs_iii > 30 and r.single in (2.5, 3.5) and r.single > r.bulk


def test_reload_scores_equal(spark, sf_small, scratch):
    rows = models.reload_model_and_score(spark, sf_small, model_dir=scratch, trees=5, depth=3).collect()
    assert rows and all(r.stage_before == r.stage_after for r in rows)


def test_holdout_error_beats_mean(spark, sf_mid):
    rows = {r.cohort: r for r in models.stage_model_holdout_error(spark, sf_mid, trees=20, depth=5).collect()}
    assert rows["ALL"].mae < rows["ALL"].mae_mean
    assert rows["ALL"].n_test == sum(r.n_test for c, r in rows.items() if c != "ALL")


def test_classifier_metrics_consistent(spark, sf_mid):
    m = models.status_classifier_metrics(spark, sf_mid, trees=10, depth=5).first()
    assert m.tp + m.fp + m.tn + m.fn == m.n_test
    majority = max(m.tp + m.fn, m.tn + m.fp) / m.n_test
    assert m.accuracy >= majority
    assert m.f1 == pytest.approx(2 * m.precision * m.recall / (m.precision + m.recall))


def test_flagship_one_row_per_record(spark, sf_small):
    out = models.stage_severity_why(spark, sf_small, trees=5, depth=3)
    assert out.columns == ["record_id", "age", "updrs_iii", "stage", "severity", "reasons"]
    rows = out.collect()
    assert len(rows) == len({r.record_id for r in rows}) == visits.derive_stage_label(spark, sf_small).count()
    assert all(r.reasons for r in rows)


def test_drift_by_month_counts_every_record(spark, sf_small, model_dir):
    rows = models.stage_model_drift_by_month(spark, sf_small, model_dir=model_dir).collect()
    assert sum(r.n_records for r in rows) == visits.derive_stage_label(spark, sf_small).count()
    assert all(r.mean_abs_gap >= 0 for r in rows)


def _mean_predictor_error_on_complete_speech(spark, data_dir):
    from stageflow.plans.common import cleaned_visits

    def complete(c):
        return F.col(c).isNotNull() & (F.size(c) == 12) & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x))

    df = cleaned_visits(spark, data_dir, ["speech_reading", "speech_monologue"]).filter(
        complete("speech_reading") & complete("speech_monologue"))
    held = (F.col("record_id") % 5) == 0
    mean = df.filter(~held).agg(F.avg("hoehn_yahr")).first()[0]
    return df.filter(held).agg(F.avg(F.abs(F.col("hoehn_yahr") - F.lit(mean)))).first()[0]


def test_acoustic_comparison_laws(spark, sf_mid, scratch):
    rows = {r.model: r for r in models.train_acoustic_stage_model(
        spark, sf_mid, model_dir=os.path.join(scratch, "acoustic"), trees=20, depth=5).collect()}
    assert set(rows) == {"clinical", "clinical_acoustic"}
    assert rows["clinical"].n_features == 7 and rows["clinical_acoustic"].n_features == 31
    assert rows["clinical"].n_train == rows["clinical_acoustic"].n_train
    assert rows["clinical"].n_test == rows["clinical_acoustic"].n_test
    baseline = _mean_predictor_error_on_complete_speech(spark, sf_mid)
    assert rows["clinical"].mae < baseline and rows["clinical_acoustic"].mae < baseline
    saved = load_model(os.path.join(scratch, "acoustic"))
    assert model_features(saved)[:7] == list(FEATURE_NAMES) and len(model_features(saved)) == 31


def test_status_classifier_beats_majority(spark, sf_small, scratch):
    rows = models.train_status_classifier(spark, sf_small, model_dir=scratch, trees=10, depth=5).collect()
    agree = sum(r.label == r.predicted for r in rows)
    majority = max(sum(r.label for r in rows), sum(1 - r.label for r in rows))
    assert agree >= majority


@pytest.mark.parametrize("job", ["score_visits", "score_visits_hybrid", "predicted_stage_distribution",
                                 "single_vs_bulk_gap", "rating_vs_prediction_gap"])
def test_scoring_without_a_model_says_train_first(spark, sf_small, scratch, job):
    with pytest.raises(ModelNotFoundError, match="train the model first"):
        getattr(models, job)(spark, sf_small, model_dir=os.path.join(scratch, "no-model"))


def test_assessment_without_a_model_fails_before_writing(spark, sf_small, scratch):
    from stageflow.plans import requests

    quarantine = os.path.join(scratch, "quarantine")
    with pytest.raises(ModelNotFoundError):
        requests.assess_requests(spark, sf_small, model_dir=os.path.join(scratch, "no-model"),
                                 quarantine_dir=quarantine)
    assert not os.path.exists(quarantine)


def test_model_jobs_on_odd_rows(spark, odd_dir, scratch):
    current = visits.derive_stage_label(spark, odd_dir).count()
    flagship = models.stage_severity_why(spark, odd_dir, trees=3, depth=2).collect()
    assert len(flagship) == current and all(r.severity and r.reasons for r in flagship)
    path = os.path.join(scratch, "odd-model")
    models.train_stage_model(spark, odd_dir, model_dir=path, trees=3, depth=2).collect()
    scored = models.score_visits(spark, odd_dir, model_dir=path).orderBy("patient").collect()
    assert [r.patient for r in scored] == list(range(1, current + 1))


def test_dual_scores_are_those_of_either_model_alone(spark, sf_small, model_dir, scratch):
    trained = models.train_status_classifier(spark, sf_small, model_dir=scratch, trees=10, depth=5)
    predicted = {r.record_id: r.predicted for r in trained.collect()}
    stages = {r.record_id: r.stage for r in models.score_visits(spark, sf_small, model_dir=model_dir).collect()}
    dual = models.score_dual(spark, sf_small, classifier_dir=scratch, regressor_dir=model_dir).collect()
    assert {r.record_id: r.stage for r in dual} == stages and len(dual) == len(stages)
    assert {(predicted[r.record_id], r.status) for r in dual} == {(1, STATUS_POSITIVE), (0, STATUS_NEGATIVE)}


def test_publishing_again_leaves_one_row_per_record(spark, sf_small, model_dir, scratch):
    first = models.publish_scored_visits(spark, sf_small, model_dir=model_dir, out_dir=scratch).count()
    again = models.publish_scored_visits(spark, sf_small, model_dir=model_dir, out_dir=scratch)
    assert again.count() == first == again.select("record_id").distinct().count()
    stages = {r.record_id: r.stage for r in models.score_visits(spark, sf_small, model_dir=model_dir).collect()}
    assert {r.record_id: r.stage for r in again.collect()} == stages


def test_trees_trained_in_groups_are_one_model(spark, sf_small, scratch):
    data = visits.training_table(spark, sf_small)
    model = fit_stage_model(data, trees=7, depth=3, at_once=3)
    assert n_trees(model) == 7
    forests = model.stages[1:-1]
    assert [f.getNumTrees for f in forests] == [3, 3, 1]
    assert len({t.toDebugString.split("\n", 1)[1] for f in forests for t in f.trees}) > 3  # each group draws its own rows
    scored = predict_stage(load_model(save_model(model, scratch + "/model")), data, "stage")
    assert scored.columns == [*data.columns, "stage"]
    each = data
    for i, f in enumerate(forests):
        each = f.transform(assemble_features(each)).drop("_features")
    mean = (3 * F.col("_stage_0") + 3 * F.col("_stage_1") + F.col("_stage_2")) / 7
    want = sorted(r[0] for r in each.select(mean).collect())
    assert sorted(r.stage for r in scored.collect()) == pytest.approx(want)


def test_training_keeps_rows_within_memory():
    assert trees_at_once(40_000, 300, 4000) == (300, True)
    for n_rows in (5_000_000, 10_000_000):
        trees, nodes = trees_at_once(n_rows, 300, 4000)
        assert trees < 300 and not nodes and n_rows * (140 + 4 * trees) <= 4000 * 1024 * 1024
    assert trees_at_once(10 ** 9, 300, 4000) == (25, False)  # never so few that passes over the rows multiply


def test_training_statistics_do_not_grow_with_partitions(spark):
    assert _training_rows(spark.range(1000).repartition(500)).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
