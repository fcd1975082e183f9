"""Screening participants at risk for early motor signs of the disease."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.numbers import trim_ws
from stageflow.operators.crossfit import out_of_fold, person_fold
from stageflow.operators.materialize import materialize
from stageflow.operators.model import fit_status_odds, predict_odds
from stageflow.plans.common import current_visits, source_key, with_code_and_cohort, work_dir
from stageflow.sources.model_store import save_model
from stageflow.spec import UPDRS_ITEMS

DIAGNOSED, HEALTHY, AT_RISK = "PD", "HC", "RBD"


def complete_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visits of the three cohorts with all 27 motor items rated 0 to 4: code, cohort, time, items and their sum."""
    cur = with_code_and_cohort(current_visits(spark, data_dir, ["participant_code", "visit_ts", *UPDRS_ITEMS]))
    items = cur.filter(F.col("cohort").isin(DIAGNOSED, HEALTHY, AT_RISK)).select(
        F.col("code").alias("participant_code"), "cohort", "record_id", "visit_ts", *[trim_ws(c).alias(c) for c in UPDRS_ITEMS])
    rated = items.filter(reduce(lambda a, b: a & b, [F.col(c).rlike("^[0-4]$") for c in UPDRS_ITEMS]))
    rated = rated.withColumns({c: F.col(c).cast("int") for c in UPDRS_ITEMS})
    return rated.withColumn("item_sum", reduce(lambda a, b: a + b, [F.col(c) for c in UPDRS_ITEMS]))


def latest_exams(exams: DataFrame) -> DataFrame:
    """Each participant's last examination."""
    rest = [c for c in exams.columns if c != "participant_code"]
    last = F.max_by(F.struct(*rest), F.struct("visit_ts", "record_id"))
    return exams.groupBy("participant_code").agg(last.alias("_last")).select("participant_code", "_last.*")


def fit_resemblance(exams: DataFrame) -> PipelineModel | None:
    """A model of how diagnosed and healthy participants' motor items differ; None unless `exams` hold both.

    Both groups weigh the same however many visits they have, so a score of 0.5 means as much like one
    as like the other. Stage, duration and medication follow from a diagnosis and are not used.
    """
    known = exams.filter(F.col("cohort").isin(DIAGNOSED, HEALTHY))
    sizes = dict(known.groupBy("cohort").count().collect())  # two rows at most
    if len(sizes) < 2:
        return None
    diagnosed = F.col("cohort") == DIAGNOSED
    weight = F.when(diagnosed, 0.5 / sizes[DIAGNOSED]).otherwise(0.5 / sizes[HEALTHY]) * sum(sizes.values())
    return fit_status_odds(known.withColumns({"label": diagnosed.cast("int"), "weight": weight}), UPDRS_ITEMS)


def score_exams(model: PipelineModel | None, exams: DataFrame) -> DataFrame:
    """Each participant's last examination with `score`, 0 (like the healthy) to 1 (like the diagnosed); null without a model."""
    last = latest_exams(exams)
    scored = last.withColumn("score", F.lit(None).cast("double")) if model is None else predict_odds(model, last)
    return scored.select("participant_code", "cohort", "record_id", "item_sum", "score")


def early_signs_screening(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How much each participant's latest motor examination resembles that of diagnosed rather than healthy people.

    The model that learned from all diagnosed and healthy participants is saved and scores those at risk;
    `score_exams` applies it to new visits. The people it learned from are scored by models that never saw them.
    """
    exams = materialize(complete_exams(spark, data_dir).withColumn("fold", person_fold("participant_code")))
    model = fit_resemblance(exams)
    if model is not None:
        save_model(model, model_dir or work_dir(spark, "models", "early_signs", source_key(spark, data_dir)))
    at_risk = F.col("cohort") == AT_RISK
    known = out_of_fold(exams.filter(~at_risk), fit_resemblance, score_exams)
    return known.unionByName(score_exams(model, exams.filter(at_risk)))
