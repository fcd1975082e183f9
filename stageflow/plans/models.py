"""Training, persisting and scoring jobs for the stage regressor and the status classifier.

Models are trained on current visit records (latest export per record) with
the seven cleaned features; the stage label is the cleaned rated stage, with
unstaged records as 0. Saved models live in shared storage: pass a folder, or
let the job use `<work dir>/models/<name>`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions import rules as R
from stageflow.functions.numbers import clean_number, round_half_even
from stageflow.functions.time import utc_date
from stageflow.operators.clean import require_columns
from stageflow.operators.current import current_rows
from stageflow.operators.distribution import stage_distribution
from stageflow.operators.materialize import materialize
from stageflow.operators.model import (
    confusion,
    fit_stage_model,
    fit_status_classifier,
    model_features,
    n_trees,
    predict_stage,
    predict_stages,
    predict_status,
)
from stageflow.operators.numbering import number_rows
from stageflow.plans.common import cleaned_visits, with_code_and_cohort, source_key, work_dir, write_table
from stageflow.sources.model_store import load_model, save_model
from stageflow.sources.tables import read_table
from stageflow.spec import (
    DEFAULT_DEPTH,
    DEFAULT_SEED,
    DEFAULT_TREES,
    FEATURE_NAMES,
    FEATURES,
    LABEL,
)

# Canonical feature name -> visit export column holding its raw text.
VISIT_SOURCE = {f.name: f.visit_column for f in FEATURES}
# Share of records held out for evaluation: those whose record_id is divisible by this.
HOLDOUT_MODULUS = 5
# Settings of the small forest the entry query trains on the fly.
SMALL_TREES = 20
SMALL_DEPTH = 5
# Settings of the status classifier.
CLASSIFIER_TREES = 50
CLASSIFIER_DEPTH = 10


def stage_model_dir(spark: SparkSession, model_dir: str | None = None) -> str:
    """Folder of the saved stage regressor."""
    return model_dir or work_dir(spark, "models", "stage")


def status_model_dir(spark: SparkSession, model_dir: str | None = None) -> str:
    """Folder of the saved status classifier."""
    return model_dir or work_dir(spark, "models", "status")


def acoustic_model_dir(spark: SparkSession, model_dir: str | None = None) -> str:
    """Folder of the saved stage regressor on clinical plus acoustic features."""
    return model_dir or work_dir(spark, "models", "stage_acoustic")


def scoring_frame(spark: SparkSession, data_dir: str, features: Sequence[str],
                  extra: Sequence[str] = (), shown: Sequence[str] = ()) -> DataFrame:
    """Current visit rows with `extra` columns as stored and `features` cleaned, by name.

    Each feature is read from its export column; a missing column is an error
    that names it. Extra or reordered columns in the table do not matter.
    `shown` names further canonical columns to clean for display (such as age
    in a result grid) when the model does not use them.
    """
    features = [*features, *[f for f in shown if f not in features]]
    cols = [VISIT_SOURCE.get(f, f) for f in features]
    raw = read_table(spark, data_dir, "visit_records")
    require_columns(raw, cols)
    needed = list(dict.fromkeys([*extra, *cols]))
    cur = current_rows(raw.select("record_id", "exported_at", *needed), needed)
    return cur.select("record_id", *extra, *[clean_number(c).alias(f) for c, f in zip(cols, features)])


def _holdout(df: DataFrame) -> F.Column:
    return (F.col("record_id") % HOLDOUT_MODULUS) == 0


def _feature_rows(spark: SparkSession, model: PipelineModel, n_rows: int) -> DataFrame:
    """One row per feature of a trained model: position, name, training rows and trees."""
    trees = n_trees(model)
    rows = [(i, name, n_rows, trees) for i, name in enumerate(model_features(model))]
    return spark.createDataFrame(rows, "position INT, feature STRING, n_rows BIGINT, n_trees INT")


# ------------------------------------------------------------------ training

def train_stage_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the stage forest on every current record and save it with its feature list.

    Returns one row per feature in model order with the number of training rows
    and trees.
    """
    data = cleaned_visits(spark, data_dir)
    n_rows = data.count()  # reads record ids only
    model = fit_stage_model(data, trees=trees, depth=depth, seed=seed)
    save_model(model, stage_model_dir(spark, model_dir))
    return _feature_rows(spark, model, n_rows)


def _status_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_visits(spark, data_dir).withColumn("label", (F.col(LABEL) > 0).cast("int"))


def train_status_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                            trees: int = CLASSIFIER_TREES, depth: int = CLASSIFIER_DEPTH) -> DataFrame:
    """Fit the diagnosed-versus-healthy classifier (label: rated stage above 0) and save it.

    Returns each current record's label and the trained model's prediction.
    """
    data = _status_training(spark, data_dir)
    model = fit_status_classifier(data, trees=trees, depth=depth)
    save_model(model, status_model_dir(spark, model_dir))
    scored = predict_status(model, data, class_col="predicted")
    return scored.select("record_id", "label", "predicted")


def stage_severity_why(spark: SparkSession, data_dir: str, trees: int = SMALL_TREES,
                       depth: int = SMALL_DEPTH) -> DataFrame:
    """For each current record: stage, severity and the indicators behind them.

    Trains a small forest on the current records, predicts each one, lifts the
    prediction by the motor-score floor, bands the unrounded stage, lists the
    indicators over their thresholds, and rounds the stage for display.
    """
    data = materialize(cleaned_visits(spark, data_dir))  # reduced once, to fit and to score
    model = fit_stage_model(data.select(*FEATURE_NAMES, LABEL), trees=trees, depth=depth)
    scored = predict_stage(model, data.drop(LABEL), "prediction").withColumn(
        "adjusted", R.stage_floor("prediction", "updrs_iii"))
    return scored.select(
        "record_id", "age", "updrs_iii", round_half_even("adjusted").alias("stage"),
        R.severity("adjusted").alias("severity"),
        R.reason_codes({f: f for f in FEATURE_NAMES}).alias("reasons"))


# ------------------------------------------------------------------- scoring

def _scored(spark: SparkSession, data_dir: str, model_dir: str | None, extra: Sequence[str] = ()) -> DataFrame:
    model = load_model(stage_model_dir(spark, model_dir))
    feats = model_features(model)
    df = scoring_frame(spark, data_dir, feats, extra, shown=("age", "updrs_iii"))
    return predict_stages(model, df, "prediction")


def _numbered(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    keys = read_table(spark, data_dir, "visit_records", ["record_id"])
    return number_rows(df, ["record_id"], out="patient", boundaries_from=keys)


def score_visits(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Bulk scores of current records without rules: ordinal, age, UPDRS III, rounded stage."""
    scored = _scored(spark, data_dir, model_dir).select(
        "record_id", "age", "updrs_iii", round_half_even("prediction").alias("stage"))
    return _numbered(spark, data_dir, scored).select("record_id", "patient", "age", "updrs_iii", "stage")


def score_visits_hybrid(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Bulk scores with the motor-score floor and the earlier page's status and severity labels."""
    scored = _scored(spark, data_dir, model_dir).withColumn(
        "adjusted", R.stage_floor("prediction", "updrs_iii")).select(
        "record_id", "age", "updrs_iii", round_half_even("adjusted").alias("stage"),
        R.status("adjusted").alias("status"), R.legacy_severity("adjusted").alias("severity"))
    return _numbered(spark, data_dir, scored).select(
        "record_id", "patient", "age", "updrs_iii", "stage", "status", "severity")


def score_dual(spark: SparkSession, data_dir: str, classifier_dir: str | None = None,
               regressor_dir: str | None = None) -> DataFrame:
    """Status from the classifier and stage from the regressor, independently, with no floor."""
    clf = load_model(status_model_dir(spark, classifier_dir))
    reg = load_model(stage_model_dir(spark, regressor_dir))
    feats = list(dict.fromkeys([*model_features(clf), *model_features(reg)]))
    df = scoring_frame(spark, data_dir, feats)
    df = predict_status(clf, df, "status")
    df = predict_stages(reg, df, "prediction")
    return df.select("record_id", "status", round_half_even("prediction").alias("stage"))


def predicted_stage_distribution(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Current records per half-step bin of the unrounded predicted stage."""
    return stage_distribution(_scored(spark, data_dir, model_dir), "prediction", share=False)


def rating_vs_prediction_gap(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Staged records whose floored predicted band differs from their floored rated band."""
    model = load_model(stage_model_dir(spark, model_dir))
    feats = model_features(model)
    df = scoring_frame(spark, data_dir, feats, ["hoehn_yahr"], shown=("updrs_iii",)).withColumn(
        LABEL, clean_number("hoehn_yahr"))
    df = predict_stages(model, df.filter(F.col(LABEL) > 0), "prediction")
    out = df.select(
        "record_id", R.stage_floor(LABEL, "updrs_iii").alias("rated_stage"),
        R.stage_floor("prediction", "updrs_iii").alias("predicted_stage"))
    out = out.withColumn("rated_band", R.band_index("rated_stage")).withColumn(
        "predicted_band", R.band_index("predicted_stage"))
    return out.filter(F.col("rated_band") != F.col("predicted_band"))


def single_vs_bulk_gap(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Records where single assessment (with the floor) scores above bulk scoring (without)."""
    df = _scored(spark, data_dir, model_dir).select(
        "record_id", "updrs_iii", F.col("prediction").alias("bulk"),
        R.stage_floor("prediction", "updrs_iii").alias("single"))
    return df.filter(F.col("single") > F.col("bulk"))


def reload_model_and_score(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Train, save (overwriting), reload, and score every current record with both copies."""
    path = stage_model_dir(spark, model_dir)
    data = cleaned_visits(spark, data_dir)
    model = fit_stage_model(data.select(*FEATURE_NAMES, LABEL), trees=trees, depth=depth)
    save_model(model, path)
    reloaded = load_model(path, cache=False)
    if model_features(reloaded) != model_features(model):
        raise RuntimeError(f"reloaded feature list {model_features(reloaded)} differs from "
                           f"{model_features(model)}")
    before = predict_stages(model, data.select("record_id", *FEATURE_NAMES), "stage_before")
    both = predict_stages(reloaded, before, "stage_after")
    return both.select("record_id", "stage_before", "stage_after")


# ---------------------------------------------------------------- evaluation

def stage_model_holdout_error(spark: SparkSession, data_dir: str, trees: int = DEFAULT_TREES,
                              depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Held-out mean absolute error of the stage forest and of the training-mean predictor,
    per cohort and overall (`ALL`). Records whose id is divisible by 5 are held out."""
    data = materialize(with_code_and_cohort(cleaned_visits(spark, data_dir, ["participant_code"])))
    train = data.filter(~_holdout(data))
    model = fit_stage_model(train.select(*FEATURE_NAMES, LABEL), trees=trees, depth=depth)
    mean_label = train.agg(F.avg(LABEL)).first()[0]
    test = predict_stages(model, data.filter(_holdout(data)), "prediction")
    errs = test.select(
        "cohort", F.abs(F.col("prediction") - F.col(LABEL)).alias("err"),
        F.abs(F.lit(mean_label) - F.col(LABEL)).alias("err_mean"))
    out = errs.rollup("cohort").agg(
        F.grouping_id().alias("_all"), F.count(F.lit(1)).alias("n_test"),
        F.avg("err").alias("mae"), F.avg("err_mean").alias("mae_mean"))
    return out.select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("cohort")).alias("cohort"),
                      "n_test", "mae", "mae_mean")


def status_classifier_metrics(spark: SparkSession, data_dir: str, trees: int = CLASSIFIER_TREES,
                              depth: int = CLASSIFIER_DEPTH) -> DataFrame:
    """Held-out confusion matrix, accuracy, precision, recall and F1 of the status classifier."""
    data = _status_training(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_status_classifier(data.filter(~_holdout(data)), trees=trees, depth=depth)
    test = predict_status(model, data.filter(_holdout(data)), class_col="predicted")
    result = confusion(test, count="n_test").collect()
    data.unpersist()
    return spark.createDataFrame(result, "n_test BIGINT, tp BIGINT, fp BIGINT, tn BIGINT, fn BIGINT, "
                                         "accuracy DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE")


def train_acoustic_stage_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Compare held-out error of the stage forest on clinical features alone and with the 24
    acoustic measures, over records with complete speech exams; saves the combined model."""
    cur = cleaned_visits(spark, data_dir, ["speech_reading", "speech_monologue"])

    def complete(c):
        return (F.size(c) == 12) & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x))

    acoustic = [f"r{i:02d}" for i in range(1, 13)] + [f"m{i:02d}" for i in range(1, 13)]
    data = (cur.filter(F.col("speech_reading").isNotNull() & F.col("speech_monologue").isNotNull())
            .filter(complete("speech_reading") & complete("speech_monologue"))
            .select("record_id", *FEATURE_NAMES, LABEL,
                    *[F.col("speech_reading")[i].alias(acoustic[i]) for i in range(12)],
                    *[F.col("speech_monologue")[i].alias(acoustic[12 + i]) for i in range(12)])
            .persist(StorageLevel.MEMORY_AND_DISK))
    train, test = data.filter(~_holdout(data)), data.filter(_holdout(data))
    n_train, n_test = train.count(), test.count()
    rows = []
    for name, feats in (("clinical", list(FEATURE_NAMES)), ("clinical_acoustic", [*FEATURE_NAMES, *acoustic])):
        model = fit_stage_model(train.select(*feats, LABEL), features=feats, trees=trees, depth=depth)
        if name == "clinical_acoustic":
            save_model(model, acoustic_model_dir(spark, model_dir))
        mae = predict_stages(model, test, "prediction").agg(
            F.avg(F.abs(F.col("prediction") - F.col(LABEL)))).first()[0]
        rows.append((name, len(feats), n_train, n_test, mae))
    data.unpersist()
    return spark.createDataFrame(rows, "model STRING, n_features INT, n_train BIGINT, n_test BIGINT, mae DOUBLE")


def publish_scored_visits(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write bulk stage scores of current records, partitioned by site, and return the stored table.

    The write overwrites the whole results folder, so a re-run after a stop, or
    a second run, leaves exactly one row per record.
    """
    scored = _scored(spark, data_dir, model_dir, extra=["site_code"]).select(
        "record_id", "site_code", "age", "updrs_iii", round_half_even("prediction").alias("stage"))
    sites = read_table(spark, data_dir, "sites", ["site_code", "site_name"])
    out = scored.join(sites, "site_code", "left").select(
        "record_id", "site_code", "site_name", "age", "updrs_iii", "stage")
    # Gathers each site's rows into few files; adaptive execution splits the busy sites.
    out = out.hint("rebalance", "site_code")
    return write_table(out, out_dir or work_dir(spark, "results", "scored_visits", source_key(spark, data_dir)), partition_by=["site_code"])


def stage_model_drift_by_month(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per UTC landing month: current records, mean predicted stage, mean rated stage and mean
    absolute gap between them, to watch the saved model against the clinicians' ratings."""
    scored = _scored(spark, data_dir, model_dir, extra=["exported_at", "hoehn_yahr"]).withColumn(
        "rated", clean_number("hoehn_yahr"))
    month = F.date_format(utc_date("exported_at"), "yyyy-MM").alias("landing_month")
    return scored.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("prediction").alias("mean_predicted"),
        F.avg("rated").alias("mean_rated"), F.avg(F.abs(F.col("prediction") - F.col("rated"))).alias("mean_abs_gap"))
