"""Bulk scoring of CSV exports read straight from storage (one layout per folder).

The path follows the original bulk page: trim header names, rename the
export's headers to the canonical feature names, take the features in the
model's saved order (a missing one is an error naming it), clean them, predict,
and project the result grid: position in the file, age, UPDRS III and the
rounded stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.numbers import clean_number, round_half_even
from stageflow.operators.clean import rename_columns, select_features
from stageflow.operators.model import model_features, predict_stages
from stageflow.plans.models import stage_model_dir
from stageflow.sources.csv_files import read_csv
from stageflow.sources.model_store import load_model
from stageflow.spec import CSV_RENAMES


def project_results(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """The bulk result grid: source file, patient (position in the file), age, UPDRS III, rounded stage."""
    return scored.select(F.col("_file").alias("source_file"), F.col("_row").alias("patient"), "age", "updrs_iii",
                         round_half_even(prediction).alias("stage"))


def score_table(model, raw: DataFrame) -> DataFrame:
    """Score an all-text export table whose columns carry the export's header names."""
    feats = model_features(model)
    renamed = rename_columns(raw, CSV_RENAMES)
    selected = select_features(renamed, feats, keep=["_file", "_row"])
    cleaned = selected.select("_file", "_row", *[clean_number(F.col(f"`{f}`")).alias(f) for f in feats])
    return project_results(predict_stages(model, cleaned))


def score_csv_files(spark: SparkSession, path: str, model_dir: str | None = None) -> DataFrame:
    """Read CSV exports under `path` and score every data record with the saved stage model."""
    model = load_model(stage_model_dir(spark, model_dir))
    return score_table(model, read_csv(spark, path, keep_source=True))
