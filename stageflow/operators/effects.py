"""How much each input moves a model's prediction, by predicting again without it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.operators.model import predict_stages
from stageflow.spec import FEATURES, Feature


def input_effects(model: PipelineModel, df: DataFrame, key: str, features: Sequence[Feature] = FEATURES) -> DataFrame:
    """One row per row of `df`: `key`, `stage`, one `<input>_effect` per feature, and `main_input`.

    An effect is the predicted stage minus the prediction with only that input at its
    default. `main_input` names the input with the greatest absolute effect, the first
    of several; it is null when no input has any. `key` must be unique.

    Each row is predicted once as it is and once for every input that is not at its
    default, all in one pass over the model, and `df`'s partitioning by `key` is kept.
    """
    def variant(number: int, changed: str | None) -> F.Column:
        return F.struct(F.lit(number).alias("_variant"), *[
            (F.lit(float(f.default)) if f.name == changed else F.col(f.name)).alias(f.name) for f in features])

    variants = [variant(0, None), *[F.when(F.col(f.name) != float(f.default), variant(i, f.name)) for i, f in enumerate(features, 1)]]
    rows = df.select(key, F.explode(F.array_compact(F.array(*variants))).alias("_v")).select(key, "_v.*")
    predicted = predict_stages(model, rows, "_prediction").groupBy(key).agg(*[
        F.max(F.when(F.col("_variant") == i, F.col("_prediction"))).alias(f"_{i}") for i in range(len(features) + 1)])
    effects = {f.name: f"{f.name}_effect" for f in features}
    out = predicted.select(key, F.col("_0").alias("stage"), *[
        F.coalesce(F.col("_0") - F.col(f"_{i}"), F.lit(0.0)).alias(e) for i, e in enumerate(effects.values(), 1)])
    greatest = F.greatest(*[F.abs(F.col(e)) for e in effects.values()])
    main = reduce(lambda rest, f: F.when(F.abs(F.col(effects[f.name])) == greatest, F.lit(f.name)).otherwise(rest),
                  reversed(features), F.lit(None).cast("string"))
    return out.withColumn("main_input", F.when(greatest > 0, main))
