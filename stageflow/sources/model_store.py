"""Saving and loading trained models with their ordered feature lists.

A model folder holds the MLlib pipeline; its first stage (the vector
assembler) carries the ordered feature list, so model and list are saved and
restored together and can never drift apart.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


class ModelNotFoundError(RuntimeError):
    """Raised when no usable saved model exists at a path; the message says to train first."""


def save_model(model: PipelineModel, path: str) -> str:
    """Store the model and its feature list at `path`, replacing any earlier copy."""
    model.write().overwrite().save(path)
    return path


# Loaded models by (path, modification time of the saved metadata): a forest of
# hundreds of trees takes seconds to rebuild, and several jobs of one session
# score with the same saved model.
_LOADED: dict[tuple[str, int], PipelineModel] = {}
_CACHE_SIZE = 4


def _saved_at(path: str) -> int | None:
    from pyspark import SparkContext

    sc = SparkContext.getOrCreate()
    p = sc._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/metadata")
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def load_model(path: str, cache: bool = True) -> PipelineModel:
    """Restore a saved model; any failure becomes a train-first error that keeps the real cause.

    With `cache`, a model already loaded from the same, unchanged folder is reused.
    """
    try:
        stamp = _saved_at(path) if cache else None
        if stamp is not None and (path, stamp) in _LOADED:
            return _LOADED[(path, stamp)]
        model = PipelineModel.load(path)
        if not model.stages or not model.stages[0].getInputCols():
            raise ValueError("saved pipeline has no feature list")
    except Exception as cause:
        raise ModelNotFoundError(
            f"no usable saved model at {path!r}; train the model first (cause: {cause})") from cause
    if stamp is not None:
        while len(_LOADED) >= _CACHE_SIZE:
            _LOADED.pop(next(iter(_LOADED)))
        _LOADED[(path, stamp)] = model
    return model


def put_in_service(spark: SparkSession, model: PipelineModel, service_dir: str, name: str = "model") -> str:
    """Save `model` in a folder of its own below `service_dir` and make it the one in service.

    Earlier models stay as they are, and the entry that puts the new one into service is
    written last, so a stop on the way leaves the earlier model in service.
    """
    path = save_model(model, os.path.join(service_dir, "models", f"{name}-{uuid.uuid4().hex[:12]}"))
    promotions = os.path.join(service_dir, "promotions")
    number = len(_promotions(spark, service_dir)) + 1
    spark.createDataFrame([(number, path)], _PROMOTION).coalesce(1).write.mode("append").parquet(promotions)
    return path


def in_service(spark: SparkSession, service_dir: str) -> str:
    """Folder of the model last put into service, to pass to any scoring job."""
    found = _promotions(spark, service_dir)
    if not found:
        raise ModelNotFoundError(f"no model in service at {service_dir!r}; train the model first")
    return max(found)[1]


_PROMOTION = "number LONG, path STRING"


def _promotions(spark: SparkSession, service_dir: str) -> list[tuple[int, str]]:
    """All entries so far: one for each time a model entered service."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(service_dir, "promotions"))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return []
    return [tuple(r) for r in spark.read.schema(_PROMOTION).parquet(path.toString()).collect()]
