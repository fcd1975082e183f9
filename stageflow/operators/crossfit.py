"""Predictions for every record from models that never saw the same person.

Visits of one participant resemble each other, so a model judged on a participant it
was trained on looks better than it is. All visits of a participant therefore share a
fold, and each fold is predicted by a model trained on the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3


def person_fold(code: str = "code", record: str = "record_id", folds: int = FOLDS) -> Column:
    """The fold of a visit: the same for all visits of a participant code; a visit without one stands alone."""
    person = F.when(F.col(code).isNotNull(), F.xxhash64(F.col(code))).otherwise(F.xxhash64(F.lit("record"), F.col(record)))
    return F.pmod(person, F.lit(folds)).cast("int")


def out_of_fold(data: DataFrame, fit: Callable[[DataFrame], PipelineModel], predict: Callable[[PipelineModel, DataFrame], DataFrame],
                folds: int = FOLDS, fold: str = "fold") -> DataFrame:
    """`data` with predictions, each fold's from a model fitted on the other folds.

    `data` is read once to fit and once to predict for each fold, so it should be stored.
    """
    parts = [predict(fit(data.filter(F.col(fold) != k)), data.filter(F.col(fold) == k)) for k in range(folds)]
    return reduce(DataFrame.unionByName, parts)
