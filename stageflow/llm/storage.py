"""Intermediate tables on shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.plans.common import work_dir

# Removes a job's shuffle files as soon as its result is written.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared work folder."""
    return work_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to shared storage and return the table read from there.

    The result has no lineage, so a lost executor costs only the tasks that it
    was running, and every branch that reads the table sees the same rows.
    Shuffle files of the writing job are dropped at once.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a corpus table in `data_dir`."""
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).select(*columns)


def spare_name(df: DataFrame, name: str) -> str:
    """`name` with as many underscores before it as make it differ from all columns of `df`."""
    taken = {c.lower() for c in df.columns}
    name = f"_{name}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def chosen_rows(docs: DataFrame, chosen: DataFrame, digest: Column) -> DataFrame:
    """The rows of `docs` whose `doc_id` and `digest` are in `chosen`, each once, with all their columns.

    `chosen` has one row for each `doc_id` and `digest`, and in `n` the number of rows of
    `docs` that have both. Texts are moved once, to be joined; only if some
    rows are repeated are they moved again to drop the repeats.
    """
    chosen = stored(chosen, "chosen")
    rows = docs.select(F.struct("*").alias("doc"), digest.alias("own"))
    found = rows.join(chosen, F.col("doc.doc_id").eqNullSafe(chosen["doc_id"]) & (F.col("own") == F.col("digest")))
    if not chosen.filter("n > 1").isEmpty():
        found = found.dropDuplicates(["doc_id", "digest"])
    return found.select("doc.*")
