"""Tables that streams merge new rows into, batch by batch.

Each micro-batch adds its rows under `generation=<first batch>/batch_id=<id>`. Once
the added files are as large as those the generation began with, the next batch
starts a new generation, in which all rows are merged. What is written thus stays in
proportion to what arrives, and what is read to the merged table. Readers look at the
newest generation only; earlier ones can be removed by the storage's retention rule.

A replayed batch replaces its own rows. Merging must be repeatable and never leave
a table empty that had rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _size(spark: SparkSession, path: str) -> int:
    fs, p = _located(spark, path)
    return fs.getContentSummary(p).getLength()


def _generation(path: str, first: int) -> str:
    return os.path.join(path, f"generation={first}")


def _first_batch(path: str, first: int) -> str:
    return os.path.join(_generation(path, first), f"batch_id={first}")


def _newest(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest generation whose first batch is complete, of those begun before batch `before`."""
    if not is_dir(spark, path):
        return None
    fs, p = _located(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    begun = sorted((int(n.split("=")[1]) for n in names if n.startswith("generation=")), reverse=True)
    return next((g for g in begun if (before is None or g < before) and is_dir(spark, _first_batch(path, g))), None)


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows under `batch_id=<id>`, replacing that batch's earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partition_by).parquet(path))


def stored_rows(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the table at `path`, not yet merged with each other; only those added before batch `before`, if given."""
    newest = _newest(spark, path, before)
    if newest is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(_generation(path, newest))
    return (rows if before is None else rows.filter(F.col("batch_id") < before)).drop("batch_id")


def add_batch(batch: DataFrame, path: str, schema: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a micro-batch's rows to the table at `path`, merging the whole table when enough were added."""
    spark = batch.sparkSession
    start = _newest(spark, path, batch_id)
    if start is None:
        start = batch_id
    elif _size(spark, _generation(path, start)) >= 2 * _size(spark, _first_batch(path, start)):
        batch = merge(stored_rows(spark, path, schema, batch_id).unionByName(batch))
        start = batch_id
    write_batch(batch, _generation(path, start), batch_id)
