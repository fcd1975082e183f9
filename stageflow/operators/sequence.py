"""The previous row's value and each row's place within a key's ordered sequence, safe under key skew.

A plain `lag` over `Window.partitionBy(key)` sends every row of a key to one
task; one participant holding a third of all visits would become one straggler.
Instead rows are range-partitioned on `(key, order...)`, which splits even a
hot key across many contiguous chunks, and the lag is taken inside each chunk.
The first row of a chunk takes the last value of the same key's previous
chunk, looked up from a table of chunk tails (at most one row per chunk and
key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.operators.materialize import materialize

_CHUNK = "_chunk"


def _chunked(df: DataFrame, key: str, order_by: Sequence[str], chunks: int | None) -> DataFrame:
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *[F.col(c) for c in (key, *order_by)]).withColumn(_CHUNK, F.spark_partition_id()))


def previous_value(df: DataFrame, key: str, order_by: Sequence[str], value: str, out: str,
                   chunks: int | None = None) -> DataFrame:
    """Add `out`: `value` of the previous row of the same `key` in `order_by` order (null for
    the key's first row). `order_by` must make rows of a key unique."""
    ordered = [F.col(c) for c in order_by]
    ranged = _chunked(df, key, order_by, chunks)
    inner = Window.partitionBy(_CHUNK, key).orderBy(*ordered)
    within = ranged.withColumn(out, F.lag(value).over(inner)).withColumn("_head", F.row_number().over(inner) == 1)
    tails = ranged.groupBy(_CHUNK, key).agg(F.max_by(value, F.struct(*ordered)).alias("_tail"))
    carry = tails.select(_CHUNK, key, F.lag("_tail").over(Window.partitionBy(key).orderBy(_CHUNK)).alias("_carry"))
    heads = (within.filter(F.col("_head")).drop(out)
             .join(carry, [_CHUNK, key], "left").withColumnRenamed("_carry", out))
    rest = within.filter(~F.col("_head"))
    return heads.unionByName(rest).drop(_CHUNK, "_head")


def place_in_sequence(df: DataFrame, key: str, order_by: Sequence[str], place: str, value: str, first: str,
                      chunks: int | None = None) -> DataFrame:
    """Add `place` (1, 2, ... among the rows of the same `key` in `order_by` order) and `first`, the
    `value` of the key's first row. `order_by` must make rows of a key unique."""
    ranged = _chunked(df, key, order_by, chunks)
    inner = Window.partitionBy(_CHUNK, key).orderBy(*[F.col(c) for c in order_by])
    earlier = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(_CHUNK, key).agg(F.count("*").alias("_n"), F.min_by(value, F.struct(*order_by)).alias("_value"))
    # Only the first key of a chunk can have begun in an earlier one, so this table has at most one row per chunk.
    begun = parts.select(_CHUNK, key, F.sum("_n").over(earlier).alias("_before"),
                         F.first("_value").over(earlier).alias("_begin")).filter("_before is not null")
    within = ranged.withColumns({place: F.row_number().over(inner), first: F.first(value).over(inner)})
    return within.join(F.broadcast(begun), [_CHUNK, key], "left").withColumns({
        place: F.col(place) + F.coalesce("_before", F.lit(0)),
        first: F.when(F.col("_before").isNull(), F.col(first)).otherwise(F.col("_begin"))}).drop(_CHUNK, "_before", "_begin")
