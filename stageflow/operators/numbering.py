"""Gap-free row numbering and per-group previews without a single-partition window.

A 1..n ordinal in a fixed order is computed as a bucket offset plus a rank
inside the bucket:

1. Bucket boundaries are approximate quantiles of the leading order key, so
   buckets are balanced whatever the key distribution.
2. Rows are counted per bucket; a running sum over that tiny table (one row per
   bucket, at most `buckets` rows) gives each bucket's offset.
3. Inside each bucket, rows are ranked with a window partitioned by bucket.

The result does not depend on how the input is split into partitions, and no
task ever holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
# Buckets for each shuffle partition: with several, tasks get about equal shares although buckets are spread by hash.
BUCKETS_PER_TASK = 4


def _bucket_splits(source: DataFrame, key: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = source.select(F.col(key).cast("double").alias(key)).approxQuantile(key, probs, 1.0 / (4 * buckets))
    inner = sorted({c for c in cuts if c is not None})
    return [float("-inf"), *inner, float("inf")]


def number_rows(df: DataFrame, order_by: Sequence[str], out: str = "ordinal", buckets: int | None = None,
                boundaries_from: DataFrame | None = None, weight: str | None = None) -> DataFrame:
    """Add `out`, a gap-free 1..n ordinal over `order_by` (which must be unique per row).

    With `weight`, `out` is instead the running total of that column in the same
    order (each row's end position when rows stand for blocks of `weight` items).

    Buckets split on the first order column; `boundaries_from` may give a
    cheaper table holding the same key (such as the raw scan) to take the
    quantiles from. The bucket table is at most `buckets` rows, so its
    broadcast has a fixed bound.
    """
    spark = df.sparkSession
    lead = order_by[0]
    n = buckets or BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = _bucket_splits(boundaries_from if boundaries_from is not None else df, lead, n)
    keyed = df.withColumn("_lead", F.col(lead).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol=_BUCKET,
                          handleInvalid="keep").transform(keyed).drop("_lead")
    size = F.lit(1) if weight is None else F.col(weight)
    counts = bucketed.groupBy(_BUCKET).agg(F.sum(size).alias("_n"))
    offsets = counts.select(
        _BUCKET,
        (F.sum("_n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    inner = Window.partitionBy(_BUCKET).orderBy(*[F.col(c) for c in order_by])
    rank = (F.row_number().over(inner) if weight is None
            else F.sum(size).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = bucketed.withColumn("_rank", rank)
    return (ranked.join(F.broadcast(offsets), _BUCKET)
            .withColumn(out, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop(_BUCKET, "_offset", "_rank"))


def preview(df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int = 5,
            out: str | None = None) -> DataFrame:
    """The first `n` rows of each group in `order_by` order.

    The rank filter lets Spark cut each group to `n` rows before the shuffle.
    """
    rank = out or "_rank"
    w = Window.partitionBy(*by).orderBy(*[F.col(c) for c in order_by])
    ranked = df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
    return ranked if out else ranked.drop(rank)
