"""As-of join: for each row, the last row of another table with the same key up to the same time.

Joining on the key and then keeping the last match would pair all rows of a key with
each other. Here both tables are put into one sequence, ordered by key and time, and the
last row of the other table is carried forward through it. The sequence is cut into
chunks by range, so a key that holds a large part of all rows spans many tasks; a key's
last row in earlier chunks is handed on through a table of at most one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.operators.materialize import materialize


def last_before(left: DataFrame, right: DataFrame, key: str, left_order: tuple[str, str], right_order: tuple[str, str],
                out: str, chunks: int | None = None) -> DataFrame:
    """`left` with `out`: the row of `right` (a struct, or null) with the same `key` and the greatest time not after its own.

    `left_order` and `right_order` name each table's time column and a column of whole
    numbers that tells rows of one time apart; of several such rows in `right`, the one with
    the greatest number is taken. Rows whose key or time is null match nothing.
    """
    spark = left.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def events(df: DataFrame, order: tuple[str, str], side: int) -> DataFrame:
        row = F.struct(*[F.col(c) for c in df.columns])
        rows = [F.lit(None).cast(right.schema).alias("_right"), row.alias("_left")]
        if side == 0:
            rows = [row.alias("_right"), F.lit(None).cast(left.schema).alias("_left")]
        return df.select(F.col(key).alias("_key"), F.col(order[0]).alias("_time"), F.lit(side).alias("_side"),
                         F.col(order[1]).cast("long").alias("_number"), *rows)

    known = right.filter(F.col(key).isNotNull() & F.col(right_order[0]).isNotNull())
    order = [F.col("_time"), F.col("_side"), F.col("_number")]  # at one time, rows of `right` come first
    both = materialize(events(known, right_order, 0).union(events(left, left_order, 1))
                       .repartitionByRange(n, F.col("_key"), *order).withColumn("_chunk", F.spark_partition_id()))
    so_far = Window.partitionBy("_chunk", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("_seen", F.last("_right", ignorenulls=True).over(so_far)).filter("_side = 1")
    last = both.groupBy("_chunk", "_key").agg(F.max_by("_right", F.when(F.col("_side") == 0, F.struct("_time", "_number"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a chunk has rows in earlier ones.
    carried = last.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).filter("_carried is not null").drop("_last")
    return seen.join(F.broadcast(carried), ["_chunk", "_key"], "left").select(
        "_left.*", F.coalesce("_seen", "_carried").alias(out))
