"""Stage distribution: counts per fixed-width stage bin instead of one bar per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.spec import STAGE_BIN_WIDTH


def stage_distribution(df: DataFrame, stage: str, width: float = STAGE_BIN_WIDTH,
                       share: bool = True) -> DataFrame:
    """Rows per bin `floor(stage / width) * width`, with each bin's share of all rows.

    The aggregation combines map-side, so only one row per bin and partition is
    shuffled; the share is computed over the small table of bins.
    """
    w = F.lit(float(width))
    bins = (df.groupBy((F.floor(F.col(stage) / w) * w).cast("double").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("n")))
    if share:
        bins = bins.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
    return bins
