"""Computing an intermediate table once, into reliable storage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once so that several branches of a plan read the same rows.

    With a checkpoint folder on the session (shared storage on a cluster) the
    rows are checkpointed, which also cuts the lineage and survives the loss of
    executors; otherwise they are cached in memory and on disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
