"""One row per reason of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_reasons(df: DataFrame, key: Sequence[str] = ("record_id",), reasons: str = "reasons") -> DataFrame:
    """One row per record and reason with its 1-based position in the list."""
    return (df.select(*key, F.posexplode(reasons).alias("_pos", "reason"))
            .select(*key, (F.col("_pos") + 1).cast("int").alias("position"), "reason"))
