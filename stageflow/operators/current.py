"""Reducing delivered visit exports to the current version of each record.

Every delivery of a visit record lands as a row; exact repeats share
`(record_id, exported_at)` and a re-export has a later `exported_at`. The
current version of a record is its row with the greatest `exported_at`.

The reduction is one aggregation keyed by `record_id` taking the greatest
`(exported_at, row)` struct, so Spark
combines rows map-side before the shuffle: a record delivered a million times
sends one row per input partition, not a million, and no window has to hold a
whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "record_id"
VERSION = "exported_at"


def current_rows(visits: DataFrame, columns: Sequence[str] | None = None,
                 key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per `key`: the row with the greatest `version`, holding `columns`.

    `columns` defaults to every column; naming fewer keeps the scan and the
    shuffle narrow. The key and version columns are always kept.
    """
    cols = [c for c in (columns or visits.columns) if c not in (key, version)]
    # The greatest (version, row) struct: the latest version, and among rows that
    # share it, always the same one, however the input is split.
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in cols]))
    return (visits.groupBy(key)
            .agg(latest.alias("_row"))
            .select(F.col(key), *[F.col(f"_row.{c}").alias(c) for c in [version, *cols]]))


def current_with_counts(visits: DataFrame, columns: Sequence[str] | None = None,
                        key: str = KEY, version: str = VERSION) -> DataFrame:
    """`current_rows` plus `n_deliveries` (rows of the key) and `n_versions` (distinct versions).

    Copies of one delivery are first merged per `(key, version)` with a row
    count, then versions are merged per key, both with map-side combining.
    """
    cols = [c for c in (columns or visits.columns) if c not in (key, version)]
    per_version = (visits.groupBy(key, version)
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.max(F.struct(*[F.col(c) for c in cols])).alias("_row")))
    latest = F.max_by(F.struct(F.col(version), F.col("_row")), F.col(version))
    return (per_version.groupBy(key)
            .agg(latest.alias("_latest"),
                 F.sum("_n").alias("n_deliveries"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select(F.col(key), F.col(f"_latest.{version}").alias(version),
                    *[F.col(f"_latest._row.{c}").alias(c) for c in cols],
                    F.col("n_deliveries").cast("long"), F.col("n_versions").cast("long")))


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables whose rows with equal keys are exact copies (client retries)."""
    return df.dropDuplicates([key])
