"""Recognising misspelled column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_headers(files: DataFrame, wanted: Sequence[str], key: str = "upload_id", names: str = "header", max_distance: int = 2) -> DataFrame:
    """For each file and wanted column: which of the file's `names` it is, one row each.

    Columns: `key`, `wanted`, `outcome`, `found` (the name in the file) and `position` (from 1). A
    column of exactly that name is `exact`, the first of several. Otherwise the nearest name, by
    characters to insert, remove or replace, is taken as `repaired` if it is within
    `max_distance`; when several are equally near, the match is `ambiguous` and left open. `missing`
    means that no name comes near. Files without names have every column missing.
    """
    each = files.select(key, F.col(names).alias("_names"), F.explode(F.array(*[F.lit(w) for w in wanted])).alias("wanted"))
    # Distances above the limit are -1 and need not be worked out in full.
    near = each.withColumn("_distances", F.transform("_names", lambda n: F.levenshtein(n, F.col("wanted"), max_distance)))
    near = near.withColumn("_least", F.array_min(F.filter("_distances", lambda d: d >= 0)))
    ties = F.size(F.filter("_distances", lambda d: d == F.col("_least")))
    outcome = (F.when(F.col("_least").isNull(), "missing").when(F.col("_least") == 0, "exact")
               .when(ties == 1, "repaired").otherwise("ambiguous"))
    place = F.when(F.col("outcome").isin("exact", "repaired"), F.array_position("_distances", F.col("_least")).cast("int"))
    return near.withColumn("outcome", outcome).withColumn("position", place).select(
        key, "wanted", "outcome", F.when(F.col("position").isNotNull(), F.get("_names", F.col("position") - 1)).alias("found"), "position")
