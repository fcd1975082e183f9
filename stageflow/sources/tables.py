"""Reading the clinical tables from a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Tables of the staging service, one Parquet table per name.
TABLES: tuple[str, ...] = ("sites", "participants", "visit_records", "score_requests", "upload_files")


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside `data_dir` (`<data_dir>/<name>.parquet`)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table; selecting `columns` lets the scan read only those."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
