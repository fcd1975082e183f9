"""Shared building blocks of the jobs: current visit rows, cleaned, and output locations."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.codes import cohort_of, normalize_code
from stageflow.functions.numbers import clean_number
from stageflow.operators.current import current_rows
from stageflow.sources.tables import read_table
from stageflow.spec import FEATURES, LABEL, LABEL_VISIT_COLUMN

WORK_DIR_CONF = "stageflow.work.dir"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's outputs in shared storage.

    Taken from the session setting `stageflow.work.dir`, else from the
    cluster's checkpoint folder (`spark.checkpoint.dir`). Only a local-mode
    session with neither set gets a fresh private folder, made once per
    session; on a cluster the job stops and asks for one instead.
    """
    root = (spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"no output folder: pass one explicitly, or set {WORK_DIR_CONF} or spark.checkpoint.dir")
        root = tempfile.mkdtemp(prefix="stageflow-")
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, "stageflow", *parts)


def source_key(spark: SparkSession, data_dir: str) -> str:
    """A short name for a source folder, the same from any working directory."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha1(path.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString().encode()).hexdigest()[:12]


def current_visits(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Current visit rows (latest export per record) holding `columns` plus key and version."""
    cols = list(dict.fromkeys(c for c in columns if c not in ("record_id", "exported_at")))
    raw = read_table(spark, data_dir, "visit_records", ["record_id", "exported_at", *cols])
    return current_rows(raw, cols)


def cleaned_visits(spark: SparkSession, data_dir: str, extra: Sequence[str] = (),
                   label: bool = True, features: Sequence[str] | None = None) -> DataFrame:
    """Current visit rows as `record_id`, `extra` columns as stored, the cleaned features
    (all seven in model order, or only `features`) and, with `label`, the cleaned stage label.

    Naming only the features a job needs keeps the scan and the shuffle narrow.
    """
    chosen = [f for f in FEATURES if features is None or f.name in features]
    src = [f.visit_column for f in chosen] + ([LABEL_VISIT_COLUMN] if label else [])
    extra = [c for c in extra if c not in ("record_id",)]
    cur = current_visits(spark, data_dir, [*extra, *src])
    return cur.select(
        "record_id", *extra,
        *[clean_number(f.visit_column).alias(f.name) for f in chosen],
        *([clean_number(LABEL_VISIT_COLUMN).alias(LABEL)] if label else []))


def with_code_and_cohort(df: DataFrame, code_col: str = "participant_code") -> DataFrame:
    """Add `code` (normalised participant code) and `cohort` (its letters before the first digit)."""
    return df.withColumn("code", normalize_code(code_col)).withColumn("cohort", cohort_of("code"))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Write `df` over whatever is at `path` and return the table read back from storage.

    Overwriting makes a re-run after a stop leave exactly one copy of each row.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    # With the written schema no type is guessed, so a partition value such as `007` stays text.
    return reader.schema(df.schema).load(path).select(*df.columns)
