"""A snapshot of visit records kept current by merging export batches.

Exports arrive in monthly batches (by UTC month of `exported_at`). Merging a
batch stores, for each record in it, the batch's latest version under the
batch's own partition of a version table; the snapshot is the version table
read with each record's greatest `exported_at`. So:

* merging a batch again overwrites only that batch's partition and changes
  nothing;
* an equal or earlier export never replaces a stored later one;
* the result equals one merge of all rows, whatever the batch order;
* a progress marker records the last merged batch, and a restart merges only
  the batches after it.

All pending batches are merged by one distributed job (one scan, one shuffle
keyed by record and batch), never one driver-side loop per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageflow.functions.time import utc_date
from stageflow.operators.current import current_rows
from stageflow.plans.common import source_key, work_dir
from stageflow.sources.tables import read_table

SNAPSHOT_COLUMNS = ("record_id", "exported_at", "participant_code", "site_code", "hoehn_yahr", "updrs_iii_total")
BATCH = "batch_month"


def batch_of(ts: str = "exported_at") -> F.Column:
    """The batch (UTC calendar month, `yyyy-MM`) an export belongs to."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def _marker_path(out: str) -> str:
    return os.path.join(out, "_progress")


def last_merged_batch(spark: SparkSession, out: str) -> str | None:
    """The last batch recorded as merged into the snapshot at `out`, or None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(_marker_path(out))
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    row = spark.read.json(_marker_path(out)).agg(F.max("last_batch")).first()
    return row[0] if row else None


def merge_batches(visits: DataFrame, out: str) -> str | None:
    """Merge export rows (any number of batches) into the version table at `out`.

    Returns the last batch merged. Batches before the recorded one are skipped,
    so re-running after a stop resumes where the last run ended. The recorded
    batch is looked at again, since more exports may have landed in its month;
    only versions that the table lacks are added, and no stored file changes.
    """
    spark = visits.sparkSession
    done = last_merged_batch(spark, out)
    rows = visits.select(*SNAPSHOT_COLUMNS).withColumn(BATCH, batch_of())
    if done is not None:
        rows = rows.filter(F.col(BATCH) >= F.lit(done))
    # Latest version of each record within each batch; copies combine map-side.
    latest = F.max_by(F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS]), F.col("exported_at"))
    per_batch = rows.groupBy("record_id", BATCH).agg(latest.alias("_v")).select(
        *[F.col(f"_v.{c}").alias(c) for c in SNAPSHOT_COLUMNS], BATCH)
    if done is not None:
        stored = spark.read.schema(per_batch.schema).parquet(os.path.join(out, "versions")).filter(F.col(BATCH) >= F.lit(done))
        per_batch = per_batch.join(stored.select("record_id", "exported_at"), ["record_id", "exported_at"], "left_anti").select(per_batch.columns)
    per_batch.write.mode("append").partitionBy(BATCH).parquet(os.path.join(out, "versions"))
    merged = spark.read.schema(per_batch.schema).parquet(os.path.join(out, "versions")).agg(F.max(BATCH)).first()[0]
    if merged is not None and (done is None or merged > done):
        spark.createDataFrame([(merged,)], "last_batch STRING").coalesce(1).write.mode("overwrite").json(
            _marker_path(out))
    return merged


def read_snapshot(spark: SparkSession, out: str, schema: StructType | None = None) -> DataFrame:
    """The snapshot: each record's row with the greatest `exported_at` in the version table.

    Without `schema`, that of the visits, at least one visit must have been merged.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    versions = reader.parquet(os.path.join(out, "versions")).select(*SNAPSHOT_COLUMNS)
    return current_rows(versions).select(*SNAPSHOT_COLUMNS)


def upsert_visit_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all landed visit export batches into the snapshot and return it."""
    out = out_dir or work_dir(spark, "snapshots", "visits", source_key(spark, data_dir))
    visits = read_table(spark, data_dir, "visit_records", list(SNAPSHOT_COLUMNS))
    merge_batches(visits, out)
    return read_snapshot(spark, out, visits.schema)
