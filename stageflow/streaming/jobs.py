"""Structured Streaming versions of the staging jobs.

Every job reads a table folder as a file stream with a fixed schema, keeps its
progress in a checkpoint folder, and writes to tables whose writes are either
exactly-once file-sink appends or `foreachBatch` writes keyed by batch id (a
replayed batch overwrites its own output), so a restart neither loses nor
repeats rows.

Record-level upserts ("a later export replaces the stored row") add each batch's
rows to a table that is merged from time to time (`merged.py`); a view takes each
key's latest version when read. Late or out-of-order versions cannot win over newer
ones, and the view equals the batch job's result. Where a repeated row must not pass
twice, streaming deduplication drops it, whose keys live in the state store.

`*_stream(spark, data_dir)` functions run the stream over what has landed
(`availableNow`) and return the resulting table; `start_*` functions return the
running query for continuous operation.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stageflow.functions import rules as R
from stageflow.functions.numbers import clean_number, round_half_even
from stageflow.functions.time import utc_date
from stageflow.operators.current import current_rows
from stageflow.operators.model import model_features, predict_stages
from stageflow.operators.requests import fill_defaults, validate_ranges
from stageflow.plans.common import source_key, work_dir
from stageflow.plans.models import VISIT_SOURCE, stage_model_dir
from stageflow.plans.requests import REQUEST_COLUMNS, assess
from stageflow.plans.uploads import audit_files, audit_reason, parse_files, raw_records, scored_uploads
from stageflow.sources.model_store import load_model
from stageflow.sources.tables import table_path
from stageflow.spec import FEATURES, LABEL_VISIT_COLUMN
from stageflow.streaming.merged import add_batch, is_dir, stored_rows, write_batch

# Version of the output layout below the default stream folders; a change of
# layout starts new checkpoints instead of resuming incompatible ones.
STREAM_LAYOUT = "v4"

# Fixed schemas of the streamed tables (only the columns the jobs read).
VISIT_STREAM_SCHEMA = (
    "record_id BIGINT, participant_code STRING, site_code STRING, visit_no INT, visit_ts TIMESTAMP, "
    "exported_at TIMESTAMP, age STRING, disease_duration STRING, levodopa_equiv STRING, hoehn_yahr STRING, "
    "updrs_iii_total STRING, u_speech STRING, u_facial_expression STRING, u_tremor_head STRING")
REQUEST_STREAM_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, received_at TIMESTAMP, site_code STRING, "
    "participant_code STRING, clinician_ref STRING, age DOUBLE, updrs_iii DOUBLE, disease_duration DOUBLE, "
    "speech_score DOUBLE, facial_expression DOUBLE, tremor_head DOUBLE, levodopa_mg_day DOUBLE")
# Schemas of the tables that visit exports are merged into.
CLEAN_VISIT_SCHEMA = "record_id BIGINT, exported_at TIMESTAMP, " + ", ".join(f"{f.name} DOUBLE" for f in FEATURES)
VISIT_SCORE_SCHEMA = "record_id BIGINT, exported_at TIMESTAMP, age DOUBLE, updrs_iii DOUBLE, stage DOUBLE"
VISIT_BAND_SCHEMA = "record_id BIGINT, exported_at TIMESTAMP, site_code STRING, visit_date DATE, severity STRING"
BAND_COUNT_SCHEMA = "site_code STRING, visit_date DATE, severity STRING, n BIGINT"

UPLOAD_STREAM_SCHEMA = (
    "upload_id BIGINT, site_code STRING, file_name STRING, uploaded_at TIMESTAMP, uploaded_by STRING, "
    "body STRING")


# ------------------------------------------------------------------ plumbing

def stream_dir(spark: SparkSession, data_dir: str, job: str, out_dir: str | None = None) -> str:
    """Output folder of a stream job: its tables and its checkpoint live below it.

    The default is keyed by the source folder, so streams over different
    sources never share a checkpoint.
    """
    if out_dir:
        return out_dir
    return work_dir(spark, "streams", STREAM_LAYOUT, job, source_key(spark, data_dir))


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table `name` in `data_dir` with a fixed schema.

    A table stored as a folder is watched for new files; a table stored as a
    single file is picked out of `data_dir` by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Trigger interval of streams started for continuous operation.
DEFAULT_INTERVAL = "1 minute"


# Keyed state (deduplication keys) lives in RocksDB, on local disk with checkpointed
# changes, so it can outgrow executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query with RocksDB state; the query keeps its own copy of the session settings,
    so the session's setting is restored right after."""
    previous = spark.conf.get(_PROVIDER_CONF, None)
    spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(_PROVIDER_CONF)
        else:
            spark.conf.set(_PROVIDER_CONF, previous)


def _append(df: DataFrame, out: str, table: str, available_now: bool, name: str,
            interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Append a stream to a Parquet table with an exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("path", os.path.join(out, table))
              .option("checkpointLocation", os.path.join(out, "_checkpoint", table)))
    return _start(df.sparkSession, _trigger(writer, available_now, interval))


def _foreach(df: DataFrame, out: str, name: str, fn: Callable[[DataFrame, int], None], available_now: bool,
             output_mode: str = "append", interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(fn).queryName(name)
              .option("checkpointLocation", os.path.join(out, "_checkpoint", name)))
    return _start(df.sparkSession, _trigger(writer, available_now, interval))


def _upsert(df: DataFrame, out: str, schema: str, name: str, available_now: bool, interval: str) -> StreamingQuery:
    """Merge a stream of record versions into the table `versions`."""
    path = os.path.join(out, "versions")
    return _foreach(df, out, name, lambda batch, batch_id: add_batch(batch, path, schema, batch_id, current_rows),
                    available_now, interval=interval)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not is_dir(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[F.col(f.name) for f in schema.fields])


def _cleaned_visits(stream: DataFrame) -> DataFrame:
    return stream.select("record_id", "exported_at", "site_code", "visit_ts",
                         *[clean_number(f.visit_column).alias(f.name) for f in FEATURES],
                         clean_number(LABEL_VISIT_COLUMN).alias("hoehn_yahr"))


# ------------------------------------------------------------- visit exports

def start_dedupe_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        available_now: bool = True,
                        interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Pass each delivery (record_id, exported_at) downstream once, however late a copy comes."""
    out = stream_dir(spark, data_dir, "dedupe_visits", out_dir)
    src = table_stream(spark, data_dir, "visit_records", VISIT_STREAM_SCHEMA, max_files)
    unique = src.select("record_id", "exported_at", "participant_code", "site_code", "hoehn_yahr",
                        "updrs_iii_total").dropDuplicates(["record_id", "exported_at"])
    return _append(unique, out, "deliveries", available_now, "dedupe_visits", interval)


def dedupe_visits_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the delivery deduplication over what has landed and return the delivered rows."""
    out = stream_dir(spark, data_dir, "dedupe_visits", out_dir)
    _finish(start_dedupe_visits(spark, data_dir, out))
    return spark.read.parquet(os.path.join(out, "deliveries")).select(
        "record_id", "exported_at", "participant_code", "site_code", "hoehn_yahr", "updrs_iii_total")


def start_clean_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       available_now: bool = True,
                       interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Upsert each landed export's cleaned features by record."""
    out = stream_dir(spark, data_dir, "clean_visits", out_dir)
    src = table_stream(spark, data_dir, "visit_records", VISIT_STREAM_SCHEMA, max_files)
    cleaned = _cleaned_visits(src).select("record_id", "exported_at", *[f.name for f in FEATURES])
    return _upsert(cleaned, out, CLEAN_VISIT_SCHEMA, "clean_visits", available_now, interval)


def clean_visits_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cleaning stream and return the cleaned table: each record's latest version."""
    out = stream_dir(spark, data_dir, "clean_visits", out_dir)
    _finish(start_clean_visits(spark, data_dir, out))
    return current_rows(stored_rows(spark, os.path.join(out, "versions"), CLEAN_VISIT_SCHEMA))


def start_score_visits(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       out_dir: str | None = None, available_now: bool = True,
                       interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Score each landed export with the saved stage model and upsert the score by record."""
    out = stream_dir(spark, data_dir, "score_visits", out_dir)
    model = load_model(stage_model_dir(spark, model_dir))
    feats = model_features(model)
    src = table_stream(spark, data_dir, "visit_records", VISIT_STREAM_SCHEMA, max_files)
    shown = [*feats, *[f for f in ("age", "updrs_iii") if f not in feats]]
    cleaned = src.select("record_id", "exported_at",
                         *[clean_number(VISIT_SOURCE.get(f, f)).alias(f) for f in shown])
    scored = predict_stages(model, cleaned, "prediction").select(
        "record_id", "exported_at", "age", "updrs_iii", round_half_even("prediction").alias("stage"))
    return _upsert(scored, out, VISIT_SCORE_SCHEMA, "score_visits", available_now, interval)


def score_visits_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Run the scoring stream and return each record's score from its latest version."""
    out = stream_dir(spark, data_dir, "score_visits", out_dir)
    _finish(start_score_visits(spark, data_dir, model_dir, out))
    return current_rows(stored_rows(spark, os.path.join(out, "versions"), VISIT_SCORE_SCHEMA))


def summed_counts(changes: DataFrame) -> DataFrame:
    """Counts per site, visit day and band from changes to them."""
    return changes.groupBy("site_code", "visit_date", "severity").agg(F.sum("n").alias("n"))


def start_band_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      available_now: bool = True,
                      interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Keep counts of current records per site, visit day and severity band as exports land.

    Each batch looks up the stored bands of the records it brings, adds one for the
    band a record now has and takes one from the band it had, and writes only what changed.
    """
    out = stream_dir(spark, data_dir, "band_counts", out_dir)
    src = table_stream(spark, data_dir, "visit_records", VISIT_STREAM_SCHEMA, max_files)
    banded = _cleaned_visits(src).select(
        "record_id", "exported_at", "site_code", utc_date("visit_ts").alias("visit_date"),
        R.severity(R.stage_floor("hoehn_yahr", "updrs_iii")).alias("severity"))
    bands, counts = os.path.join(out, "bands"), os.path.join(out, "counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        new = current_rows(batch).persist()
        stored = stored_rows(batch.sparkSession, bands, VISIT_BAND_SCHEMA, before=batch_id)
        # Only the records of this batch leave the scan of the stored bands.
        old = current_rows(stored.join(new.select("record_id"), "record_id", "left_semi")).persist()
        now = current_rows(old.unionByName(new))
        changes = summed_counts(now.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1))))
        add_batch(changes.filter("n <> 0"), counts, BAND_COUNT_SCHEMA, batch_id, summed_counts)
        add_batch(new, bands, VISIT_BAND_SCHEMA, batch_id, current_rows)
        old.unpersist()
        new.unpersist()

    return _foreach(banded, out, "band_counts", count, available_now, interval=interval)


def band_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the band-count stream and return the latest counts (rows with n > 0)."""
    out = stream_dir(spark, data_dir, "band_counts", out_dir)
    _finish(start_band_counts(spark, data_dir, out))
    return summed_counts(stored_rows(spark, os.path.join(out, "counts"), BAND_COUNT_SCHEMA)).filter("n > 0")


# ------------------------------------------------------------------ requests

def _requests(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    src = table_stream(spark, data_dir, "score_requests", REQUEST_STREAM_SCHEMA, max_files)
    return validate_ranges(fill_defaults(src.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])))


def start_assess_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          out_dir: str | None = None, available_now: bool = True,
                          interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Assess requests as they arrive: valid ones to the results table, invalid ones to quarantine."""
    out = stream_dir(spark, data_dir, "assess_requests", out_dir)
    model = load_model(stage_model_dir(spark, model_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(assess(model, batch.filter(F.col("valid")), predict_stages), os.path.join(out, "results"), batch_id)
        write_batch(batch.filter(~F.col("valid")).drop("valid"), os.path.join(out, "quarantine"), batch_id)
        batch.unpersist()

    return _foreach(_requests(spark, data_dir, max_files), out, "assess_requests", process, available_now,
                    interval=interval)


def assess_requests_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Run the request assessment stream and return the results table."""
    out = stream_dir(spark, data_dir, "assess_requests", out_dir)
    _finish(start_assess_requests(spark, data_dir, model_dir, out))
    schema = T.StructType.fromDDL(
        "request_id BIGINT, stage DOUBLE, severity STRING, color STRING, reasons ARRAY<STRING>, "
        "input_json STRING, report STRING")
    return _read(spark, os.path.join(out, "results"), schema)


def start_request_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         available_now: bool = True,
                         interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Raise one alert per distinct request breaking the form's ranges."""
    out = stream_dir(spark, data_dir, "request_alerts", out_dir)
    alerts = _requests(spark, data_dir, max_files).filter(~F.col("valid")).select(
        "request_id", "site_code", "received_at", "violations")
    return _append(alerts, out, "alerts", available_now, "request_alerts", interval)


def request_violation_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the alert stream and return the alerts table."""
    out = stream_dir(spark, data_dir, "request_alerts", out_dir)
    _finish(start_request_alerts(spark, data_dir, out))
    schema = T.StructType.fromDDL(
        "request_id BIGINT, site_code STRING, received_at TIMESTAMP, violations ARRAY<STRING>")
    return _read(spark, os.path.join(out, "alerts"), schema)


# ------------------------------------------------------------------- uploads

def _uploads(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """New uploads. Each has an id of its own and is read once, so bodies need no shuffle to find repeats."""
    return table_stream(spark, data_dir, "upload_files", UPLOAD_STREAM_SCHEMA, max_files)


def start_ingest_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         available_now: bool = True,
                         interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Parse each new upload once into the raw record table; files failing the header audit
    are also written, with the reason, to a quarantine table."""
    out = stream_dir(spark, data_dir, "ingest_uploads", out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        files = parse_files(batch).persist()
        audit = audit_files(files)
        write_batch(audit.filter(~F.col("accepted")).withColumn("reason", audit_reason()),
                     os.path.join(out, "quarantine"), batch_id)
        write_batch(raw_records(files), os.path.join(out, "records"), batch_id)
        files.unpersist()

    return _foreach(_uploads(spark, data_dir, max_files), out, "ingest_uploads", process, available_now,
                    interval=interval)


def ingest_uploads_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the upload ingestion stream and return the raw record table."""
    out = stream_dir(spark, data_dir, "ingest_uploads", out_dir)
    _finish(start_ingest_uploads(spark, data_dir, out))
    schema = T.StructType.fromDDL(
        "upload_id BIGINT, row_no BIGINT, participant_code STRING, age_raw STRING, updrs_iii_raw STRING")
    return _read(spark, os.path.join(out, "records"), schema)


def start_score_uploads(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        out_dir: str | None = None, available_now: bool = True,
                        interval: str = DEFAULT_INTERVAL, max_files: int | None = None) -> StreamingQuery:
    """Score each new upload once; files lacking a feature column go to partitions of their own, with the reason."""
    out = stream_dir(spark, data_dir, "score_uploads", out_dir)
    model = load_model(stage_model_dir(spark, model_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(scored_uploads(parse_files(batch), model), os.path.join(out, "scored"), batch_id, "rejected")

    return _foreach(_uploads(spark, data_dir, max_files), out, "score_uploads", process, available_now,
                    interval=interval)


def score_uploads_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Run the upload scoring stream and return the scores table."""
    out = stream_dir(spark, data_dir, "score_uploads", out_dir)
    _finish(start_score_uploads(spark, data_dir, model_dir, out))
    schema = T.StructType.fromDDL("upload_id BIGINT, patient BIGINT, age DOUBLE, updrs_iii DOUBLE, stage DOUBLE, rejected BOOLEAN")
    return _read(spark, os.path.join(out, "scored"), schema).filter(~F.col("rejected")).drop("rejected")
