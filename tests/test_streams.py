"""Streaming jobs: same result as batch, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stageflow.plans import requests, snapshot, visits
from stageflow.streaming import jobs as streams
from tests.compare import assert_same_rows


@pytest.fixture()
def landing(spark, sf_small, scratch):
    """A landing folder where each table is a folder of several files, first half only."""
    src = spark.read.parquet(os.path.join(sf_small, "visit_records.parquet"))
    cut = src.approxQuantile("record_id", [0.5], 0.0)[0]
    first = src.filter(F.col("record_id") <= cut)
    first.repartition(3).write.parquet(os.path.join(scratch, "visit_records.parquet"))
    spark.read.parquet(os.path.join(sf_small, "score_requests.parquet")).repartition(2).write.parquet(
        os.path.join(scratch, "score_requests.parquet"))
    return scratch, src.filter(F.col("record_id") > cut)


def _arrive(rest, landing_dir):
    rest.repartition(2).write.mode("append").parquet(os.path.join(landing_dir, "visit_records.parquet"))


def test_clean_stream_equals_batch_across_restart(spark, landing, scratch):
    folder, rest = landing
    out = os.path.join(scratch, "clean-out")
    streams.clean_visits_stream(spark, folder, out_dir=out).count()
    _arrive(rest, folder)
    got = streams.clean_visits_stream(spark, folder, out_dir=out)
    want = visits.clean_visit_features(spark, folder)
    assert_same_rows(got.drop("exported_at").collect(), want.collect(), "clean stream")
    again = streams.clean_visits_stream(spark, folder, out_dir=out)
    assert again.count() == want.count()


def test_dedupe_stream_passes_each_delivery_once(spark, landing, scratch):
    folder, rest = landing
    out = os.path.join(scratch, "dedupe-out")
    streams.dedupe_visits_stream(spark, folder, out_dir=out).count()
    _arrive(rest, folder)
    _arrive(rest, folder)  # the same deliveries land a second time
    got = streams.dedupe_visits_stream(spark, folder, out_dir=out)
    raw = spark.read.parquet(os.path.join(folder, "visit_records.parquet"))
    assert got.count() == raw.select("record_id", "exported_at").distinct().count()


def test_band_counts_follow_re_exports(spark, landing, scratch):
    folder, rest = landing
    out = os.path.join(scratch, "bands-out")
    streams.band_counts_stream(spark, folder, out_dir=out).count()
    _arrive(rest, folder)
    got = streams.band_counts_stream(spark, folder, out_dir=out)
    floored = visits.severity_band(spark, folder).join(
        visits.current_visit_records(spark, folder).select("record_id", "site_code"), "record_id")
    ts = spark.read.parquet(os.path.join(folder, "visit_records.parquet")).groupBy("record_id").agg(
        F.max("visit_ts").alias("visit_ts"))
    want = (floored.join(ts, "record_id").groupBy(
        "site_code", F.to_date("visit_ts").alias("visit_date"), "severity").count())
    assert_same_rows(got.collect(), want.collect(), "band counts")


def test_alert_and_assessment_streams_match_batch(spark, landing, scratch):
    folder, _ = landing
    alerts = streams.request_violation_alerts_stream(spark, folder, out_dir=os.path.join(scratch, "alerts"))
    invalid = requests.validate_request_ranges(spark, folder).filter(~F.col("valid"))
    assert sorted(r.request_id for r in alerts.collect()) == sorted(r.request_id for r in invalid.collect())


def test_snapshot_merge_is_idempotent(spark, sf_small, scratch):
    src = spark.read.parquet(os.path.join(sf_small, "visit_records.parquet"))
    cut = "2023-01-01"  # batches are landing months, so later arrivals land in later months
    src.filter(F.col("exported_at") < cut).write.parquet(os.path.join(scratch, "visit_records.parquet"))
    out = os.path.join(scratch, "snap")
    first = snapshot.upsert_visit_snapshot(spark, scratch, out_dir=out).count()
    src.filter(F.col("exported_at") >= cut).write.mode("append").parquet(
        os.path.join(scratch, "visit_records.parquet"))
    merged = snapshot.upsert_visit_snapshot(spark, scratch, out_dir=out)
    again = snapshot.upsert_visit_snapshot(spark, scratch, out_dir=out)
    want = visits.current_visit_records(spark, scratch).select(*snapshot.SNAPSHOT_COLUMNS)
    assert first <= merged.count()
    assert_same_rows(again.collect(), want.collect(), "snapshot")


@pytest.fixture(scope="module")
def small_model(spark, sf_small, tmp_path_factory):
    from stageflow.operators.model import fit_stage_model
    from stageflow.sources.model_store import save_model
    path = str(tmp_path_factory.mktemp("stream-model"))
    save_model(fit_stage_model(visits.training_table(spark, sf_small), trees=5, depth=3), path)
    return path


def test_model_streams_equal_batch(spark, sf_small, small_model, scratch):
    from stageflow.plans import models, uploads
    got = streams.score_visits_stream(spark, sf_small, model_dir=small_model, out_dir=os.path.join(scratch, "sv"))
    want = models.score_visits(spark, sf_small, model_dir=small_model).drop("patient")
    assert_same_rows(got.drop("exported_at").collect(), want.collect(), "score stream")
    got = streams.assess_requests_stream(spark, sf_small, model_dir=small_model, out_dir=os.path.join(scratch, "ar"))
    want = requests.assess_requests(spark, sf_small, model_dir=small_model,
                                    quarantine_dir=os.path.join(scratch, "q"))
    assert_same_rows(got.collect(), want.collect(), "assess stream")
    got = streams.score_uploads_stream(spark, sf_small, model_dir=small_model, out_dir=os.path.join(scratch, "su"))
    want = uploads.score_uploads(spark, sf_small, model_dir=small_model, out_dir=os.path.join(scratch, "bu"))
    assert_same_rows(got.collect(), want.collect(), "upload score stream")
    got = streams.ingest_uploads_stream(spark, sf_small, out_dir=os.path.join(scratch, "iu"))
    want = uploads.parse_uploads(spark, sf_small).drop("file_name", "hoehn_yahr_raw")
    assert_same_rows(got.collect(), want.collect(), "ingest stream")


def _forget_last_commit(checkpoint: str) -> None:
    """Make the stream look as if it stopped after writing its last batch but before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_write_once(spark, sf_small, small_model, scratch):
    out = os.path.join(scratch, "assess")
    first = streams.assess_requests_stream(spark, sf_small, model_dir=small_model, out_dir=out).count()
    _forget_last_commit(os.path.join(out, "_checkpoint", "assess_requests"))
    again = streams.assess_requests_stream(spark, sf_small, model_dir=small_model, out_dir=out)
    assert again.count() == first == again.select("request_id").distinct().count()

    out = os.path.join(scratch, "ingest")
    first = streams.ingest_uploads_stream(spark, sf_small, out_dir=out).count()
    _forget_last_commit(os.path.join(out, "_checkpoint", "ingest_uploads"))
    again = streams.ingest_uploads_stream(spark, sf_small, out_dir=out)
    assert again.count() == first == again.select("upload_id", "row_no").distinct().count()

    out = os.path.join(scratch, "bands")
    first = sorted(tuple(r) for r in streams.band_counts_stream(spark, sf_small, out_dir=out).collect())
    _forget_last_commit(os.path.join(out, "_checkpoint", "band_counts"))
    again = sorted(tuple(r) for r in streams.band_counts_stream(spark, sf_small, out_dir=out).collect())
    assert again == first


def test_snapshot_merges_exports_that_land_later_in_the_last_month(spark, sf_small, scratch):
    src = spark.read.parquet(os.path.join(sf_small, "visit_records.parquet"))
    out = os.path.join(scratch, "mid-month")
    snapshot.merge_batches(src.filter(F.col("exported_at") < "2023-06-15"), out)
    snapshot.merge_batches(src, out)
    assert snapshot.read_snapshot(spark, out).count() == src.select("record_id").distinct().count()


def test_band_counts_move_when_a_later_batch_corrects_a_record(spark, scratch):
    # Made-up exports: the same visit, first in one band, then corrected to another.
    visit = ("record_id long, participant_code string, site_code string, visit_ts timestamp, exported_at timestamp, "
             "hoehn_yahr string, updrs_iii_total string")
    folder = os.path.join(scratch, "visit_records.parquet")

    def land(stage, day):
        row = spark.createDataFrame([(1, "PD000000001", "S-001", None, None, stage, "10")], visit)
        full = row.withColumn("visit_ts", F.lit("2023-01-01").cast("timestamp")).withColumn("exported_at", F.lit(day).cast("timestamp"))
        full.write.mode("append").parquet(folder)
        return {r.severity: r.n for r in streams.band_counts_stream(spark, scratch, out_dir=os.path.join(scratch, "out")).collect()}

    assert land("1", "2023-01-02") == {"Stage 1 (Mild)": 1}
    assert land("3", "2023-02-02") == {"Stage 3 (Advanced)": 1}


def test_merged_table_stays_near_one_row_per_record(spark, scratch):
    from stageflow.operators.current import current_rows
    from stageflow.streaming.merged import add_batch, stored_rows
    schema, path = "record_id BIGINT, exported_at TIMESTAMP, stage DOUBLE", os.path.join(scratch, "versions")

    def export(day):
        return spark.range(500).select(F.col("id").alias("record_id"), F.timestamp_seconds(F.lit(day * 86_400)).alias("exported_at"),
                                       F.lit(float(day)).alias("stage"))

    for day in range(7):
        for _ in range(2):  # each batch is replayed once
            add_batch(export(day), path, schema, day, current_rows)
        stored = stored_rows(spark, path, schema)
        assert stored.count() <= 4 * 500
        assert [tuple(r) for r in current_rows(stored).groupBy("stage").count().collect()] == [(float(day), 500)]


def test_band_counts_equal_batch_when_exports_land_in_order(spark, sf_small, scratch):
    from stageflow.plans import summaries
    src = spark.read.parquet(os.path.join(sf_small, "visit_records.parquet"))
    folder, out = os.path.join(scratch, "visit_records.parquet"), os.path.join(scratch, "out")
    cuts = ["2000-01-01", *[str(src.selectExpr(f"percentile_approx(exported_at, {p})").first()[0]) for p in (0.3, 0.5, 0.8)], "2100-01-01"]
    for start, end in zip(cuts, cuts[1:]):
        src.filter((F.col("exported_at") >= start) & (F.col("exported_at") < end)).write.mode("append").parquet(folder)
        got = streams.band_counts_stream(spark, scratch, out_dir=out)
    per_site = got.groupBy("site_code", "severity").agg(F.sum("n").alias("n"))
    want = summaries.band_counts_by_site(spark, sf_small)
    assert {(r.site_code, r.severity): r.n for r in per_site.collect()} == {
        (r.site_code, r.severity): r[-1] for r in want.collect()}
