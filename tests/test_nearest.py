"""The nearest rows of another table against brute force, and what jobs make of them."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stageflow.operators import nearest
from stageflow.plans import requests, snapshot, summaries
from stageflow.sources import csv_files


@pytest.mark.parametrize("cell", [10_000, 15])
def test_nearest_rows_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL_POINTS", cell)  # one cell, or many
    monkeypatch.setattr(nearest, "CELL_QUERIES", 7)
    rng = random.Random(5)
    point = lambda: (float(rng.randrange(12)), rng.choice([0.0, 0.0, 1.5, 40.0]), rng.gauss(0, 100))
    points = [point() for _ in range(300)] + [(1.0, 0.0, 5.0)] * 40
    asked = [point() for _ in range(60)] + [(1.0, 0.0, 5.0), (900.0, 900.0, 900.0)] * 2
    got = {}
    rows = nearest.nearest_rows(spark.createDataFrame(asked, "a double, b double, c double"),
                                spark.createDataFrame([(*p, i) for i, p in enumerate(points)], "a double, b double, c double, id long"),
                                {"a": 2.0, "b": 10.0, "c": 100.0}, 5, "id").collect()
    for r in rows:
        got.setdefault((r.a, r.b, r.c), []).append((r["rank"], r.distance, r.id))
    scaled = np.array(points) / [2.0, 10.0, 100.0]
    assert set(got) == set(asked)
    for q, found in got.items():
        away = np.sqrt(((scaled - np.array(q) / [2.0, 10.0, 100.0]) ** 2).sum(axis=1))
        found.sort()
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5] and len({i for _, _, i in found}) == 5
        assert np.allclose([d for _, d, _ in found], np.sort(away)[:5]) and np.allclose([away[i] for _, _, i in found], [d for _, d, _ in found])


def test_nearest_rows_of_few_or_no_points(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_POINTS", 1)  # so that some queries fall into cells without points
    asked = spark.createDataFrame([(float(x), y) for x in (-50, 0, 1, 2, 900) for y in (0.0, -0.0, 7.0)], "a double, b double")
    for points in ([], [(0.0, 0.0, 1)], [(0.0, 0.0, 1), (-0.0, 0.0, 2), (0.0, 0.0, 3), (800.0, 0.0, 4)]):
        rows = nearest.nearest_rows(asked, spark.createDataFrame(points, "a double, b double, id long"), {"a": 1.0, "b": 1.0}, 5, "id").collect()
        assert sorted((r.a, r.b, r.id) for r in rows) == [(float(x), y, i) for x in (-50, 0, 1, 2, 900) for y in (0.0, 7.0) for _, _, i in points]
        assert all(np.isclose(r.distance, np.hypot(r.a - dict((i, a) for a, _, i in points)[r.id], r.b)) for r in rows)
    assert nearest.nearest_rows(asked.limit(0), asked.withColumn("id", F.lit(1)), {"a": 1.0, "b": 1.0}, 5, "id").count() == 0


def test_points_are_shuffled_once_to_group_them_and_once_a_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_POINTS", 15)
    plans, materialize = [], nearest.materialize
    text = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(nearest, "materialize", lambda df: plans.append(text(df)) or materialize(df))
    points = spark.range(300).select((F.col("id") % 17).cast("double").alias("a"), F.col("id").cast("double").alias("b"), "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only what is small at any size is broadcast
    try:
        plans.append(text(nearest.nearest_rows(points, points, {"a": 2.0, "b": 10.0}, 5, "id")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert not any("SortMergeJoin" in p for p in plans)


def test_similar_visits_of_requests(spark, sf_small):
    rows = requests.similar_staged_visits(spark, sf_small).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append(r)
    valid = requests.validate_request_ranges(spark, sf_small).filter("valid").count()
    assert len(by_request) == valid and len(rows) == 5 * valid
    assert all(r.hoehn_yahr > 0 for r in rows)
    for own in by_request.values():
        own.sort(key=lambda r: r["rank"])
        assert [r.distance for r in own] == sorted(r.distance for r in own) and len({r.record_id for r in own}) == 5


def test_too_wide_exports_are_refused(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_COLUMNS", 4)
    for name, width in (("narrow", 3), ("wide", 5)):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write("\n".join([",".join("g" * width), ",".join(f"c{i}" for i in range(width)), ",".join("1" * width)]) + "\n")
    assert csv_files.read_csv(spark, os.path.join(scratch, "narrow.csv")).columns == ["c0", "c1", "c2"]
    for read in (csv_files.read_csv, lambda s, p: csv_files.read_csv_lines(s, p, "^1")):
        with pytest.raises(csv_files.HeaderMismatchError, match="columns or more"):
            read(spark, os.path.join(scratch, "wide.csv"))


def test_snapshot_of_an_empty_table(spark, sf_small, scratch):
    spark.read.parquet(os.path.join(sf_small, "visit_records.parquet")).limit(0).write.parquet(os.path.join(scratch, "visit_records.parquet"))
    out = snapshot.upsert_visit_snapshot(spark, scratch, os.path.join(scratch, "out"))
    assert out.count() == 0 and "record_id" in out.columns


def test_late_landings_do_not_depend_on_clock_changes(spark, scratch):
    utc = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    visit = utc(2024, 3, 20, 12)  # clocks in Berlin change on 31 March 2024
    rows = [(1, "S-001", visit, visit + dt.timedelta(days=30)), (2, "S-001", visit, visit + dt.timedelta(days=30, minutes=1)),
            (3, "S-001", visit, visit + dt.timedelta(days=29, hours=23, minutes=30))]
    spark.createDataFrame(rows, "record_id long, site_code string, visit_ts timestamp, exported_at timestamp").write.parquet(
        os.path.join(scratch, "visit_records.parquet"))
    spark.createDataFrame([("S-001", "Site", None)], "site_code string, site_name string, closed_on date").write.parquet(os.path.join(scratch, "sites.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.n_late for r in summaries.site_summary(spark, scratch).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
