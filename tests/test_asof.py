"""The as-of join against a plain search, and the request check on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from stageflow.operators.asof import last_before
from stageflow.plans import requests


@pytest.mark.parametrize("chunks", [1, 7])
def test_last_before_equals_a_plain_search(spark, chunks):
    rng = random.Random(4)
    # One key holds most rows, so it spans several chunks; times repeat, and some keys and times are null.
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", "left only", None])
    left = [(i, key(), rng.choice([*range(12), None])) for i in range(300)]
    right = [(i, k if (k := key()) != "left only" else "c", rng.choice([*range(12), None]), f"v{i}") for i in range(80)]
    out = last_before(spark.createDataFrame(left, "id long, who string, t int"), spark.createDataFrame(right, "no long, who string, t int, v string"),
                      "who", ("t", "id"), ("t", "no"), "last", chunks=chunks).collect()
    assert len(out) == len(left)
    for r in out:
        before = [(t, no, v) for no, k, t, v in right if None not in (k, t, r.t) and k == r.who and t <= r.t]
        expected = max(before)[2] if before else None
        assert (r["last"] and r["last"].v) == expected


def request(spark, folder, rows):
    spark.createDataFrame(rows, "request_id long, requested_at timestamp, participant_code string, age double, updrs_iii double, "
                                "levodopa_mg_day double").write.parquet(os.path.join(folder, "score_requests.parquet"))


def test_request_check_on_known_rows(spark, scratch):
    day = lambda d, h=0: dt.datetime(2024, 5, d, h)
    request(spark, scratch, [
        (1, day(10), " pd1 ", 70.0, 31.0, None), (1, day(10), " pd1 ", 70.0, 31.0, None),  # a client's retry
        (2, day(3, 12), "PD1", float("nan"), 30.0, 500.0), (3, day(1), "PD1", 70.0, 30.0, 0.0), (4, day(9), "HC9", 50.0, 1.0, 0.0),
        (5, day(9), None, 50.0, 1.0, 0.0), (6, day(9), "  ", 50.0, 1.0, 0.0)])
    spark.createDataFrame([
        (10, day(20), "PD1", day(3), "69", "-", "450.5"), (11, day(20), "pd1", day(3), " 68 ", "28", "400"),  # two visits at one time
        (12, day(20), "PD1", day(10), "7", "33", "1,5"), (12, day(21), "PD1", day(10), "70", "33", "1,5"),  # exported again, corrected
        (13, day(20), "PD1", day(11), "71", "40", "0")],
        "record_id long, exported_at timestamp, participant_code string, visit_ts timestamp, age string, updrs_iii_total string, levodopa_equiv string",
    ).write.parquet(os.path.join(scratch, "visit_records.parquet"))
    rows = sorted(map(tuple, requests.request_entry_check(spark, scratch).collect()))
    assert rows == [(1, "PD1", 12, day(10), 0.0, -2.0, None), (2, "PD1", 11, day(3), None, 2.0, 100.0),
                    (3, "PD1", None, None, None, None, None), (4, "HC9", None, None, None, None, None)]
