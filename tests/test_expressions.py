"""Boundary cases and properties of the cleaning, rounding and rule expressions."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stageflow.functions import rules as R
from stageflow.functions.numbers import clean_number, round_half_even
from stageflow.functions.report import input_json
from stageflow.operators.requests import fill_defaults, validate_ranges

CLEANING = [
    ("-", 0.0), ("", 0.0), (None, 0.0), ("NA", 0.0), ("NaN", 0.0), ("abc", 0.0), ("1,5", 0.0), ("1d", 0.0),
    ("0x10", 0.0), ("inf", 0.0), ("-inf", 0.0), ("1e400", 0.0), ("--", 0.0), ("- ", 0.0), ("  ", 0.0),
    ("-2.5", -2.5), (" 7 ", 7.0), ("1e2", 100.0), ("+3", 3.0), (".5", 0.5), ("2", 2.0), ("2.0", 2.0),
    ("1.", 1.0), ("1E-1", 0.1),
]


def test_cleaning_cells(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CLEANING)], "i INT, v STRING")
    got = dict(df.select("i", clean_number("v").alias("x")).collect())
    for i, (v, want) in enumerate(CLEANING):
        assert got[i] == want, f"{v!r} cleaned to {got[i]}, expected {want}"


# (prediction, UPDRS III, shown stage, severity)
FLOOR_BAND_ROUND = [
    (0.2, 30.0, 0.2, "Healthy"), (0.2, 30.5, 2.5, "Stage 2 (Moderate)"), (0.2, 50.0, 2.5, "Stage 2 (Moderate)"),
    (0.2, 50.5, 3.5, "Stage 3 (Advanced)"), (2.8, 40.0, 2.8, "Stage 2 (Moderate)"),
    (4.2, 60.0, 4.2, "Stage 4–5 (Severe)"), (0.125, 0.0, 0.12, "Healthy"), (0.996, 0.0, 1.0, "Healthy"),
    (1.0, 0.0, 1.0, "Stage 1 (Mild)"), (2.0, 0.0, 2.0, "Stage 2 (Moderate)"), (2.345, 0.0, 2.35, "Stage 2 (Moderate)"),
    (3.0, 0.0, 3.0, "Stage 3 (Advanced)"), (4.0, 0.0, 4.0, "Stage 4–5 (Severe)"),
]


def test_floor_band_round(spark):
    df = spark.createDataFrame([(p, u) for p, u, _, _ in FLOOR_BAND_ROUND], "p DOUBLE, u DOUBLE")
    adj = R.stage_floor("p", "u")
    rows = df.select(round_half_even(adj).alias("shown"), R.severity(adj).alias("sev")).collect()
    for (p, u, shown, sev), r in zip(FLOOR_BAND_ROUND, rows):
        assert (r.shown, r.sev) == (shown, sev), (p, u)


def test_labels_and_colors(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (3.5,), (4.5,)], "s DOUBLE")
    rows = df.select(R.color("s"), R.status("s"), R.legacy_severity("s"), R.band_index("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("#00ff9f", "Healthy", "None", 0), ("#9be564", "Parkinson's", "Stage 1 (Mild)", 1),
        ("#ffd166", "Parkinson's", "Stage 2 (Moderate)", 2), ("#ff8c42", "Parkinson's", "Stage 3 (Advanced)", 3),
        ("#ff4b4b", "Parkinson's", "Stage 4-5 (Severe)", 4)]


def test_null_stage_gets_no_band(spark):
    df = spark.createDataFrame([(None, 60.0), (float("nan"), 60.0)], "s DOUBLE, u DOUBLE")
    rows = df.select(R.severity("s").alias("sev"), R.stage_floor("s", "u").alias("adj")).collect()
    assert rows[0].sev is None and rows[0].adj is None
    assert rows[1].sev is None


REASONS = [
    ((0, 0, 0, 0, 0, 0), ["all_low"]),
    ((30, 2, 2, 2, 5, 500), ["all_low"]),
    ((0, 3, 0, 0, 6, 0), ["tremor", "duration"]),
    ((31, 3, 3, 3, 6, 501), ["motor", "tremor", "facial", "speech", "duration", "medication"]),
]


def test_reason_codes(spark):
    cols = "updrs_iii DOUBLE, tremor_head DOUBLE, facial_expression DOUBLE, speech_score DOUBLE, " \
           "disease_duration DOUBLE, levodopa_mg_day DOUBLE"
    df = spark.createDataFrame([tuple(float(x) for x in v) for v, _ in REASONS], cols)
    names = ["updrs_iii", "tremor_head", "facial_expression", "speech_score", "disease_duration", "levodopa_mg_day"]
    values = {n: n for n in names}
    rows = df.select(R.reason_codes(values).alias("r"), R.rule_hits(values).alias("n")).collect()
    for (_, want), r in zip(REASONS, rows):
        assert r.r == want
        assert r.n == (0 if want == ["all_low"] else len(want))


def test_defaults_validation_and_echo(spark):
    schema = ("request_id LONG, age DOUBLE, updrs_iii DOUBLE, disease_duration DOUBLE, speech_score DOUBLE, "
              "facial_expression DOUBLE, tremor_head DOUBLE, levodopa_mg_day DOUBLE")
    nan = float("nan")
    rows = [
        (1, None, None, None, None, None, None, None),        # nothing set
        (2, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),               # lower bounds
        (3, 120.0, 200.0, 50.0, 10.0, 10.0, 10.0, 2000.0),    # upper bounds
        (4, -1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (5, 121.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (6, 30.5, 0.0, 0.0, 0.0, 0.0, 0.0, 2000.5),
        (7, nan, nan, 60.0, 11.0, -1.0, 0.0, 0.0),
    ]
    df = validate_ranges(fill_defaults(spark.createDataFrame(rows, schema)))
    got = {r.request_id: r for r in df.withColumn("j", input_json()).collect()}
    assert got[1].age == 30.0 and got[1].n_defaulted == 7 and got[1].violations == []
    assert got[2].valid and got[3].valid
    assert got[4].violations == ["age"] and got[5].violations == ["age"]
    assert got[6].violations == ["age", "levodopa_mg_day"]
    assert got[7].violations == ["disease_duration", "speech_score", "facial_expression"]
    assert got[7].age == 30.0 and got[7].n_defaulted == 2
    import json
    echo = json.loads(got[1].j)
    assert list(echo) == ["Age", "UPDRS III", "Disease Duration", "Speech Score", "Facial Expression",
                          "Tremor (Head)", "Levodopa (mg/day)"]
    assert echo["Age"] == {"0": 30.0}


numbers = st.one_of(st.floats(allow_nan=True, allow_infinity=True), st.integers(-10**6, 10**6).map(float))
cells = st.one_of(st.none(), st.text(max_size=8), numbers.map(repr), numbers.map(str))


@settings(max_examples=1, deadline=None)
@given(st.lists(cells, min_size=50, max_size=200))
def test_cleaning_is_idempotent_and_finite(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    once = df.select(clean_number("v").alias("x"))
    twice = once.select(clean_number(F.col("x").cast("string")).alias("y"), "x")
    for r in twice.collect():
        assert r.x is not None and math.isfinite(r.x)
        assert r.y == pytest.approx(r.x)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 6), st.floats(0, 120)), min_size=50, max_size=200))
def test_floor_never_lowers_and_bands_are_monotone(spark, pairs):
    df = spark.createDataFrame(pairs, "s DOUBLE, u DOUBLE")
    rows = df.select("s", R.stage_floor("s", "u").alias("a"), R.band_index("s").alias("b")).collect()
    assert all(r.a >= r.s for r in rows)
    ordered = sorted(rows, key=lambda r: r.s)
    assert all(x.b <= y.b for x, y in zip(ordered, ordered[1:]))


values = st.one_of(st.none(), st.floats(-10, 3000, allow_nan=False))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(values, values, values, values, values, values), min_size=50, max_size=200))
def test_reasons_never_empty_and_fallback_alone(spark, rows):
    names = ["updrs_iii", "tremor_head", "facial_expression", "speech_score", "disease_duration", "levodopa_mg_day"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} DOUBLE" for n in names))
    for r in df.select(R.reason_codes({n: n for n in names}).alias("r")).collect():
        assert r.r
        assert r.r == ["all_low"] or "all_low" not in r.r
