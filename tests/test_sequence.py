"""The skew-safe sequence operators against brute force."""

from __future__ import annotations

import random

from stageflow.operators.sequence import place_in_sequence, previous_value


def test_previous_value_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 else f"K{rng.randrange(40)}"   # one key holds two thirds of the rows
        rows.append((key, rng.randrange(500), i, rng.randrange(5)))
    rows.append(("SOLO", 1, 99999, 3))
    df = spark.createDataFrame(rows, "k STRING, t INT, id INT, v INT")
    got = {r.id: r.prev for r in previous_value(df, "k", ["t", "id"], "v", "prev", chunks=16).collect()}
    expected = {}
    by_key = {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[i] = by_key.get(k)
        by_key[k] = v
    assert got == expected


def test_place_and_first_value_across_chunks(spark):
    # One key holds most rows, so it spans several chunks.
    rows = [("HOT", i, 3 * i) for i in range(5, 500)] + [(f"K{i % 7}", i, i) for i in range(50)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT").repartition(5)
    got = {(r.k, r.t): (r.place, r.start) for r in place_in_sequence(df, "k", ["t"], "place", "v", "start", chunks=6).collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        own = sorted((t, v) for k, t, v in rows if k == key)
        expected |= {(key, t): (i, own[0][1]) for i, (t, _) in enumerate(own, 1)}
    assert got == expected
