"""Gap-free ordinals must not depend on how the input is partitioned."""

from __future__ import annotations

from stageflow.operators.numbering import number_rows


def test_ordinals_independent_of_partitioning(spark):
    base = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS k", "id AS v")
    a = {r.k: r.ordinal for r in number_rows(base.repartition(3), ["k"], buckets=4).collect()}
    b = {r.k: r.ordinal for r in number_rows(base.repartition(11), ["k"], buckets=16).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    assert [a[k] for k in sorted(a)] == list(range(1, 5001))


def test_weighted_running_total(spark):
    df = spark.createDataFrame([(3, 2), (1, 5), (2, 0), (9, 1)], "k INT, w INT")
    got = {r.k: r.end for r in number_rows(df, ["k"], out="end", weight="w", buckets=3).collect()}
    assert got == {1: 5, 2: 5, 3: 7, 9: 8}
