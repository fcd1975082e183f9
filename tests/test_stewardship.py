"""The correction log and the research release: hand-worked rows, laws, and an independent engine."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stageflow.plans import stewardship
from tests.compare import assert_same_rows, duck

FIRST, SECOND, THIRD = (datetime(2023, m, 1) for m in (1, 2, 3))


def test_each_version_is_compared_with_the_one_before(spark, scratch):
    rows = [(1, FIRST, "a.csv", "2", None, ""), (1, SECOND, "b.csv", "2.0", None, None), (1, SECOND, "b.csv", "2.0", None, None),
            (1, THIRD, "c.csv", "2", "seen", None),
            (2, FIRST, "a.csv", "3", "x", "y"), (2, FIRST, "a.csv", "3", "x", "y"),  # delivered twice, never changed
            (3, FIRST, "a.csv", "1", None, None), (3, SECOND, "b.csv", "1", None, None)]  # exported again unchanged
    spark.createDataFrame(rows, "record_id long, exported_at timestamp, source_file string, hoehn_yahr string, notes string, age string").write.parquet(
        os.path.join(scratch, "visit_records.parquet"))
    got = {tuple(r) for r in stewardship.visit_correction_log(spark, scratch).collect()}
    assert got == {(1, SECOND, "hoehn_yahr", "2", "2.0"), (1, SECOND, "age", "", None),
                   (1, THIRD, "hoehn_yahr", "2.0", "2"), (1, THIRD, "notes", None, "seen")}


def clinic(spark, folder):
    """Made up for the test: six women of one decade and site, one man, and people who must not be released."""
    people = [(f"PD{i}", "full", "F", 1950 + i, "S-001") for i in range(1, 6)]
    people += [("pd6 ", "no_speech", "F", 1959, "S-001"), ("PD7", "full", "M", None, "S-999"), ("PD8", "withdrawn", "F", 1951, "S-001"),
               ("PD9", "full", "F", 1951, "S-001"), ("pd9", "full", "F", 1951, "S-001"), (None, "full", "F", 1951, "S-001")]
    spark.createDataFrame(people, "participant_code string, consent string, gender string, birth_year int, site_code string").write.parquet(
        os.path.join(folder, "participants.parquet"))
    spark.createDataFrame([("S-001", "NL")], "site_code string, country string").write.parquet(os.path.join(folder, "sites.parquet"))
    visits = [(i, f"PD{i}", datetime(2023, 1, 1, 23), FIRST, "12", "2", [1.0], [2.0]) for i in range(1, 10)]
    visits += [(20, " pd6", datetime(2023, 1, 2, 1), FIRST, "-", " 1.5 ", [1.0], None), (21, None, FIRST, FIRST, "1", "1", None, None)]
    spark.createDataFrame(visits, "record_id long, participant_code string, visit_ts timestamp, exported_at timestamp, updrs_iii_total string, "
                                  "hoehn_yahr string, speech_reading array<double>, speech_monologue array<double>").write.parquet(
        os.path.join(folder, "visit_records.parquet"))


def test_release_holds_only_what_consent_and_numbers_allow(spark, scratch):
    clinic(spark, scratch)
    out, names = os.path.join(scratch, "out"), os.path.join(scratch, "names")
    rows = stewardship.research_release(spark, scratch, out, names).collect()
    listed = {r.code: r.subject for r in spark.read.parquet(names).collect()}
    assert set(listed) == {f"PD{i}" for i in range(1, 8)} and len(set(listed.values())) == 7
    got = {(r.subject, r.visit): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) == 8
    assert got[listed["PD1"], 1] == (0, "F", 1950, "NL", 12.0, 2.0, [1.0], [2.0])
    assert got[listed["PD6"], 1] == (0, "F", 1950, "NL", 12.0, 2.0, None, None)
    assert got[listed["PD6"], 2] == (1, "F", 1950, "NL", None, 1.5, None, None)
    assert got[listed["PD7"], 1] == (0, None, None, None, 12.0, 2.0, [1.0], [2.0])  # the only man
    # A later release keeps every pseudonym.
    again = stewardship.research_release(spark, scratch, out, names).collect()
    assert {(r.subject, r.visit) for r in again} == set(got)
    assert spark.read.parquet(names).count() == 7


def test_the_list_of_pseudonyms_must_lie_apart(spark, scratch):
    with pytest.raises(ValueError, match="must not lie in the release folder"):
        stewardship.research_release(spark, scratch, os.path.join(scratch, "out"), os.path.join(scratch, "out", "names"))


def test_release_equals_the_statement_but_for_pseudonyms(spark, sf_mid, scratch):
    df = stewardship.research_release(spark, sf_mid, os.path.join(scratch, "out"), os.path.join(scratch, "names"))
    assert_same_rows(df.drop("subject").collect(), duck(sf_mid).execute(stewardship.RELEASED_VISITS_SQL).fetchall())
    assert df.select("subject", "visit").distinct().count() == df.count()
    groups = df.filter("gender is not null or birth_decade is not null or country is not null").groupBy(*stewardship.TRAITS).agg(
        F.countDistinct("subject").alias("n"))
    assert groups.agg(F.min("n")).first()[0] >= stewardship.SMALLEST_GROUP
