"""CSV exports on storage: second-record headers, quoted line breaks, repeats, scoring."""

from __future__ import annotations

import os

import pytest
from stageflow.plans import uploads
from stageflow.plans.visits import training_table
from stageflow.sources.csv_files import HeaderMismatchError, read_csv, read_csv_folder, read_csv_lines

# Made-up export content for the tests.
AWKWARD = ',G1,G1,G2,G2\nid, 1. a ,"b\nc",x,x\nk1,1,-,3,4\nk2,-2.5,5,6,7\n'
HEADER = ("Participant code,Age (years),UPDRS III total (-),Duration of disease from first symptoms (years),"
          "18. Speech,19. Facial Expression,20. Tremor at Rest - head,Levodopa equivalent (mg/day),"
          "Hoehn & Yahr scale (-)")


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_awkward_csv_from_one_file_and_many(spark, scratch):
    _write(os.path.join(scratch, "one"), "a.csv", AWKWARD)
    df = read_csv(spark, os.path.join(scratch, "one"))
    assert df.columns == ["id", "1. a", "b\nc", "x", "x.1"]
    assert sorted(tuple(r) for r in df.collect()) == [("k1", "1", "-", "3", "4"), ("k2", "-2.5", "5", "6", "7")]
    for i in range(4):
        _write(os.path.join(scratch, "many"), f"f{i}.csv", AWKWARD.replace("k1", f"k1-{i}"))
    many = read_csv(spark, os.path.join(scratch, "many"), keep_source=True)
    assert many.count() == 8
    assert sorted({r["_row"] for r in many.collect()}) == [1, 2]


def test_differing_headers_are_rejected(spark, scratch):
    _write(os.path.join(scratch, "mixed"), "a.csv", AWKWARD)
    _write(os.path.join(scratch, "mixed"), "b.csv", AWKWARD.replace("id,", "key,"))
    with pytest.raises(HeaderMismatchError):
        read_csv(spark, os.path.join(scratch, "mixed"))


def test_folder_of_exports_feeds_upload_jobs(spark, scratch):
    _write(os.path.join(scratch, "landing"), "a.csv", AWKWARD)
    _write(os.path.join(scratch, "landing"), "b.CSV", ",,\n" + "Participant code,Age (years),X\nPD9,50,1\n")
    _write(os.path.join(scratch, "landing"), "notes.txt", "not an export")
    files = uploads.parse_files(read_csv_folder(spark, os.path.join(scratch, "landing")))
    recs = uploads.raw_records(files).collect()
    assert len(recs) == 3
    assert {r.participant_code for r in recs} == {"K1", "K2", "PD9"}


def test_line_mode_reads_large_single_line_records(spark, scratch):
    # Made-up export: a header with a quoted line break, a comment line, data lines and a trailer.
    body = (",,G,G\nParticipant code,\"Age\n(years)\",x,x\n# comment\n"
            + "".join(f"PD{i:05d},{30 + i % 50},{i},{i * 2}\n" for i in range(2000)) + "END OF FILE\n")
    _write(os.path.join(scratch, "big"), "big.csv", body)
    df = read_csv_lines(spark, os.path.join(scratch, "big"), r"^[A-Za-z]+[0-9]+,")
    assert df.columns == ["Participant code", "Age\n(years)", "x", "x.1"]
    rows = df.collect()
    assert len(rows) == 2000
    assert rows[0]["Participant code"].startswith("PD") and rows[0]["x.1"] is not None


def test_crlf_exports_read_like_lf(spark, scratch):
    _write(os.path.join(scratch, "lf"), "a.csv", AWKWARD)
    _write(os.path.join(scratch, "crlf"), "a.csv", AWKWARD.replace("\n", "\r\n"))
    lf = read_csv(spark, os.path.join(scratch, "lf"))
    crlf = read_csv(spark, os.path.join(scratch, "crlf"))
    assert crlf.columns[:2] == lf.columns[:2] and crlf.columns[3:] == lf.columns[3:]
    assert sorted(tuple(r) for r in crlf.collect()) == sorted(tuple(r) for r in lf.collect())


def test_narrow_first_record_keeps_all_columns(spark, scratch):
    _write(scratch, "a.csv", "G1,G2\nid,a,b\nk1,1,2\n")
    df = read_csv(spark, scratch)
    assert df.columns == ["id", "a", "b"] and [tuple(r) for r in df.collect()] == [("k1", "1", "2")]


def test_line_reader_rejects_other_column_orders(spark, scratch):
    _write(scratch, "a.csv", "g,g,g\nid,a,b\nk1,1,2\n")
    _write(scratch, "b.csv", "g,g,g\nid,b,a\nk2,2,1\n")
    with pytest.raises(HeaderMismatchError):
        read_csv_lines(spark, scratch, "^k[0-9]+,")


def test_long_field_and_unclosed_quote_leave_other_files_alone(spark):
    from stageflow.sources.csv_text import csv_records
    bodies = [(1, "a,b\n1," + "x" * 200_000), (2, 'a,b\n1,"never closed\n' + "y" * 200_000), (3, "a,b\n1,2")]
    got = {r.id: r.n for r in spark.createDataFrame(bodies, "id int, body string").select(
        "id", csv_records("body").alias("r")).selectExpr("id", "size(r) AS n").collect()}
    assert got == {1: 2, 2: 2, 3: 2}
