"""Uploaded CSV exports: parsing, header resolution, skipping malformed records, scoring."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.operators.model import fit_stage_model
from stageflow.plans import uploads
from stageflow.plans.visits import training_table
from stageflow.sources.csv_text import records_of, split_records, with_records

# Made-up export bodies for the tests; participant codes and values are invented.
AWKWARD = ',G1,G1,G2,G2\nid, 1. a ,"b\nc",x,x\nk1,1,-,3,4\nk2,-2.5,5,6,7\n'
HEADER = ("Participant code,Age (years),UPDRS III total (-),Duration of disease from first symptoms (years),"
          "18. Speech,19. Facial Expression,20. Tremor at Rest - head,Levodopa equivalent (mg/day),"
          "Hoehn & Yahr scale (-)")
GROUPS = "," * 8
GOOD = "\r\n".join([GROUPS, HEADER, "pd00001 ,63,30,2,1,0,1,0,2", "#### comment line", ",,,",
                    'HC00002,"41",-,-,-,-,-,0,-', "END OF FILE"]) + "\r\n"
REORDERED = "\n".join([GROUPS + ",", "Extra," + ",".join(reversed(HEADER.split(","))),
                       "x,2.5,0,0,1,1,1,6,51, PD00003 "]) + "\n"
LACKING = "\n".join([",,", "Participant code,Age (years),Hoehn & Yahr scale (-)", "PD00004,70,2"]) + "\n"
HEADERS_ONLY = GROUPS + "\n" + HEADER + "\n"


def test_split_records_awkward_csv():
    recs = split_records(AWKWARD)
    assert recs[1] == ["id", " 1. a ", "b\nc", "x", "x"]
    assert recs[2:] == [["k1", "1", "-", "3", "4"], ["k2", "-2.5", "5", "6", "7"]]


@pytest.fixture()
def upload_dir(spark, scratch):
    rows = [(1, "S-001", "a.csv", GOOD), (2, "S-002", "b.CSV", REORDERED), (3, "S-003", "c.csv", LACKING),
            (4, "S-004", "d.csv", HEADERS_ONLY), (5, "S-005", "e.csv", AWKWARD)]
    df = spark.createDataFrame(rows, "upload_id BIGINT, site_code STRING, file_name STRING, body STRING").withColumn(
        "uploaded_at", F.current_timestamp()).withColumn("uploaded_by", F.lit("tester"))
    df.write.parquet(os.path.join(scratch, "upload_files.parquet"))
    return scratch


def test_parse_uploads(spark, upload_dir):
    got = {(r.upload_id, r.row_no): r for r in uploads.parse_uploads(spark, upload_dir).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1), (3, 1), (5, 1), (5, 2)]
    assert got[(1, 1)].participant_code == "PD00001" and got[(1, 1)].age_raw == "63"
    assert got[(1, 2)].age_raw == "41" and got[(1, 2)].updrs_iii_raw == "-"
    assert got[(2, 1)].participant_code == "X" and got[(2, 1)].age_raw == "51"
    assert got[(3, 1)].updrs_iii_raw is None and got[(3, 1)].hoehn_yahr_raw == "2"


def test_skipped_records_are_counted_per_file(spark, upload_dir, scratch):
    path = os.path.join(scratch, "raw")
    uploads.parse_uploads(spark, upload_dir, out_dir=path)
    counts = {r.upload_id: (r.n_data, r.n_malformed) for r in uploads.malformed_counts(spark.read.parquet(path)).collect()}
    assert counts == {1: (2, 3), 2: (1, 0), 3: (1, 0), 4: (0, 0), 5: (2, 0)}


def test_header_resolution(spark, upload_dir):
    rows = uploads.resolve_upload_headers(spark, upload_dir).filter("upload_id = 5").orderBy("position").collect()
    assert [r.raw_name for r in rows] == ["id", " 1. a ", "b\nc", "x", "x"]
    assert [r.trimmed for r in rows] == ["id", "1. a", "b\nc", "x", "x"]
    assert [r.unique_name for r in rows] == ["id", "1. a", "b\nc", "x", "x.1"]
    good = uploads.resolve_upload_headers(spark, upload_dir).filter("upload_id = 1").orderBy("position").collect()
    assert [r.final_name for r in good][1:3] == ["age", "updrs_iii"]


def test_audit_and_malformed_counts(spark, upload_dir, scratch):
    audit = {r.upload_id: r for r in uploads.upload_header_audit(
        spark, upload_dir, quarantine_dir=os.path.join(scratch, "audit")).collect()}
    assert (audit[1].n_data, audit[1].n_malformed, audit[1].accepted) == (2, 3, True)
    assert audit[2].accepted and audit[2].n_columns == 10
    assert audit[3].missing == ["UPDRS III total (-)", "Duration of disease from first symptoms (years)",
                                "18. Speech", "19. Facial Expression", "20. Tremor at Rest - head",
                                "Levodopa equivalent (mg/day)"]
    assert not audit[4].accepted and audit[4].n_data == 0
    quarantined = spark.read.parquet(os.path.join(scratch, "audit", "accepted=false")).select("upload_id")
    assert sorted(r.upload_id for r in quarantined.collect()) == [3, 4, 5]


def test_preview_and_numbering(spark, upload_dir):
    prev = uploads.preview_uploads(spark, upload_dir).collect()
    assert {(r.upload_id, r.row_no) for r in prev} == {(1, 1), (1, 2), (2, 1), (3, 1), (5, 1), (5, 2)}
    assert [r.participant_code for r in prev if r.upload_id == 1 and r.row_no == 1] == ["pd00001 "]
    nums = uploads.number_upload_rows(spark, upload_dir).orderBy("upload_id", "row_no").collect()
    assert [r.ordinal for r in nums] == list(range(1, len(nums) + 1))


def test_scoring_rejects_files_lacking_features(spark, upload_dir, sf_small):
    model = fit_stage_model(training_table(spark, sf_small), trees=5, depth=3)
    table = uploads.scored_uploads(uploads.parsed_files(spark, upload_dir), model)
    scored, rejected = table.filter("NOT rejected"), table.filter("rejected")
    assert sorted({r.upload_id for r in scored.collect()}) == [1, 2]
    assert rejected.count() == 2 and rejected.filter("stage IS NOT NULL OR patient IS NOT NULL").count() == 0
    rej = {r.upload_id: r.reason for r in rejected.collect()}
    assert set(rej) == {3, 5} and "UPDRS III total (-)" in rej[3]
    row = scored.filter("upload_id = 2").first()
    assert (row.patient, row.age, row.updrs_iii) == (1, 51.0, 6.0)


def test_blank_header_record_keeps_nothing(spark, scratch):
    # Made-up body whose header record is blank, followed by blank lines.
    body = "a,b\n\n\n\n"
    df = spark.createDataFrame([(9, "S-009", "blank.csv", body)],
                               "upload_id BIGINT, site_code STRING, file_name STRING, body STRING")
    files = uploads.parse_files(df)
    assert uploads.raw_records(files).count() == 0
    audit = uploads.audit_files(files).first()
    assert audit.n_data == 0 and not audit.accepted


def test_fields_of_one_file_only_are_python_objects_at_a_time():
    body = "group\n" + "a,b,c,d,e\n" * 2000
    tracemalloc.start()
    try:
        records = records_of(pa.array([body] * 50))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50 * len(body)  # as objects, all fields together take many times the texts
    assert records.to_pylist() == [split_records(body)] * 50
    assert records_of(pa.array([None, ""])).to_pylist() == [None, []]


def test_workers_hand_on_each_file_as_soon_as_it_is_parsed():
    class Files:  # stands for a table, to run the worker's function here
        schema = T.StructType.fromDDL("id BIGINT, body STRING")

        def mapInArrow(self, parsed, schema):
            return parsed, schema

    parsed, schema = with_records(Files(), "body", "records")
    out = list(parsed(iter([pa.RecordBatch.from_pydict({"id": [1, 2, 3], "body": [AWKWARD, None, ""]})])))
    assert schema.names == ["id", "records"] and [b.num_rows for b in out] == [1, 1, 1]
    assert [b.to_pylist()[0] for b in out] == [{"id": i, "records": split_records(t)} for i, t in ((1, AWKWARD), (2, None), (3, ""))]
