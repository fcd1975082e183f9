"""Which visits consent allows using, on a small hand-written registry."""

from __future__ import annotations

import os
from datetime import datetime

from stageflow.plans.summaries import consented_visits

VISIT = datetime(2023, 5, 1)
# Made up for the test: code, consent, withdrawn at.
REGISTRY = [("PD1", "full", None), ("PD2", "no_speech", None), ("PD3", "withdrawn", None), ("PD4", "withdrawn", datetime(2023, 6, 1)),
            ("PD5", "withdrawn", datetime(2023, 4, 1)), ("PD6", None, None), ("PD7", "full", None), (" pd7", "no_speech", None)]


def test_every_consent_case(spark, scratch):
    spark.createDataFrame(REGISTRY, "participant_code string, consent string, withdrawn_at timestamp").write.parquet(
        os.path.join(scratch, "participants.parquet"))
    visits = [(i, f"PD{i}", "S-001", VISIT, VISIT, [1.0], [2.0]) for i in range(1, 9)]
    spark.createDataFrame(visits, "record_id long, participant_code string, site_code string, visit_ts timestamp, exported_at timestamp, "
                                  "speech_reading array<double>, speech_monologue array<double>").write.parquet(
        os.path.join(scratch, "visit_records.parquet"))
    got = {r.record_id: r.speech_reading for r in consented_visits(spark, scratch).collect()}
    assert got == {1: [1.0], 2: None, 4: None, 7: None}
