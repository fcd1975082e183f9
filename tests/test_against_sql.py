"""Each job with a SQL statement of its result must return exactly those rows."""

from __future__ import annotations

import inspect
import os

import pytest

from stageflow.plans import followup, requests, snapshot, stewardship, summaries, uploads, visits
from stageflow.plans.oracles import oracle_statements
from stageflow.streaming import jobs as streams
from tests.compare import assert_same_rows, duck

MODULES = (visits, summaries, requests, followup, snapshot, stewardship, uploads, streams)
STATEMENTS = oracle_statements()


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def run(name, spark, data_dir, scratch):
    """Run a job; jobs that keep state between runs (streams, snapshot merges) get a fresh folder."""
    fn = job(name)
    if "out_dir" in inspect.signature(fn).parameters:
        return fn(spark, data_dir, out_dir=os.path.join(scratch, name))
    return fn(spark, data_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf_mid, scratch, name):
    df = run(name, spark, sf_mid, scratch)
    expected = duck(sf_mid).execute(STATEMENTS[name])
    cols = [d[0] for d in expected.description]
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected.fetchall(), name)


# On the odd-rows tables some rows share (record_id, exported_at) yet differ; which
# of them is "the" current row is not defined, so that statement is left out.
UNDEFINED_ON_ODD_ROWS = {"current_visit_records"}


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - UNDEFINED_ON_ODD_ROWS))
def test_job_matches_statement_on_odd_rows(spark, odd_dir, scratch, name):
    df = run(name, spark, odd_dir, scratch)
    expected = duck(odd_dir).execute(STATEMENTS[name])
    assert_same_rows(df.collect(), expected.fetchall(), name)
