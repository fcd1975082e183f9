"""Stored results read back equal to what was written, in Parquet and CSV, partitioned or not."""

from __future__ import annotations

import os

import pytest

from stageflow.plans.common import cleaned_visits, write_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
@pytest.mark.parametrize("partition_by", [(), ("site_code",)])
def test_round_trip(spark, sf_small, scratch, fmt, partition_by):
    df = cleaned_visits(spark, sf_small, ["site_code"])
    path = os.path.join(scratch, f"out-{fmt}-{len(partition_by)}")
    back = write_table(df, path, partition_by=partition_by, fmt=fmt)
    assert back.columns == df.columns
    assert_same_rows(back.collect(), df.collect(), f"{fmt} {partition_by}")
    again = write_table(df, path, partition_by=partition_by, fmt=fmt)
    assert again.count() == df.count()
