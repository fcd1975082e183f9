"""Column expressions for participant codes and cohorts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.numbers import trim_ws


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: str | Column) -> Column:
    """Participant code trimmed and upper-cased; null when null or empty after trimming."""
    code = F.upper(trim_ws(_col(c)))
    return F.when(code != F.lit(""), code)


def cohort_of(code: str | Column) -> Column:
    """Cohort of a normalised participant code: its characters before the first digit.

    `PD000001234` gives `PD`; a null code gives a null cohort.
    """
    c = _col(code)
    return F.when(c.isNotNull(), F.regexp_extract(c, r"^([^0-9]*)", 1))
