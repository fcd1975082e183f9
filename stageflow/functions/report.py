"""Column expressions for the text the assessment shows: input echo and report line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.spec import FEATURES, Feature

# One-line report: severity, then the shown stage with two decimals.
REPORT_TEMPLATE = "%s | Stage %.2f"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def input_json(features: Sequence[Feature] = FEATURES) -> Column:
    """JSON echo of the inputs: `{"Age": {"0": 30.0}, "UPDRS III": {"0": 0.0}, ...}`.

    Keys are the form's display names in model order; each maps to a one-entry
    object keyed `"0"`, the shape a one-row pandas frame gives with `to_dict()`.
    """
    return F.to_json(F.struct(*[
        F.create_map(F.lit("0"), F.col(f.name).cast("double")).alias(f.display) for f in features
    ]))


def format_report(severity: str | Column, shown: str | Column, template: str = REPORT_TEMPLATE) -> Column:
    """One line holding the severity (or status) text and the shown stage with two decimals."""
    return F.format_string(template, _col(severity), _col(shown))
