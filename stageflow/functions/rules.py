"""Column expressions for the staging rules: floor, bands, status and reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.spec import BANDS, FALLBACK_CODE, FALLBACK_MESSAGE, RULES, STAGE_FLOORS, Band, Floor, Rule


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_floor(stage: str | Column, updrs: str | Column,
                floors: Sequence[Floor] = STAGE_FLOORS) -> Column:
    """Lift a stage to the floor of the strongest motor threshold it exceeds; never lower it.

    Floors are checked strongest first and comparisons are strict, so a total of
    exactly 50 lifts to the weaker floor and exactly 30 does not lift. A null
    stage stays null.
    """
    s, u = _col(stage), _col(updrs)
    expr = None
    for floor in floors:
        lifted = F.when(s.isNull(), F.lit(None).cast("double")).otherwise(
            F.greatest(s, F.lit(float(floor.stage))))
        expr = (F.when(u > F.lit(float(floor.above)), lifted) if expr is None
                else expr.when(u > F.lit(float(floor.above)), lifted))
    return s if expr is None else expr.otherwise(s)


def _banded(stage: str | Column, values: Sequence[str], bands: Sequence[Band]) -> Column:
    """Pick `values[i]` for the half-open band i holding the stage; null or NaN gives null."""
    s = _col(stage)
    expr = F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
    for band, value in zip(bands, values):
        if band.upper is None:
            return expr.otherwise(F.lit(value))
        expr = expr.when(s < F.lit(float(band.upper)), F.lit(value))
    return expr


def severity(stage: str | Column, bands: Sequence[Band] = BANDS) -> Column:
    """Severity label of the assessment page for an unrounded stage."""
    return _banded(stage, [b.severity for b in bands], bands)


def color(stage: str | Column, bands: Sequence[Band] = BANDS) -> Column:
    """Display colour of the band holding an unrounded stage."""
    return _banded(stage, [b.color for b in bands], bands)


def status(stage: str | Column, bands: Sequence[Band] = BANDS) -> Column:
    """Status label of the earlier bulk page (`Healthy` or `Parkinson's`)."""
    return _banded(stage, [b.status for b in bands], bands)


def legacy_severity(stage: str | Column, bands: Sequence[Band] = BANDS) -> Column:
    """Severity label of the earlier bulk page (`None` as text below stage 1)."""
    return _banded(stage, [b.legacy_severity for b in bands], bands)


def band_index(stage: str | Column, bands: Sequence[Band] = BANDS) -> Column:
    """0-based index of the band holding an unrounded stage, as an integer."""
    s = _col(stage)
    expr = F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int"))
    for i, band in enumerate(bands):
        if band.upper is None:
            return expr.otherwise(F.lit(i))
        expr = expr.when(s < F.lit(float(band.upper)), F.lit(i))
    return expr


def reason_codes(values: Mapping[str, str | Column], rules: Sequence[Rule] = RULES,
                 fallback: str | None = None, messages: bool = False) -> Column:
    """Array of the codes (or messages) of all rules that hold, in rule order.

    `values` maps each rule's feature name to its column. When no rule holds the
    array holds the fallback alone (by default the code or message for "all low"),
    so it is never empty.
    """
    fallback = fallback or (FALLBACK_MESSAGE if messages else FALLBACK_CODE)
    hits = F.array_compact(F.array(*[
        F.when(_col(values[r.feature]) > F.lit(float(r.above)), F.lit(r.message if messages else r.code))
        for r in rules
    ]))
    return F.when(F.size(hits) == 0, F.array(F.lit(fallback))).otherwise(hits)


def rule_hits(values: Mapping[str, str | Column], rules: Sequence[Rule] = RULES) -> Column:
    """Number of rules that hold (the fallback does not count)."""
    total = F.lit(0)
    for r in rules:
        total = total + F.when(_col(values[r.feature]) > F.lit(float(r.above)), 1).otherwise(0)
    return total.cast("int")
