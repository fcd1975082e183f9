"""Turning submitted assessment requests into validated feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.functions.numbers import unset_to_default
from stageflow.spec import FEATURES, Feature


def fill_defaults(df: DataFrame, features: Sequence[Feature] = FEATURES,
                  count_col: str | None = "n_defaulted") -> DataFrame:
    """Unset inputs (null or NaN, or a column absent altogether) take the form's defaults.

    Values out of range are kept; validation is a separate step. With
    `count_col`, the number of inputs that took a default is added.
    """
    present = set(df.columns)
    unset = []
    replaced = {}
    for f in features:
        if f.name in present:
            c = F.col(f.name)
            unset.append(F.when(c.isNull() | F.isnan(c), 1).otherwise(0))
            replaced[f.name] = unset_to_default(c.cast("double"), f.default)
        else:
            unset.append(F.lit(1))
            replaced[f.name] = F.lit(float(f.default))
    if count_col:
        # Counted in the same projection, so it sees the inputs before defaults.
        total = unset[0]
        for u in unset[1:]:
            total = total + u
        replaced[count_col] = total.cast("int")
    return df.withColumns(replaced)


def violations(features: Sequence[Feature] = FEATURES) -> F.Column:
    """Array of the names of inputs outside their inclusive bounds, in model order.

    Apply after defaults. An input marked whole must also be a whole number.
    """
    checks = []
    for f in features:
        c = F.col(f.name)
        bad = (c < F.lit(f.low)) | (c > F.lit(f.high)) | F.isnan(c)
        if f.whole:
            bad = bad | (c != F.floor(c))
        checks.append(F.when(bad, F.lit(f.name)))
    return F.array_compact(F.array(*checks))


def validate_ranges(df: DataFrame, features: Sequence[Feature] = FEATURES,
                    out: str = "violations", valid_col: str | None = "valid") -> DataFrame:
    """Add the `violations` array (empty when every input is in range) and a `valid` flag."""
    df = df.withColumn(out, violations(features))
    if valid_col:
        df = df.withColumn(valid_col, F.size(F.col(out)) == 0)
    return df
