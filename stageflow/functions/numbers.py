"""Column expressions that parse and round numbers held as text.

All are built from `pyspark.sql.functions`, so they run inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.spec import MISSING_TOKEN

# A whole decimal number: optional sign, digits with an optional point or a
# point with digits, optional exponent. Surrounding white space is allowed and
# captured separately so that padding can be reported.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# The same number without any padding.
BARE_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove white space at both ends of a text value; inner white space stays."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def finite_or_null(x: Column) -> Column:
    """The value when it is a finite double, else null (NaN and infinities drop out)."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_number(c: str | Column) -> Column:
    """Parse a text cell as a finite decimal number; anything else gives null.

    The whole trimmed cell must be a decimal number, so `1,5`, `1d`, `0x10`,
    `NaN` and `inf` are rejected, while `-2.5`, `+3`, `.5` and `1e2` are taken.
    """
    text = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    return finite_or_null(text.try_cast("double"))


def clean_number(c: str | Column, fill: float = 0.0) -> Column:
    """Parse a text cell as in `parse_number`, with missing or unparsable cells as `fill`."""
    return F.coalesce(parse_number(c), F.lit(float(fill)))


def cell_kind(c: str | Column, missing_token: str = MISSING_TOKEN) -> Column:
    """Classify a raw cell as `null`, `dash` (the missing token), `number` or `other`."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col == F.lit(missing_token), F.lit("dash"))
        .when(parse_number(col).isNotNull(), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def is_padded(c: str | Column) -> Column:
    """True when the cell has white space at either end."""
    return _col(c).rlike(r"^\s|\s$")


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round to `digits` decimals as NumPy does: scale, round half to even, unscale.

    `F.rint` rounds the scaled double half to even, so 0.125 gives 0.12 and
    2.345 (stored just above 2.345) gives 2.35; `F.round` and `F.bround` differ.
    """
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def unset_to_default(c: str | Column, default: float) -> Column:
    """A numeric input left unset (null or NaN) takes `default`."""
    col = _col(c)
    return F.when(col.isNull() | F.isnan(col), F.lit(float(default))).otherwise(col)
