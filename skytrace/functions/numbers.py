"""Number parsing for report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with optional fraction and exponent.
# Spark's cast also accepts NaN, Infinity, 1d and 0x1p3, so the text is
# checked before it is cast.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def coerce_numeric(c) -> Column:
    """A double when the whole text is a decimal number, else null.

    Values too large for a double (1e999) become null rather than infinity.
    """
    c = F.col(c) if isinstance(c, str) else c
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)
