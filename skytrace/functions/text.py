"""Text helpers: missing tokens and key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.config import MISSING_TOKENS

# Leading or trailing white space of any kind: Unicode spaces, tabs and the
# ASCII separator characters that Python's str.strip also removes.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the text is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def missing_to_null(c) -> Column:
    """The text itself, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def normalize_key(c) -> Column:
    """Registry join key: outer white space removed, upper-cased; null stays null."""
    return F.upper(F.regexp_replace(_col(c), _OUTER_SPACE, ""))
