"""Column expressions: missing-value tests, number and time parsing, key
normalisation and the Earth-centred coordinate maths.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from skytrace.functions.geo import ecef, heading_delta, planar_step
from skytrace.functions.numbers import coerce_numeric
from skytrace.functions.text import is_missing, missing_to_null, normalize_key
from skytrace.functions.times import report_timestamp, time_only_timestamp

__all__ = [
    "coerce_numeric",
    "ecef",
    "heading_delta",
    "is_missing",
    "missing_to_null",
    "normalize_key",
    "planar_step",
    "report_timestamp",
    "time_only_timestamp",
]
