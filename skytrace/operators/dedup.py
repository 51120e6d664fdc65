"""Repeated reports of an aircraft: keep the first arrival per repeat key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.config import REPORT_FIELDS
from skytrace.functions.text import missing_to_null

# Arrival order is file path, then physical line, so a struct that starts with
# them orders rows by arrival.
_CARRIED = ("src_file", "line_no") + tuple(c for c in REPORT_FIELDS if c != "ID")


def dedup_reports(usable: DataFrame, on_date: bool = False) -> DataFrame:
    """Keep the earliest-arriving row for each (ID, Time) text, or (ID, Date, Time).

    All missing texts (null or a missing token) of a key field count as one
    value; other texts compare exactly. Implemented as an aggregate, not a
    window: ``min(struct(src_file, line_no, ...))`` combines map-side, so a
    huge group of copies collapses before the shuffle.

    The result keeps the report columns and adds, per kept row, ``_copies``
    (input rows of its group) and ``_has_date`` / ``_has_time`` (whether any file
    of the group names those columns) so track facts can be summed later.
    """
    keys = [F.col("ID"), missing_to_null("Time").alias("_tkey")]
    if on_date:
        keys.append(missing_to_null("Date").alias("_dkey"))
    present = [c for c in _CARRIED if c in usable.columns]
    g = usable.groupBy(*keys).agg(
        F.min(F.struct(*present)).alias("_first"),
        F.count(F.lit(1)).alias("_copies"),
        F.max("has_date").alias("_has_date"),
        F.max("has_time").alias("_has_time"),
    )
    return g.select("ID", *[F.col(f"_first.{c}").alias(c) for c in present], "_copies", "_has_date", "_has_time")
