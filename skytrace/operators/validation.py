"""File-level checks of the landed feed, and the usable report rows.

A file is skipped by the feature job when it is empty, when it could not be read to
its end, when its header lacks an ``ID`` column, or when any of its lines has more
fields than its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.text import is_missing


def header_has(header, name: str) -> Column:
    """Whether a comma-separated header names the column (exact, case-sensitive)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.coalesce(F.array_contains(F.split(h, ",", -1), F.lit(name)), F.lit(False))


def file_status(files: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per landed file with its status and header facts.

    status: 'empty' (zero bytes or no header), 'incomplete' (fewer bytes read than
    the file has; only if ``files`` has ``read_bytes``), 'no_id' (header lacks ID),
    'malformed' (a line with fields beyond the header) or 'ok'. Header-only
    files are 'ok'. The per-file line facts are those of ``files`` if it has
    ``data_lines`` and ``long_line``. Else they come from one aggregate over the
    reports that reads only ``src_file`` and ``overflow``.
    """
    if "long_line" not in files.columns:
        lines = reports.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.max(F.col("overflow").isNotNull()).alias("long_line"),
        )
        files = files.join(lines, "src_file", "left")
    cut = F.lit(False)
    if "read_bytes" in files.columns:
        # The last line may have no line end, and a byte order mark (3 bytes) is no part of the text.
        cut = (F.col("size_bytes") > 0) & ~(F.col("size_bytes") - F.col("read_bytes")).isin(-1, 0, 2, 3)
    status = (
        F.when(cut, F.lit("incomplete"))
        .when((F.col("size_bytes") == 0) | F.col("header").isNull(), F.lit("empty"))
        .when(~header_has("header", "ID"), F.lit("no_id"))
        .when(F.coalesce(F.col("long_line"), F.lit(False)), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    return files.select(
        "src_file",
        "receiver",
        status.alias("status"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        header_has("header", "Date").alias("has_date"),
        header_has("header", "Time").alias("has_time"),
        "landed_at",
    )


def usable_reports(reports: DataFrame, status: DataFrame, with_file_columns=("has_date", "has_time")) -> DataFrame:
    """Report rows of 'ok' files whose ID is present, with chosen file columns.

    The file table is broadcast whatever its size, as Spark's driver lists all files
    anyway; reports would otherwise all move to meet it."""
    ok = status.where(F.col("status") == "ok").select("src_file", *with_file_columns)
    return reports.where(~is_missing("ID")).join(F.broadcast(ok), "src_file", "inner")


def quarantined_reports(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Report rows of files that are not 'ok', unchanged, with the file's status.

    A faulty file is quarantined whole. Rows of a file without a status are kept
    here too, so every row is either quarantined or in a file that is 'ok'.
    """
    rows = reports.join(status.select("src_file", "status"), "src_file", "left")
    columns = [c for c in reports.columns if c not in ("src_file", "line_no")]
    return rows.where(~F.col("status").eqNullSafe("ok")).select("src_file", "line_no", "status", *columns)
