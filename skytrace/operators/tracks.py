"""Per-track cleaning: eligibility gate, gap filling, text filling, time order.

Arrival order is (src_file, line_no). Gap filling runs in arrival order over
the deduplicated rows, before any sorting by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.config import NUMERIC_FIELDS, TEXT_FIELDS, UNKNOWN
from skytrace.functions.geo import ecef
from skytrace.functions.numbers import coerce_numeric
from skytrace.functions.text import is_missing, missing_to_null
from skytrace.functions.times import hour_of, report_timestamp
from skytrace.operators.ordered import sequence_index


#: The day on which tracks without any date are placed.
UNDATED_DAY = "1970-01-01"


def track_facts(deduped: DataFrame, min_rows: int, undated: bool = False) -> DataFrame:
    """One row per aircraft: raw and kept row counts, header facts, eligibility,
    and the first known Tail and Metar in arrival order.

    With ``undated`` a track needs no file with a Date column. A plain aggregate
    with map-side combining; a busy aircraft costs one
    partial row per task.
    """
    firsts = [
        F.min(F.when(~is_missing(c), F.struct("src_file", "line_no", F.col(c).alias("v")))).alias(f"_first_{c}")
        for c in TEXT_FIELDS
        if c in deduped.columns
    ]
    facts = deduped.groupBy("ID").agg(
        F.sum("_copies").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("kept_rows"),
        F.coalesce(F.max("_has_date"), F.lit(False)).alias("has_date"),
        F.coalesce(F.max("_has_time"), F.lit(False)).alias("has_time"),
        *firsts,
    )
    facts = facts.withColumn(
        "eligible", (F.col("has_date") | F.lit(undated)) & F.col("has_time") & (F.col("kept_rows") >= F.lit(min_rows))
    )
    return facts.select(
        "ID",
        "raw_rows",
        "kept_rows",
        "has_date",
        "has_time",
        "eligible",
        *[F.col(f"_first_{c}.v").alias(f"first_{c}") for c in TEXT_FIELDS if c in deduped.columns],
    )


def track_sizes(usable: DataFrame) -> DataFrame:
    """One row per aircraft: its usable rows before dedup, and whether any of their files has a date or a time."""
    return usable.groupBy("ID").agg(
        F.count(F.lit(1)).alias("rows"), F.max("has_date").alias("has_date"), F.max("has_time").alias("has_time")
    )


def short_tracks(usable: DataFrame, sizes: DataFrame, min_rows: int, most: int, on_date: bool = False, undated: bool = False) -> DataFrame:
    """What ``eligible_rows`` gives after dedup, for tracks of at most ``most`` rows.

    Such a track fits in a task. So its rows move once, by aircraft, and everything
    that follows orders them where they are. Tracks that are too short already
    before dedup don't move at all.
    """
    usual = F.col("has_time") & (F.col("has_date") | F.lit(undated)) & F.col("rows").between(min_rows, most)
    rows = usable.drop("has_date", "has_time").join(sizes.where(usual).select("ID", F.col("has_date").alias("_dated")), "ID")
    rows = rows.withColumns({c: coerce_numeric(c) for c in NUMERIC_FIELDS if c in rows.columns}).repartition("ID")
    repeat = [missing_to_null("Time"), *([missing_to_null("Date")] if on_date else [])]
    copy = F.row_number().over(Window.partitionBy("ID", *repeat).orderBy("src_file", "line_no"))
    rows = rows.withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    track = Window.partitionBy("ID").orderBy("src_file", "line_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    facts = {f"first_{c}": F.first(missing_to_null(c), ignorenulls=True).over(track) for c in TEXT_FIELDS if c in rows.columns}
    return rows.withColumns({"_kept": F.count(F.lit(1)).over(track), **facts}).where(F.col("_kept") >= min_rows).drop("_kept")


def eligible_rows(deduped: DataFrame, facts: DataFrame) -> DataFrame:
    """Deduplicated rows of eligible tracks, with the tracks' first texts and
    whether any of their files has a Date column (``_dated``)."""
    keep = facts.where("eligible").select("ID", F.col("has_date").alias("_dated"), *[c for c in facts.columns if c.startswith("first_")])
    return deduped.join(keep, "ID", "inner")


def fill_gaps(rows: DataFrame, mode: str = "linear", columns=NUMERIC_FIELDS, keep: list | None = None,
              whole: bool = False) -> DataFrame:
    """Coerce the numeric fields and fill their gaps per track in arrival order.

    linear: a null between numbers v0 at position i0 and v1 at i1 becomes
    v0 + (v1 - v0)(i - i0)/(i1 - i0); leading nulls take the first number and
    trailing nulls the last. ffill: the previous number, else the next one.
    A column with no number in its track stays null; numbers never change.

    Positions are counted per track in arrival order with ``sequence_index``,
    chunked by report file, so a track is never gathered into one task unless
    ``whole`` says that every track fits in one. Fields that are doubles already
    are taken as they are.
    """
    columns = [c for c in columns if c in rows.columns]
    texts = [c for c, kind in rows.dtypes if c in columns and kind != "double"]
    coerced = rows.withColumns({c: coerce_numeric(c) for c in texts}) if texts else rows
    prev = {f"_p_{c}": F.col(c) for c in columns}
    nxt = {f"_n_{c}": F.col(c) for c in columns}
    indexed = sequence_index(
        coerced,
        keys=["ID"],
        chunks=[] if whole else ["src_file"],
        order=[F.col("src_file"), F.col("line_no")],
        index_col="_arrival",
        prev_values=prev,
        next_values=nxt,
        keep=keep,
    )
    filled = {}
    for c in columns:
        v = F.col(c)
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        if mode == "linear":
            between = p["v"] + (n["v"] - p["v"]) * (F.col("_arrival") - p["i"]) / (n["i"] - p["i"])
            filled[c] = F.coalesce(v, between, p["v"], n["v"])
        else:
            filled[c] = F.coalesce(v, p["v"], n["v"])
    out = indexed.withColumns(filled)
    return out.drop(*prev, *nxt)


def fill_text(rows: DataFrame, columns=TEXT_FIELDS) -> DataFrame:
    """Missing Tail / Metar take the track's first known value, else 'UNKNOWN'.

    Expects the ``first_<col>`` columns of ``track_facts``; absent columns are
    added as 'UNKNOWN'.
    """
    out = rows
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(UNKNOWN))
            continue
        first = F.col(f"first_{c}") if f"first_{c}" in out.columns else F.lit(None).cast("string")
        out = out.withColumn(c, F.when(is_missing(c), F.coalesce(first, F.lit(UNKNOWN))).otherwise(F.col(c)))
    return out


def add_ecef(rows: DataFrame, height_m: float) -> DataFrame:
    x, y, z = ecef("Lat", "Lon", height_m)
    return rows.withColumns({"X": x, "Y": y, "Z": z})


def time_order(rows: DataFrame, ts: Column | None = None, with_neighbours: bool = False,
               keep: list | None = None, whole: bool = False) -> DataFrame:
    """Number each track's rows from 0 by timestamp (nulls last, ties by arrival).

    Rows are chunked by hour of their timestamp (rows without one by report
    file) for ``sequence_index``, unless ``whole`` says that every track fits in a task. With ``with_neighbours`` the previous row
    (``_prev_row``: ts, Heading, X, Y, Z) and the previous row having both X and
    Y (``_prev_xy``) are attached, each as ``struct(i, v)`` with ``i`` its pos.
    """
    if ts is None:
        ts = report_timestamp("Date", "Time")
        if "_dated" in rows.columns:
            ts = F.when(F.col("_dated"), ts).otherwise(report_timestamp(F.lit(UNDATED_DAY), "Time"))
    base = rows.withColumn("ts", ts)
    chunks = {
        "_ck_null": F.col("ts").isNull(),
        "_ck_hour": hour_of("ts"),
        "_ck_file": F.when(F.col("ts").isNull(), F.col("src_file")),
    }
    if whole:
        chunks = {}
    base = base.withColumns(chunks) if chunks else base
    prev = {}
    if with_neighbours:
        cols = [c for c in ("ts", "Heading", "X", "Y", "Z") if c in base.columns]
        prev["_prev_row"] = F.struct(*[F.col(c) for c in cols])
        if "X" in base.columns:
            prev["_prev_xy"] = F.when(F.col("X").isNotNull() & F.col("Y").isNotNull(), F.struct("X", "Y"))
    ordered = sequence_index(
        base,
        keys=["ID"],
        chunks=list(chunks),
        order=[F.col("ts").asc_nulls_last(), F.col("src_file"), F.col("line_no")],
        index_col="pos",
        prev_values=prev,
        keep=keep,
    )
    return ordered.drop(*chunks)
