"""Health reports of the raw feed: per receiver, per file, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.config import REPORT_FIELDS
from skytrace.functions.numbers import coerce_numeric
from skytrace.functions.text import is_missing, normalize_key
from skytrace.functions.times import report_timestamp


def _seconds(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def feed_quality(files: DataFrame, reports: DataFrame, status: DataFrame) -> DataFrame:
    """Per receiver: file counts by fault, lines, and unreadable speeds and times."""
    per_file = status.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("status") == "empty", 1).otherwise(0)).cast("long").alias("empty_files"),
        F.sum(F.when(F.col("status") == "no_id", 1).otherwise(0)).cast("long").alias("no_id_files"),
        F.sum(F.when(F.col("status") == "malformed", 1).otherwise(0)).cast("long").alias("malformed_files"),
    )
    lines = reports.join(files.select("src_file", "receiver"), "src_file").groupBy("receiver").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(is_missing("Speed"), 1).otherwise(0)).cast("long").alias("speed_missing"),
        F.sum(F.when(~is_missing("Speed") & coerce_numeric("Speed").isNull(), 1).otherwise(0)).cast("long").alias("speed_bad"),
        F.sum(F.when(report_timestamp("Date", "Time").isNull(), 1).otherwise(0)).cast("long").alias("ts_null"),
    )
    out = per_file.join(lines, "receiver", "left")
    return out.select(
        "receiver", "files", "empty_files", "no_id_files", "malformed_files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "speed_missing", "speed_bad", "ts_null")],
    )


def file_hour(src_file) -> F.Column:
    """The date and hour named by a report file (``..._<yyyymmdd>_<hhmm>.csv``)."""
    stamp = F.regexp_extract(F.col(src_file) if isinstance(src_file, str) else src_file, r"([0-9]{8})_([0-9]{4})\.csv$", 0)
    text = F.concat(F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"), F.substring(stamp, 7, 2),
                    F.lit(" "), F.substring(stamp, 10, 2), F.lit(":"), F.substring(stamp, 12, 2), F.lit(":00"))
    return F.when(F.length(stamp) > 0, text).try_cast("timestamp_ntz")


def late_files(files: DataFrame, reports: DataFrame) -> DataFrame:
    """Per file with a readable report time: report span, landing lag and late rows."""
    timed = reports.select("src_file", report_timestamp("Date", "Time").alias("ts")).where(F.col("ts").isNotNull())
    timed = timed.withColumn("_hour", file_hour("src_file"))
    per = timed.groupBy("src_file").agg(
        F.min("ts").alias("oldest_report"),
        F.max("ts").alias("newest_report"),
        F.sum(F.when(F.col("ts") < F.col("_hour"), 1).otherwise(0)).cast("long").alias("late_rows"),
    )
    return per.join(files.select("src_file", "landed_at"), "src_file").select(
        "src_file", "landed_at", "oldest_report", "newest_report",
        _seconds(F.col("newest_report"), F.col("landed_at")).alias("lag_seconds"), "late_rows",
    )


_CONTENT = ("line_no",) + REPORT_FIELDS + ("overflow",)


def duplicate_files(files: DataFrame, reports: DataFrame) -> DataFrame:
    """Files whose header and rows repeat an earlier-landed file.

    Each file gets an order-free content fingerprint: its row count plus exact
    decimal sums of two independent 64-bit hashes of every row (line number and
    all text fields, nulls included). Files sharing header and fingerprint are
    identical; the earliest-landed one (then smallest path) is the original, and
    every other file is paired with it alone, so no group is expanded into pairs.
    """
    cols = [F.col(c) for c in _CONTENT]
    marked = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in _CONTENT]
    h1 = F.xxhash64(*marked).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *marked).cast("decimal(38,0)")
    prints = reports.select("src_file", *cols).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    keyed = prints.join(files.select("src_file", "header", "landed_at"), "src_file")
    group = ["header", "_n", "_h1", "_h2"]
    originals = keyed.groupBy(*group).agg(
        F.min(F.struct("landed_at", "src_file")).alias("_orig"), F.count(F.lit(1)).alias("_copies")
    ).where(F.col("_copies") > 1)
    paired = keyed.join(originals, [keyed[c].eqNullSafe(originals[c]) for c in group], "inner")
    return paired.where(F.col("src_file") != F.col("_orig.src_file")).select(
        "src_file",
        F.col("_orig.src_file").alias("original"),
        "landed_at",
        F.col("_orig.landed_at").alias("original_landed_at"),
    )


def usable_timed(usable: DataFrame, files: DataFrame) -> DataFrame:
    """Usable rows with a readable timestamp and their file's receiver."""
    rows = usable.withColumn("ts", report_timestamp("Date", "Time")).where(F.col("ts").isNotNull())
    return rows.join(files.select("src_file", "receiver"), "src_file")


def receiver_overlap(timed: DataFrame) -> DataFrame:
    """(ID, instant) pairs heard by two or more receivers, with the speed spread."""
    speed = coerce_numeric("Speed")
    g = timed.groupBy("ID", "ts").agg(
        F.count_distinct("receiver").alias("receivers"),
        F.count(F.lit(1)).alias("reports"),
        (F.max(speed) - F.min(speed)).alias("speed_spread"),
    )
    return g.where(F.col("receivers") >= 2)


def daily_traffic(timed: DataFrame) -> DataFrame:
    """Reports, distinct aircraft and active receivers per calendar date."""
    return timed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("ID").alias("aircraft"),
        F.count_distinct("receiver").alias("receivers"),
    )


def approx_daily_aircraft(timed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Reports per date (exact) and a HyperLogLog++ estimate of distinct aircraft."""
    return timed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("ID", rsd).cast("double").alias("aircraft_est"),
    )


def normalized_tails(reports: DataFrame) -> DataFrame:
    """Every distinct tail text with its normalised key, report and aircraft counts."""
    return reports.where(F.col("Tail").isNotNull()).groupBy("Tail").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("ID").alias("aircraft")
    ).select("Tail", normalize_key("Tail").alias("tail_key"), "reports", "aircraft")


def tail_changes(deduped: DataFrame) -> DataFrame:
    """Aircraft whose reports carry two or more normalised tails."""
    key = normalize_key("Tail")
    rows = deduped.where(~is_missing("Tail")).withColumn("_tail", key).where(F.length("_tail") > 0)
    per_tail = rows.groupBy("ID", "_tail").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("src_file", "line_no")).alias("_first")
    )
    per_id = per_tail.groupBy("ID").agg(
        F.count(F.lit(1)).alias("tails"),
        F.sum("_n").alias("_rows"),
        F.min(F.struct(F.col("_first.src_file"), F.col("_first.line_no"), F.col("_tail"), F.col("_n"))).alias("_f"),
    )
    return per_id.where(F.col("tails") >= 2).select(
        "ID", "tails", F.col("_f._tail").alias("first_tail"), (F.col("_rows") - F.col("_f._n")).cast("long").alias("other_rows")
    )


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Normalised registrations held by two or more registry records."""
    raw = [c for c in registry.columns]
    keyed = registry.withColumn("_key", normalize_key("registration")).where(F.col("_key").isNotNull())
    distinct_rows = keyed.groupBy("_key", *raw).agg(F.count(F.lit(1)).alias("_n"))
    per = distinct_rows.groupBy("_key").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count_distinct("icao24").alias("distinct_icao24"),
        F.count_distinct("icaoaircrafttype").alias("distinct_types"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per.where(F.col("records") >= 2).select(
        F.col("_key").alias("registration"), "records", "distinct_icao24", "distinct_types",
        (F.col("records") - F.col("_distinct")).cast("long").alias("exact_copies"),
    )
