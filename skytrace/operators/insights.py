"""Reports over cleaned tracks, blocks and enriched features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.text import normalize_key


def _seconds(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def position_jumps(points: DataFrame, max_speed: float = 400.0) -> DataFrame:
    """Consecutive points of a track (pos - 1, pos) implying more than max_speed m/s.

    Expects ``time_order(..., with_neighbours=True)`` output (``_prev_row``).
    """
    p = F.col("_prev_row.v")
    have = (
        F.col("_prev_row").isNotNull() & F.col("ts").isNotNull() & p["ts"].isNotNull()
        & F.col("X").isNotNull() & F.col("Y").isNotNull() & F.col("Z").isNotNull()
        & p["X"].isNotNull() & p["Y"].isNotNull() & p["Z"].isNotNull()
    )
    meters = F.sqrt(F.pow(F.col("X") - p["X"], 2) + F.pow(F.col("Y") - p["Y"], 2) + F.pow(F.col("Z") - p["Z"], 2))
    rows = points.where(have).select("ID", "pos", "ts", meters.alias("meters"), _seconds(p["ts"], F.col("ts")).alias("seconds"))
    return rows.where(F.col("meters") > F.lit(max_speed) * F.col("seconds"))


def track_gaps(points: DataFrame, long_gap_seconds: float = 600.0) -> DataFrame:
    """Largest silence per track and the number of silences above the threshold.

    Rows without a timestamp sort last, so consecutive timed rows are always
    neighbours in pos; the predecessor comes from ``_prev_row``.
    """
    p = F.col("_prev_row.v")
    gaps = points.where(F.col("ts").isNotNull() & F.col("_prev_row").isNotNull() & p["ts"].isNotNull()).select(
        "ID", _seconds(p["ts"], F.col("ts")).alias("gap")
    )
    return gaps.groupBy("ID").agg(
        F.max("gap").alias("max_gap_seconds"),
        F.sum(F.when(F.col("gap") > F.lit(long_gap_seconds), 1).otherwise(0)).cast("long").alias("long_gaps"),
    )


def point_stats() -> dict[str, Column]:
    """What ``track_summary`` and ``tracks_without_position`` need to know of each block's points.

    Points are in time order, so a track has as many days as points on another day than the one before.
    """
    day, day_before = F.to_date("ts"), F.to_date(F.col("_prev_row.v.ts"))
    return {
        "null_ts": F.count_if(F.col("ts").isNull()),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "new_days": F.count_if(day.isNotNull() & ~day.eqNullSafe(day_before)),
        "speeds": F.count("Speed"),
        "speed_sum": F.sum("Speed"),
        "lats": F.count("Lat"),
        "lons": F.count("Lon"),
    }


def track_summary(blocks: DataFrame, features: DataFrame) -> DataFrame:
    """One overview row per cleaned track, from its blocks with their ``point_stats`` and its features."""
    pts = blocks.groupBy("ID").agg(
        F.sum("block_rows").alias("reports"),
        F.sum("null_ts").alias("null_ts"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("new_days").alias("days"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
    )
    blk = features.groupBy("ID").agg(F.count(F.lit(1)).alias("blocks"), F.sum("distance").alias("total_distance"))
    out = pts.join(blk, "ID", "left")
    return out.select(
        "ID", "reports", "null_ts", "first_ts", "last_ts", "days",
        F.coalesce(F.col("blocks"), F.lit(0)).cast("long").alias("blocks"), "total_distance", "avg_speed",
    )


def tracks_without_position(blocks: DataFrame, features: DataFrame) -> DataFrame:
    """Cleaned tracks whose filled Lat or Lon is null throughout, from their blocks with their ``point_stats``."""
    pts = blocks.groupBy("ID").agg(
        F.sum("block_rows").alias("reports"),
        F.sum("lats").alias("_lat"),
        F.sum("lons").alias("_lon"),
    ).where((F.col("_lat") == 0) | (F.col("_lon") == 0))
    missing = (
        F.when((F.col("_lat") == 0) & (F.col("_lon") == 0), F.lit("both"))
        .when(F.col("_lat") == 0, F.lit("Lat"))
        .otherwise(F.lit("Lon"))
    )
    blk = features.groupBy("ID").agg(F.count(F.lit(1)).alias("blocks"))
    return pts.join(blk, "ID", "left").select(
        "ID", missing.alias("missing"), "reports", F.coalesce(F.col("blocks"), F.lit(0)).cast("long").alias("blocks")
    )


def unmatched_tails(features: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalised block tails that no normalised registration matches."""
    tails = features.select("ID", normalize_key("Tail").alias("tail"))
    keys = registry.select(normalize_key("registration").alias("tail")).where(F.col("tail").isNotNull()).distinct()
    return tails.join(keys, "tail", "left_anti").groupBy("tail").agg(
        F.count(F.lit(1)).alias("blocks"), F.count_distinct("ID").alias("aircraft")
    )


def type_feature_stats(flight: DataFrame) -> DataFrame:
    """Average block features per aircraft type."""
    return flight.groupBy("icaoaircrafttype").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct("ID").alias("aircraft"),
        F.avg("duration").alias("avg_duration"),
        F.avg("mean_speed").alias("avg_mean_speed"),
        F.avg("mean_changeofheading").alias("avg_heading_change"),
        F.avg("distance").alias("avg_distance"),
    )


def ambiguous_type_blocks(enriched: DataFrame) -> DataFrame:
    """Blocks whose tail matches registry records of two or more aircraft types."""
    g = enriched.groupBy("ID", "sample_index").agg(
        F.first("Tail").alias("Tail"),
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("icaoaircrafttype").alias("types"),
    )
    return g.where(F.col("types") >= 2)


def approx_duration_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 block duration per aircraft (rank error about 1/accuracy)."""
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    g = features.groupBy("ID").agg(F.count(F.lit(1)).alias("blocks"), q.alias("_q"))
    return g.select("ID", "blocks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_speed_quantiles_by_type(flight: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of block mean speed per aircraft type."""
    q = F.percentile_approx("mean_speed", [0.25, 0.5, 0.75], accuracy)
    g = flight.groupBy("icaoaircrafttype").agg(F.count(F.lit(1)).alias("blocks"), q.alias("_q"))
    return g.select("icaoaircrafttype", "blocks", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def compare_features(one: DataFrame, other: DataFrame, features=("duration", "mean_speed", "mean_changeofheading", "distance"), least: float = 1e-6) -> DataFrame:
    """One row per feature: how many blocks two feature tables share, and how far their values differ.

    Rows that the registry repeats count once. ``filled`` counts shared blocks with a value in
    ``other`` only. Differences of ``least`` or less count as none.
    """
    keys = ["ID", "sample_index"]
    a = one.select(*keys, F.struct(*features).alias("a")).distinct()
    b = other.select(*keys, F.struct(*features).alias("b")).distinct()
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    totals = [F.count_if(both).alias("in_both"), F.count_if(F.col("b").isNull()).alias("only_batch"), F.count_if(F.col("a").isNull()).alias("only_variant")]
    for f in features:
        apart = F.abs(F.col(f"a.{f}") - F.col(f"b.{f}"))
        apart = F.when(apart > least, apart).otherwise(F.when(apart.isNotNull(), 0.0))
        filled = both & F.col(f"a.{f}").isNull() & F.col(f"b.{f}").isNotNull()
        measures = {"filled": F.count_if(filled), "changed": F.count_if(apart > 0), "mean_difference": F.avg(apart), "max_difference": F.max(apart)}
        totals.append(F.struct(F.lit(f).alias("feature"), *[m.alias(name) for name, m in measures.items()]).alias(f))
    row = a.join(b, keys, "full").agg(*totals)
    each = row.select("in_both", "only_batch", "only_variant", F.explode(F.array(*features)).alias("f"))
    return each.select("f.feature", "in_both", "only_batch", "only_variant", "f.filled", "f.changed", "f.mean_difference", "f.max_difference")
