"""Where the feed hears aircraft: crowded parts of the sky, reach and outages of receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import ecef
from skytrace.functions.numbers import coerce_numeric
from skytrace.functions.times import report_timestamp, start_of
from skytrace.operators.ordered import exact_group_median
from skytrace.session import reuse, store


def airspace_load(usable: DataFrame) -> DataFrame:
    """Aircraft per day in each cell of one degree, and the minute in which most of them were there.

    A cell is named by its lower edges. Latitude 90 belongs to the cell below it, and
    longitude 180 is -180. Aircraft are made distinct minute by minute, which combines
    before the shuffle, and then summed.
    """
    lat, lon = coerce_numeric("Lat"), coerce_numeric("Lon")
    rows = usable.select("ID", start_of(report_timestamp("Date", "Time"), "minute").alias("minute"), lat.alias("lat"), lon.alias("lon"))
    rows = rows.where("minute IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    cells = [F.least(F.floor("lat"), F.lit(89)).alias("cell_lat"), F.when(F.col("lon") == 180, -180).otherwise(F.floor("lon")).cast("long").alias("cell_lon")]
    seen = store(rows.select(*cells, "minute", F.to_date("minute").alias("day"), "ID").distinct())
    part = ["cell_lat", "cell_lon", "day"]
    minutes = seen.groupBy(*part, "minute").agg(F.count(F.lit(1)).alias("n"))
    # The earliest of equally full minutes: largest count, then smallest time.
    peaks = minutes.groupBy(*part).agg(F.min(F.struct((-F.col("n")).alias("n"), "minute")).alias("peak"))
    days = seen.select(*part, "ID").distinct().groupBy(*part).agg(F.count(F.lit(1)).alias("aircraft"))
    return days.join(peaks, part).select(*part, "aircraft", (-F.col("peak.n")).alias("peak"), F.col("peak.minute").alias("peak_minute"))


def receiver_outages(usable: DataFrame, files: DataFrame) -> DataFrame:
    """Unbroken stretches of clock hours in which a receiver has no report, within the hours that any receiver has some.

    The hour before and the hour after the whole span close the first and last stretch, also for receivers
    without any report. Only distinct hours are ordered, at most one row per receiver and hour.
    """
    hour = start_of(report_timestamp("Date", "Time"), "hour")
    heard = usable.select("src_file", hour.alias("hour")).where("hour IS NOT NULL").distinct()
    heard = reuse(heard.join(files.select("src_file", "receiver"), "src_file").select("receiver", "hour").distinct())
    first, last = heard.agg(F.min("hour"), F.max("hour")).first()
    edges = files.select("receiver").distinct().select("receiver", F.explode(F.array(*[F.lit(t).cast("timestamp_ntz") + F.expr(f"INTERVAL {h} HOUR") for t, h in ((first, -1), (last, 1))])).alias("hour"))
    following = F.lead("hour").over(Window.partitionBy("receiver").orderBy("hour"))
    gaps = heard.union(edges).withColumn("next", following).withColumn("hours", F.timestamp_diff("HOUR", F.col("hour"), F.col("next")) - 1)
    one = F.expr("INTERVAL 1 HOUR")
    return gaps.where("hours > 0").select("receiver", (F.col("hour") + one).alias("first_hour"), (F.col("next") - one).alias("last_hour"), "hours")


def receiver_coverage(usable: DataFrame, files: DataFrame, receivers: DataFrame) -> DataFrame:
    """Largest and exact median distance in metres between a receiver and the aircraft it heard, per day.

    Distances are straight lines at one height. A receiver's reports that agree in aircraft,
    instant and position count once. Receivers without a position give no rows.
    """
    lat, lon = coerce_numeric("Lat"), coerce_numeric("Lon")
    sites = receivers.select("receiver", F.struct(*[v.alias(c) for c, v in zip("xyz", ecef(lat, lon))]).alias("site")).where("site.x IS NOT NULL")
    rows = usable.select("src_file", "ID", report_timestamp("Date", "Time").alias("ts"), lat.alias("lat"), lon.alias("lon"))
    rows = rows.where("ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").join(files.select("src_file", "receiver"), "src_file")
    rows = rows.select("receiver", "ID", "ts", "lat", "lon").distinct().join(sites, "receiver")
    apart = F.sqrt(sum(F.pow(v - F.col(f"site.{c}"), F.lit(2)) for c, v in zip("xyz", ecef("lat", "lon"))))
    heard = store(rows.select(F.struct("receiver", F.to_date("ts").alias("day")).alias("at"), apart.alias("distance")))
    medians = exact_group_median(heard, "at", "distance", out="median_distance", chunk=1000.0)
    return heard.groupBy("at").agg(F.max("distance").alias("max_distance")).join(medians, "at").select("at.receiver", "at.day", "max_distance", "median_distance")
