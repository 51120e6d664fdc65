"""Pairs of aircraft that came too close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import ecef
from skytrace.functions.numbers import coerce_numeric
from skytrace.functions.times import report_timestamp
from skytrace.session import store

#: Size of a cell, in multiples of the distance and the time within which reports are close. Larger cells
#: make fewer copies of the reports, smaller ones compare fewer pairs.
CELL = 3


def _microseconds(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def close_encounters(usable: DataFrame, metres: float = 9260, feet: float = 1000, seconds: float = 5) -> DataFrame:
    """One row per pair of aircraft and day with reports closer than ``metres`` and ``feet`` within ``seconds``.

    Space and time are cut into cells, and reports are only compared within one. The cells
    lie in Earth-centred coordinates, which have no edge at a pole or the 180th meridian, and
    in a time that runs on at midnight. Near a cell's upper side a report also joins
    the next cell, so two close reports always share the cell that the upper one of them lies
    in. Adaptive execution splits a crowded cell.

    Repeated reports count once. Pairs are in code point order; the day is that of the
    earlier report; distances are straight lines at one height.
    """
    lat, lon, altitude = (coerce_numeric(c) for c in ("Lat", "Lon", "Altitude"))
    rows = usable.select("ID", report_timestamp("Date", "Time").alias("ts"), altitude.alias("altitude"), lat.alias("lat"), lon.alias("lon"))
    rows = rows.where("ts IS NOT NULL AND altitude IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").distinct()
    x, y, z = ecef("lat", "lon")
    placed = store(rows.select("ID", "ts", "altitude", x.alias("x"), y.alias("y"), z.alias("z"), _microseconds("ts").alias("t")))
    # A metre and a microsecond more than needed, for rounding.
    reaches = {"x": metres + 1, "y": metres + 1, "z": metres + 1, "t": seconds * 1e6 + 1}
    for c, reach in reaches.items():
        first, last = F.floor(F.col(c) / (CELL * reach)), F.floor((F.col(c) + reach) / (CELL * reach))
        placed = placed.withColumn(f"cell_{c}", F.explode(F.sequence(first, last)))
    cells = [f"cell_{c}" for c in reaches]
    a, b = placed.alias("a"), placed.alias("b")
    apart = F.sqrt(sum(F.pow(F.col(f"a.{c}") - F.col(f"b.{c}"), F.lit(2)) for c in "xyz"))
    close = (F.abs(F.col("a.t") - F.col("b.t")) <= seconds * 1e6) & (F.abs(F.col("a.altitude") - F.col("b.altitude")) < feet) & (apart < metres)
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in cells]
    pairs = a.join(b, [*same_cell, F.col("a.ID") < F.col("b.ID"), close]).select(
        F.col("a.ID").alias("id_a"), F.col("b.ID").alias("id_b"), F.least("a.ts", "b.ts").alias("first"), F.greatest("a.ts", "b.ts").alias("last"), apart.alias("distance")
    )
    # A pair that meets in several cells changes no minimum or maximum.
    return pairs.groupBy("id_a", "id_b", F.to_date("first").alias("date")).agg(F.min("first").alias("first_ts"), F.max("last").alias("last_ts"), F.min("distance").alias("min_distance"))
