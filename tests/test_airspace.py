"""Encounters between aircraft and the weather of blocks; all reports are built here."""

import datetime
import itertools
import math
import random

import pytest
from helpers import files_for, reports, track
from pyspark.sql import functions as F

from skytrace.config import FeatureConfig
from skytrace.functions.weather import weather
from skytrace.operators.coverage import airspace_load, receiver_coverage, receiver_outages
from skytrace.operators.encounters import close_encounters
from skytrace.operators.insights import compare_features
from skytrace.plans.features import FeatureRun
from skytrace.plans.weather import block_weather

START = datetime.datetime(2024, 5, 6, 23, 59, 0)


def usable(spark, rows):
    reps = reports(spark, rows)
    return FeatureRun(reps, files_for(spark, reps), None, FeatureConfig()).usable


def report(id_, second, lat, lon, altitude=30_000, **more):
    ts = START + datetime.timedelta(seconds=second)
    return {"ID": id_, "Date": ts.strftime("%Y-%m-%d"), "Time": ts.strftime("%H:%M:%S.%f"), "Lat": repr(lat), "Lon": repr(lon), "Altitude": str(altitude), **more}


def position(lat, lon):
    phi, lam = math.radians(lat), math.radians(lon)
    n = 6378137.0 / math.sqrt(1 - 6.69437999014e-3 * math.sin(phi) ** 2)
    return (n + 9144) * math.cos(phi) * math.cos(lam), (n + 9144) * math.cos(phi) * math.sin(lam), ((1 - 6.69437999014e-3) * n + 9144) * math.sin(phi)


def all_pairs(rows):
    """Every two reports compared."""
    out = {}
    for a, b in itertools.combinations(sorted(rows, key=lambda r: r["ID"]), 2):
        ta, tb = (datetime.datetime.fromisoformat(f"{r['Date']} {r['Time']}") for r in (a, b))
        apart = math.dist(*(position(float(r["Lat"]), float(r["Lon"])) for r in (a, b)))
        if a["ID"] != b["ID"] and abs(ta - tb).total_seconds() <= 5 and abs(float(a["Altitude"]) - float(b["Altitude"])) < 1000 and apart < 9260:
            key = a["ID"], b["ID"], min(ta, tb).date()
            first, last, least = out.get(key, (ta, tb, apart))
            out[key] = min(first, ta, tb), max(last, ta, tb), min(least, apart)
    return out


@pytest.mark.parametrize("lat, lon, width", [(89.95, 0.0, 180.0), (-89.99, 100.0, 180.0), (10.0, 180.0, 0.15), (50.0, 8.0, 0.2)])
def test_encounters_are_those_of_all_pairs(spark, lat, lon, width):
    rng = random.Random(int(lat))
    rows = [
        report(f"A{k % 9}", rng.randint(0, 1200) / 10, lat + rng.uniform(-0.05, 0.0499 if lat > 89 else 0.0099), (lon + rng.uniform(-width, width) + 180) % 360 - 180, rng.randint(300, 320) * 100)
        for k in range(250)
    ]
    want = all_pairs(rows)
    assert len(want) > 20 and len({day for _, _, day in want}) == 2
    got = {(r.id_a, r.id_b, r.date): (r.first_ts, r.last_ts, r.min_distance) for r in close_encounters(usable(spark, rows + rows[:50])).collect()}
    assert got.keys() == want.keys()
    for key, (first, last, apart) in want.items():
        assert got[key][:2] == (first, last) and got[key][2] == pytest.approx(apart, abs=1e-3)


def test_limits_of_an_encounter(spark):
    rows = [report("A", 0, 1.0, 1.0), report("B", 5, 1.0, 1.0), report("C", 5.1, 1.0, 1.0), report("D", 0, 1.0, 1.0, 31_000), report("E", 0, None, 1.0), report("F", 0, 1.0, 1.0, "junk")]
    got = [(r.id_a, r.id_b) for r in close_encounters(usable(spark, rows)).orderBy("id_a", "id_b").collect()]
    assert got == [("A", "B"), ("B", "C")]


def test_a_crowded_cell_is_split(spark):
    rows = spark.range(6_000).selectExpr("'f1.csv' AS src_file", "id AS line_no", "CAST(id % 3000 AS string) AS ID", "'2024-05-06' AS Date", "IF(id < 3000, '10:00:00', concat('1', id % 10, ':', 10 + id % 50, ':00')) AS Time", "CAST(id DIV 2 * 2000 AS string) AS Altitude", "IF(id < 3000, '50.0', CAST(id / 100 AS string)) AS Lat", "'8.0' AS Lon")
    names = ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold", "adaptive.advisoryPartitionSizeInBytes", "adaptive.skewJoin.skewedPartitionThresholdInBytes", "adaptive.skewJoin.skewedPartitionFactor", "shuffle.partitions", "adaptive.coalescePartitions.enabled", "files.maxPartitionBytes")
    before = {f"spark.sql.{n}": spark.conf.get(f"spark.sql.{n}") for n in names}
    try:
        for name, value in zip(before, ("-1", "-1", "20000", "20000", "1.5", "20", "false", "10000")):
            spark.conf.set(name, value)
        found = close_encounters(rows)
        assert len(found.collect()) == 1_500
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


METARS = {
    "KJFK 061151Z 18012G20KT 10SM BKN250 OVC030CB 22/M03 A2992 RMK A3001": (180, 12, 10.0, 3000, 22, -3, 29.92),
    "kjfk vrb03kt 1 1/2sm few010 m01/m10 a3010": (None, 3, 1.5, None, -1, -10, 30.10),
    "270105KT 3/4SM BKN008TCU": (270, 105, 0.75, 800, None, None, None),
    "12 1/4SM 5SM": (None, None, 0.25, None, None, None, None),
    "2 5SM 1/2SM": (None, None, 5.0, None, None, None, None),
    "1/0SM": (None,) * 7,
    "18012KTS X18012KT 1812KT P6SM 100SM BKN25 BKN250X 22/3 A299 A29921": (None,) * 7,
    "rmk 18012KT 10SM": (None,) * 7,
    "18012G5KT\t19013G105KT\n12/11 13/12": (190, 13, None, None, 12, 11, None),
    "UNKNOWN": (None,) * 7,
    "": (None,) * 7,
    None: (None,) * 7,
}


def test_weather_groups(spark):
    frame = spark.createDataFrame([(m,) for m in METARS], "m string")
    got = {r.m: tuple(r)[1:] for r in frame.select("m", *[v.alias(k) for k, v in weather(F.col("m")).items()]).collect()}
    assert got == METARS


def test_weather_of_a_block_is_that_of_its_first_report(spark):
    metars = [None, "18001KT", "18002KT", "18003KT", "NA", "18005KT", "18006KT"]
    rows = track("A", [f"10:00:0{6 - k}" for k in range(7)], Metar=metars) + track("B", ["10:00:00", "10:00:01"], Metar=[None, "NA"])
    for r in rows[7:]:
        r["src_file"] = "f2.csv"
    reps = reports(spark, rows)
    got = block_weather(reps.union(reps.limit(0)), files_for(spark, reps), FeatureConfig(min_rows=1, sample_size=3)).collect()
    # In time order the texts are those of seconds 0 to 6; the one without a text gets its track's first.
    assert sorted((r.ID, r.sample_index, r.wind_speed) for r in got) == [("A", 0, 6), ("A", 1, 3), ("B", 0, None)]


def test_load_of_cells_at_the_edges(spark):
    places = [("A", 0, 90.0, 180.0), ("B", 1, 89.5, -180.0), ("C", 70, 89.1, -179.5), ("A", 80, 89.0, -179.1), ("A", 0, -0.5, 0.5), ("A", 0, 90.5, 0.5)]
    got = [(r.cell_lat, r.cell_lon, r.day.day, r.aircraft, r.peak, r.peak_minute) for r in airspace_load(usable(spark, [report(*p) for p in places])).orderBy("cell_lat", "day").collect()]
    minute = datetime.timedelta(minutes=1)
    assert got == [(-1, 0, 6, 1, 1, START), (89, -180, 6, 2, 2, START), (89, -180, 7, 2, 2, START + minute)]


def test_outages_and_reach_of_receivers(spark):
    rows = [report("A", h * 3600, 0.0, lon, src_file=f"{r}.csv") for r, h, lon in (("one", 0, 0.0), ("one", 0, 0.0), ("one", 3, 1.0), ("one", 3.1, 3.0), ("two", 2, 0.0))]
    reps = reports(spark, rows)
    files = files_for(spark, reps, extra=[("three.csv", "three", None, 0, START)]).withColumn("receiver", F.split("src_file", "[.]")[0])
    run = FeatureRun(reps, files, None, FeatureConfig())
    hour = lambda ts: round((ts - START.replace(minute=0)).total_seconds() / 3600)
    got = [(r.receiver, hour(r.first_hour), hour(r.last_hour), r.hours) for r in receiver_outages(run.usable, files).orderBy("receiver", "first_hour").collect()]
    assert got == [("one", 1, 2, 2), ("three", 0, 4, 5), ("two", 0, 1, 2), ("two", 3, 4, 2)]
    assert receiver_outages(run.usable.limit(0), files).count() == 0
    sites = spark.createDataFrame([("one", "0", "0"), ("two", "junk", "0"), ("four", "1", "1")], "receiver string, Lat string, Lon string")
    far = [math.dist(position(0, 0), position(0, lon)) for lon in (1, 3)]
    got = [(r.receiver, r.day.day, r.max_distance, r.median_distance) for r in receiver_coverage(run.usable, files, sites).orderBy("day").collect()]
    assert got == [("one", 6, 0.0, 0.0), ("one", 7, pytest.approx(far[1]), pytest.approx(sum(far) / 2))]


def test_features_of_two_runs(spark):
    kind = "ID string, sample_index long, duration double, mean_speed double, mean_changeofheading double, distance double"
    one = spark.createDataFrame([("A", 0, 1.0, 5.0, None, None), ("A", 0, 1.0, 5.0, None, None), ("A", 1, 2.0, 5.0, 1.0, 1.0)], kind)
    other = spark.createDataFrame([("A", 0, 1.0 + 1e-7, 7.0, None, 3.0), ("B", 0, 1.0, 1.0, 1.0, 1.0), ("C", 0, 1.0, 1.0, 1.0, 1.0)], kind)
    got = {r.feature: tuple(r)[1:] for r in compare_features(one, other).collect()}
    assert got["duration"] == (1, 1, 2, 0, 0, 0.0, 0.0) and got["mean_speed"] == (1, 1, 2, 0, 1, 2.0, 2.0)
    assert got["mean_changeofheading"] == (1, 1, 2, 0, 0, None, None) and got["distance"] == (1, 1, 2, 1, 0, None, None)
    assert {tuple(r)[1:] for r in compare_features(one.limit(0), other.limit(0)).collect()} == {(0, 0, 0, 0, 0, None, None)}
