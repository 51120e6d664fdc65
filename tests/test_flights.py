"""Undated tracks, flight legs, registry changes, clock changes and plans; all rows are built here."""

import datetime

import pytest
from helpers import files_for, reports, seconds, track
from pyspark.sql import functions as F

from skytrace.config import FeatureConfig
from skytrace.functions.numbers import coerce_numeric
from skytrace.functions.times import report_timestamp, time_only_timestamp, utc_naive
from skytrace.operators.blocks import assign_blocks
from skytrace.operators.registry_history import registry_changes
from skytrace.operators.validation import quarantined_reports
from skytrace.plans.features import FeatureRun


def run_of(spark, rows, header=None, **cfg):
    reps = reports(spark, rows)
    files = files_for(spark, reps, **({"header": header} if header else {}))
    return FeatureRun(reps, files, None, FeatureConfig(**{"min_rows": 1, "sample_size": 3, **cfg}))


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_order_and_landing_time_ignore_the_session_zone(spark, new_york):
    # On this day New York's clocks jump from 02:00 to 03:00.
    rows = [{"ID": "A", "Date": "2024-03-10", "Time": t} for t in ("03:05:00", "02:10:00", "01:59:00")]
    got = [(r.pos, r.Time) for r in run_of(spark, rows).clean.orderBy("pos").collect()]
    assert got == [(0, "01:59:00"), (1, "02:10:00"), (2, "03:05:00")]
    instant = spark.range(1).select(utc_naive(F.timestamp_seconds(F.lit(1_710_054_600))).cast("string").alias("t")).first().t
    assert instant == "2024-03-10 07:10:00"


def test_texts_match_to_their_very_end(spark):
    df = spark.createDataFrame([("12\n", "10:00:00\r", "2024-05-06\n")], "n string, t string, d string")
    got = df.select(coerce_numeric("n"), report_timestamp(F.lit("2024-05-06"), "t"), report_timestamp("d", F.lit("10:00:00"))).first()
    assert tuple(got) == (None, None, None)


def test_time_only_timestamps(spark):
    df = spark.createDataFrame([(0, "10:00:00"), (1, "2024-05-07 11:00:00.5"), (2, "25:00:00"), (3, None)], "k int, t string")
    got = [r.ts for r in df.select("k", time_only_timestamp("t", F.lit("2024-05-06").cast("date")).alias("ts")).orderBy("k").collect()]
    assert got == [datetime.datetime(2024, 5, 6, 10), datetime.datetime(2024, 5, 7, 11, 0, 0, 500_000), None, None]


def test_undated_tracks_only_on_request(spark):
    rows = track("A", ["10:00:04", "10:00:00", "junk", "10:00:02"], Speed=["4", "0", "9", "2"])
    for r in rows:
        r["Date"] = None
    assert run_of(spark, rows, "ID,Time,Speed").result.count() == 0
    block = run_of(spark, rows, "ID,Time,Speed", undated_tracks=True).result.first()
    assert (block.entry_time.time(), block.duration, block.mean_speed) == (datetime.time(10), 4.0, 2.0)
    assert run_of(spark, rows, "ID,Speed", undated_tracks=True).result.count() == 0


def test_bridged_distance_skips_points_without_position(spark):
    points = [(0, 0.0, 0.0), (1, None, None), (2, 3.0, 4.0), (3, 9.0, 9.0)]
    place = lambda p: (p[0], (p[1], p[2]))
    rows = [(p, x, y, (p - 1, (None, *points[p - 1][1:])) if p else None, place(next((q for q in points[:p][::-1] if q[1] is not None), (0, None, None))) if p else None) for p, x, y in points]
    kind = "pos long, X double, Y double, _prev_row struct<i:long,v:struct<Heading:double,X:double,Y:double>>, _prev_xy struct<i:long,v:struct<X:double,Y:double>>"
    got = {r.pos: (r.step, r.bridge_step) for r in assign_blocks(spark.createDataFrame(rows, kind), 3).collect()}
    assert got == {0: (None, None), 1: (None, None), 2: (None, 5.0), 3: (None, None)}


def test_gap_fill_splits_a_track_by_file(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    plans = []
    write = FeatureRun.__module__ and __import__("skytrace.operators.ordered", fromlist=["store"])
    real = write.store
    try:
        write.store = lambda df, keep=None: plans.append(df._jdf.queryExecution().executedPlan().toString()) or real(df, keep)
        run_of(spark, track("A", seconds(6), Speed=["1"] * 6)).filled
    finally:
        write.store = real
        for k, v in old.items():
            spark.conf.set(k, v)
    above_join = plans[0][: plans[0].index("SortMergeJoin")]
    assert "Window" in above_join and "hashpartitioning(ID" in above_join and "src_file" in above_join.split("hashpartitioning(ID")[1].split(")")[0]


def test_quarantine_keeps_rows_of_unlisted_files(spark):
    reps = reports(spark, [{"ID": "1", "src_file": f} for f in ("ok.csv", "bad.csv", "unlisted.csv")])
    status = spark.createDataFrame([("ok.csv", "ok"), ("bad.csv", "malformed")], "src_file string, status string")
    assert {r.src_file: r.status for r in quarantined_reports(reps, status).collect()} == {"bad.csv": "malformed", "unlisted.csv": None}


def test_registry_changes(spark):
    d = [datetime.date(2024, m, 1) for m in (2, 3, 4, 5)]
    rows = [
        (d[0], " n1", "abc", "B738"), (d[1], "N1\t", "ABC ", "b738"), (d[3], "N1", "ABD", "B738"),
        (d[0], "N2", "A", None), (d[1], "n2", "A", "L1P"), (d[1], "N2", "B", ""), (d[2], None, "X", "X"), (d[2], " ", "X", "X"),
    ]
    got = sorted(map(tuple, registry_changes(spark.createDataFrame(rows, "snapshot_date date, registration string, icao24 string, icaoaircrafttype string")).collect()))
    assert got == [
        ("N1", d[3], d[1], ["ABC"], ["ABD"], ["B738"], ["B738"]),
        ("N2", d[1], d[0], ["A"], ["A", "B"], [], ["L1P"]),
    ]
