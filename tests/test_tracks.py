"""Hand-worked cases of the feature chain, each on a few rows built here."""

import math

from helpers import files_for, reports, seconds, track
from skytrace.config import FeatureConfig
from skytrace.operators import enrich as E
from skytrace.operators import insights as I
from skytrace.operators import outliers as O
from skytrace.plans.features import FeatureRun


def run_of(spark, rows, registry=None, extra_files=(), **cfg):
    reps = reports(spark, rows)
    files = files_for(spark, reps, extra=extra_files)
    config = FeatureConfig(**{"min_rows": 1, "sample_size": 100, **cfg})
    return FeatureRun(reps, files, registry, config)


def by_pos(df, col):
    return [r[col] for r in df.orderBy("ID", "pos").collect()]


def test_dedup_ignores_date_and_keeps_first_arrival(spark):
    rows = [
        {"ID": "A", "Date": "2024-01-01", "Time": "10:00:00"},
        {"ID": "A", "Date": "2024-01-02", "Time": "10:00:00"},
        {"ID": "B", "Date": "2024-01-01", "Time": "10:00:00"},
        {"ID": "A", "Date": "2024-01-01", "Time": "NA"},
        {"ID": "A", "Date": "2024-01-01", "Time": None},
        {"ID": "", "Date": "2024-01-01", "Time": "10:00:00"},
        {"ID": "A", "Date": "2024-01-01", "Time": "10:00:00.000"},
    ]
    run = run_of(spark, rows)
    kept = sorted((r.ID, r.line_no) for r in run.deduped.collect())
    assert kept == [("A", 2), ("A", 5), ("A", 8), ("B", 4)]
    dated = run_of(spark, rows, dedup_on_date=True).deduped
    assert sorted(r.line_no for r in dated.where("ID = 'A'").collect()) == [2, 3, 5, 8]


def test_gate_counts_after_dedup(spark):
    rows = track("A", ["10:00:00", "10:00:01", "10:00:02"]) + track("B", ["10:00:00", "10:00:00", "10:00:01"])
    facts = {r.ID: r for r in run_of(spark, rows, min_rows=3).facts.collect()}
    assert facts["A"].eligible and facts["A"].kept_rows == 3
    assert not facts["B"].eligible and facts["B"].raw_rows == 3 and facts["B"].kept_rows == 2


def test_gate_needs_date_and_time_columns(spark):
    reps = reports(spark, track("A", seconds(3)))
    files = files_for(spark, reps, header="ID,Time,Speed")
    run = FeatureRun(reps, files, None, FeatureConfig(min_rows=1))
    f = run.facts.first()
    assert f.has_time and not f.has_date and not f.eligible


def test_linear_fill_over_arrival(spark):
    rows = track("A", seconds(6), Speed=[None, "10", "bad", None, "40", None])
    assert by_pos(run_of(spark, rows).clean, "Speed") == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]
    assert by_pos(run_of(spark, rows, fill="ffill").clean, "Speed") == [10.0, 10.0, 10.0, 10.0, 40.0, 40.0]


def test_fill_runs_before_time_sort(spark):
    rows = track("A", ["10:00:00", "10:00:30", "10:00:10"], Speed=["0", None, "100"])
    assert by_pos(run_of(spark, rows).clean, "Speed") == [0.0, 100.0, 50.0]


def test_heading_filled_as_plain_number(spark):
    rows = track("A", seconds(3), Heading=["350", None, "10"])
    assert by_pos(run_of(spark, rows).clean, "Heading") == [350.0, 180.0, 10.0]


def test_fill_across_many_files(spark):
    # One track spread over several report files: gaps span file boundaries.
    rows = []
    speeds = ["0", None, None, None, None, None, None, "70", None, None]
    for i, s in enumerate(speeds):
        rows.append({"src_file": f"f{i // 3}.csv", "ID": "A", "Date": "2024-05-06", "Time": seconds(10)[i], "Speed": s})
    assert by_pos(run_of(spark, rows).clean, "Speed") == [0.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 70.0, 70.0]


def test_text_takes_track_first_value(spark):
    rows = track("A", seconds(5), Tail=[None, "N1", "NA", "N2", None])
    rows += track("B", seconds(2), Tail=[None, None])
    got = run_of(spark, rows).clean.orderBy("ID", "pos").collect()
    assert [r.Tail for r in got] == ["N1", "N1", "N1", "N2", "N1", "UNKNOWN", "UNKNOWN"]
    assert {r.Metar for r in got} == {"UNKNOWN"}


def test_unreadable_time_sorts_last_and_zero_duration(spark):
    rows = track("A", ["10:00:00", "junk", "10:00:10"])
    f = run_of(spark, rows).features.first()
    assert str(f.entry_time) == "2024-05-06 10:00:00" and f.exit_time is None and f.duration == 0.0
    lenient = run_of(spark, rows, undated_duration="null").features.first()
    assert lenient.duration is None


def test_fractional_duration(spark):
    f = run_of(spark, track("A", ["10:00:00", "10:00:01.5"])).features.first()
    assert f.duration == 1.5


def test_blocks_drop_single_row_tail(spark):
    seven = run_of(spark, track("A", seconds(7)), sample_size=3).features
    eight = run_of(spark, track("A", seconds(8)), sample_size=3).features
    assert sorted(r.sample_index for r in seven.collect()) == [0, 1]
    assert sorted(r.sample_index for r in eight.collect()) == [0, 1, 2]


def test_heading_change(spark):
    a = run_of(spark, track("A", seconds(3), Heading=["350", "10", "350"])).features.first()
    b = run_of(spark, track("A", seconds(2), Heading=["0", "180"])).features.first()
    c = run_of(spark, track("A", seconds(3), Heading=["350", None, "10"])).features.first()
    assert (a.mean_changeofheading, b.mean_changeofheading, c.mean_changeofheading) == (20.0, 180.0, 170.0)


def test_distance(spark):
    rows = track("A", seconds(3), Lat=["0", "0", "0"], Lon=["0", "0.01", "0.02"])
    assert math.isclose(run_of(spark, rows).features.first().distance, 2229.582, abs_tol=1e-3)
    north = track("A", seconds(2), Lat=["0", "0.01"], Lon=["0", "0"])
    assert math.isclose(run_of(spark, north).features.first().distance, 0.097, abs_tol=1e-3)


def test_missing_columns_give_placeholders(spark):
    f = run_of(spark, track("A", seconds(3))).features.first()
    assert (f.mean_speed, f.mean_changeofheading, f.distance, f.Tail) == (0.0, 0.0, None, "UNKNOWN")
    bridged = run_of(spark, track("A", seconds(3)), distance="bridge").features.first()
    assert bridged.distance == 0.0


def test_outlier_filter_is_inclusive(spark):
    feats = spark.createDataFrame([("A", i, float(d)) for i, d in enumerate([10, 10, 10, 15, 16])] +
                                  [("B", i, float(d)) for i, d in enumerate([0, 0, 5])] +
                                  [("C", i, float(d)) for i, d in enumerate([1, 2, 10, 20])],
                                  "ID string, sample_index bigint, duration double")
    kept = {(r.ID, r.sample_index) for r in O.filter_outliers(feats, 1.5).collect()}
    assert kept == {("A", 0), ("A", 1), ("A", 2), ("A", 3), ("B", 0), ("B", 1), ("C", 0), ("C", 1)}
    med = {r.ID: r.median_duration for r in O.median_duration(feats).collect()}
    assert med == {"A": 10.0, "B": 0.0, "C": 6.0}


def test_registry_fan_out_shifts_median(spark):
    feats = spark.createDataFrame(
        [("A", " n1 ", 0, 10.0), ("A", "n2", 1, 40.0)], "ID string, Tail string, sample_index bigint, duration double"
    )
    reg_twice = spark.createDataFrame([("N1", "a", "L2J"), ("N2", "b", "L1P"), ("N2", "c", "L1P")],
                                      "registration string, icao24 string, icaoaircrafttype string")
    twice = O.attach_group_median(E.enrich_registry(feats, reg_twice))
    assert {r.median_duration for r in twice.collect()} == {40.0}
    assert twice.count() == 3
    reg_once = reg_twice.where("icao24 <> 'c'")
    once = O.filter_outliers(E.enrich_registry(feats, reg_once), 1.5).collect()
    assert [(r.Tail, r.duration) for r in once] == [("N1", 10.0)]


def test_type_codes_and_unknowns(spark):
    feats = spark.createDataFrame([("A", f"t{i}", i, 1.0) for i in range(4)],
                                  "ID string, Tail string, sample_index bigint, duration double")
    reg = spark.createDataFrame([("T0", "L2J"), ("T1", None), ("T2", "L1P"), ("T3", "L2J"), (None, "ZZZ")],
                                "registration string, icaoaircrafttype string")
    got = E.enrich_registry(feats, reg).orderBy("sample_index").collect()
    assert [r.icaoaircrafttype for r in got] == ["L2J", "UNKNOWN", "L1P", "L2J"]
    assert [r.type_code for r in got] == [1, 2, 3, 1]
    assert [r.icao24 for r in got] == ["UNKNOWN"] * 4


def test_without_registry(spark):
    run = run_of(spark, track("A", seconds(3), Tail=[" n1 ", " n1 ", " n1 "]))
    r = E.enrich_without_registry(run.features).first()
    assert (r.Tail, r.icao24, r.icaoaircrafttype, r.type_code) == (" n1 ", "UNKNOWN", "UNKNOWN", 1)


def test_bad_files_are_skipped(spark):
    import datetime

    rows = track("A", seconds(3)) + [{"src_file": "long.csv", "ID": "A", "Date": "2024-05-06", "Time": "11:00:00",
                                       "overflow": "x"},
                                      {"src_file": "long.csv", "ID": "A", "Date": "2024-05-06", "Time": "11:00:01"}]
    reps = reports(spark, rows)
    t = datetime.datetime(2024, 5, 6, 12)
    files = files_for(spark, reps, extra=[("empty.csv", "rx", None, 0, t), ("noid.csv", "rx", "Date,Time", 10, t)])
    run = FeatureRun(reps, files, None, FeatureConfig(min_rows=1))
    status = {r.src_file: r.status for r in run.status.collect()}
    assert status == {"f1.csv": "ok", "long.csv": "malformed", "empty.csv": "empty", "noid.csv": "no_id"}
    assert run.usable.select("src_file").distinct().collect()[0].src_file == "f1.csv"


def test_empty_input_gives_typed_empty_result(spark):
    reps = reports(spark, [])
    files = spark.createDataFrame([], "src_file string, receiver string, header string, size_bytes bigint, landed_at timestamp_ntz")
    run = FeatureRun(reps, files, None, FeatureConfig())
    assert run.result.count() == 0
    assert run.result.columns[:3] == ["ID", "Tail", "sample_index"]


def test_results_do_not_depend_on_partitioning(spark):
    rows = []
    for k in range(3):
        rows += track(f"T{k}", seconds(250, start=k), Speed=[str(i % 7) if i % 5 else None for i in range(250)],
                      Lat=[str(40 + i / 1000) for i in range(250)], Lon=["-80"] * 250, Heading=[str(i * 7 % 360) for i in range(250)])
    base = run_of(spark, rows, sample_size=50).result
    spread = reports(spark, rows).repartition(7)
    other = FeatureRun(spread, files_for(spark, spread), None, FeatureConfig(min_rows=1, sample_size=50)).result
    a = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in base.collect())
    b = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in other.collect())
    assert a == b and len(a) == 15
    assert all(0 <= r.mean_changeofheading <= 180 for r in base.collect())


def test_long_and_short_tracks_are_cleaned_alike(spark):
    # Made-up tracks with gaps, repeats, missing times and reports in three files.
    rows = []
    for k, n in (("a", 40), ("b", 90)):
        times = [None if i % 17 == 5 else t for i, t in enumerate(reversed(seconds(n)))]
        some = [None if i % 5 < 2 else str(i * 1.5) for i in range(n)]
        rows += track(k, times, Speed=some, Heading=some[::-1], Lat=some, Lon=[None] * n, Tail=[None, "T1"] * (n // 2))
        rows += track(k, times[:7], Speed=["1"] * 7)
    reps = reports(spark, [{**r, "src_file": f"f{i % 3}.csv"} for i, r in enumerate(rows)])
    files = files_for(spark, reps)
    for config in (FeatureConfig(min_rows=30), FeatureConfig(min_rows=30, fill="ffill", dedup_on_date=True)):
        found = []
        for most in (1_000, 60, 0):
            points = FeatureRun(reps, files, None, config.with_(whole_rows=most)).clean_with_neighbours
            found.append(sorted(map(repr, points.collect())))
        assert len(found[0]) > 100 and found[0] == found[1] == found[2]


def test_track_summary_counts_over_blocks(spark):
    rows = track("1", ["23:59:58", "23:59:59", "00:00:01", "junk", "00:00:02"], Speed=["1", "2", "3", "4", "10"])
    for r in rows[2:]:
        r["Date"] = "2024-05-08"
    reps = reports(spark, rows + track("2", ["junk"]))
    run = FeatureRun(reps, files_for(spark, reps), None, FeatureConfig(min_rows=1, sample_size=2))
    run.more_stats = I.point_stats()
    got = {r.ID: (r.reports, r.null_ts, r.days, r.blocks, r.avg_speed) for r in I.track_summary(run.block_stats, run.features).collect()}
    assert got == {"1": (5, 1, 2, 2, 4.0), "2": (1, 1, 0, 0, None)}
    assert {r.ID: (r.missing, r.reports) for r in I.tracks_without_position(run.block_stats, run.features).collect()} == {"1": ("both", 5), "2": ("both", 1)}
