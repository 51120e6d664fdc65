"""Physical plans: pruning, pushdown and no Python evaluation in the feature chain."""

import os

from skytrace import catalog as C


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_position_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(C.ecef_positions(spark, os.path.join(data_dir, "sf0.001")))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "Lat" in schema and "Lon" in schema and "Metar" not in schema and "Speed" not in schema


def test_feature_chain_stays_in_the_jvm(spark, data_dir):
    plan = plan_of(C.flight_features(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_usable_rows_filter_is_pushed_to_the_scan(spark, data_dir):
    run = C.feature_run(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(run.usable)
    assert "PushedFilters: [IsNotNull(ID)" in plan
    assert "BroadcastHashJoin" in plan


def test_reports_move_once_until_they_are_clean_points(spark, data_dir):
    plan = plan_of(C.feature_run(spark, os.path.join(data_dir, "sf0.001")).clean_with_neighbours)
    assert plan.count("Exchange hashpartitioning") == 1


def test_weather_texts_travel_with_their_reports(spark, data_dir):
    plan = plan_of(C.block_weather(spark, os.path.join(data_dir, "sf0.001")))
    assert "LeftOuter" not in plan and "SortMergeJoin" not in plan


def test_run_summary_cleans_reports_once(spark, data_dir, monkeypatch):
    from skytrace.plans import features

    def twice(*_):
        raise AssertionError("repeats are dropped a second time")

    monkeypatch.setattr(features, "dedup_reports", twice)
    assert C.run_summary(spark, os.path.join(data_dir, "sf0.001")).first().processed_aircraft > 0


def test_track_overviews_clean_reports_once(spark, data_dir):
    for job in (C.track_summary, C.tracks_without_position):
        assert "Window" not in plan_of(job(spark, os.path.join(data_dir, "sf0.001")))  # only the written blocks are read
