"""Queries over the test tables against reference SQL run by DuckDB."""

import os

import duckdb
import pandas as pd
import pytest

from skytrace import catalog as C
from skytrace.operators import feed_sql as FQ
from skytrace.plans import features_sql as Q

CASES = {
    "flight_features": Q.FLIGHT_FEATURES_SQL,
    "flight_features_no_registry": Q.FLIGHT_FEATURES_NO_REGISTRY_SQL,
    "flight_features_lenient": Q.FLIGHT_FEATURES_LENIENT_SQL,
    "run_summary": Q.RUN_SUMMARY_SQL,
    "file_validation": Q.FILE_VALIDATION_SQL,
    "quarantined_reports": FQ.QUARANTINED_REPORTS_SQL,
    "flight_legs": FQ.FLIGHT_LEGS_SQL,
    "flight_phases": FQ.FLIGHT_PHASES_SQL,
    "resampled_flights": FQ.RESAMPLED_FLIGHTS_SQL,
    "airspace_load": FQ.AIRSPACE_LOAD_SQL,
    "receiver_outages": FQ.RECEIVER_OUTAGES_SQL,
    "receiver_coverage": FQ.RECEIVER_COVERAGE_SQL,
    "close_encounters": FQ.CLOSE_ENCOUNTERS_SQL,
    "block_weather": Q.BLOCK_WEATHER_SQL,
    "compare_feature_modes": Q.COMPARE_FEATURE_MODES_SQL,
    "numeric_coercion": FQ.NUMERIC_COERCION_SQL,
    "report_timestamps": FQ.REPORT_TIMESTAMPS_SQL,
    "dedup_reports_dated": Q.DEDUP_REPORTS_DATED_SQL,
    "track_eligibility": Q.TRACK_ELIGIBILITY_SQL,
    "clean_tracks": Q.CLEAN_TRACKS_SQL,
    "block_endpoints": Q.BLOCK_ENDPOINTS_SQL,
    "multi_size_block_features": Q.MULTI_SIZE_BLOCK_FEATURES_SQL,
    "type_codes": Q.TYPE_CODES_SQL,
    "registry_duplicates": FQ.REGISTRY_DUPLICATES_SQL,
    "feed_quality": FQ.FEED_QUALITY_SQL,
    "late_files": FQ.LATE_FILES_SQL,
    "duplicate_files": FQ.DUPLICATE_FILES_SQL,
    "receiver_overlap": FQ.RECEIVER_OVERLAP_SQL,
    "daily_traffic": FQ.DAILY_TRAFFIC_SQL,
    "tail_changes": FQ.TAIL_CHANGES_SQL,
    "normalized_tails": FQ.NORMALIZED_TAILS_SQL,
    "position_jumps": Q.POSITION_JUMPS_SQL,
    "track_summary": Q.TRACK_SUMMARY_SQL,
    "track_gaps": Q.TRACK_GAPS_SQL,
    "tracks_without_position": Q.TRACKS_WITHOUT_POSITION_SQL,
    "type_feature_stats": Q.TYPE_FEATURE_STATS_SQL,
    "ambiguous_type_blocks": Q.AMBIGUOUS_TYPE_BLOCKS_SQL,
    "unmatched_tails": Q.UNMATCHED_TAILS_SQL,
    "attach_group_median": Q.ATTACH_GROUP_MEDIAN_SQL,
    "heading_deltas": Q.HEADING_DELTAS_SQL,
    "step_distances": Q.STEP_DISTANCES_SQL,
    "block_distance_skip_missing": Q.BLOCK_DISTANCE_SKIP_MISSING_SQL,
    "gap_fill_ffill": Q.GAP_FILL_FFILL_SQL,
    "load_registry": FQ.LOAD_REGISTRY_SQL,
    "ecef_positions": FQ.ECEF_POSITIONS_SQL,
}


def frames_equal(a: pd.DataFrame, b: pd.DataFrame) -> None:
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    for df in (a, b):
        for c in df.columns:
            if str(df[c].dtype).startswith("datetime"):
                df[c] = df[c].astype("datetime64[us]")

    def order(df):
        key = df.copy()
        for c in key.columns:
            if pd.api.types.is_float_dtype(key[c]):
                key[c] = key[c].round(4)
        return df.loc[key.astype(str).sort_values(list(key.columns)).index].reset_index(drop=True)

    a, b = order(a), order(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x, y = x.astype(float), y.astype(float)
            same = (x.isna() & y.isna()) | ((x - y).abs() <= 1e-6 * (1 + y.abs()))
        else:
            same = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        assert same.all(), f"column {c} differs"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("position_reports", "feed_files", "aircraft_registry", "receivers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    got = getattr(C, name)(spark, folder).toPandas()
    want = duck.execute(CASES[name]).df()
    frames_equal(got, want)


def test_approximate_estimates_stay_in_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r.day: r.aircraft for r in C.daily_traffic(spark, folder).collect()}
    for r in C.approx_daily_aircraft(spark, folder).collect():
        assert abs(r.aircraft_est - exact[r.day]) <= 0.05 * exact[r.day]
    run = C.feature_run(spark, folder)
    durations = {}
    for r in run.features.select("ID", "duration").collect():
        durations.setdefault(r.ID, []).append(r.duration)
    for r in C.approx_duration_quantiles(spark, folder).collect():
        values = sorted(durations[r.ID])
        n = len(values)
        assert r.blocks == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_speed_quartiles_stay_in_rank_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    speeds = {}
    for r in C.flight_features(spark, folder).select("icaoaircrafttype", "mean_speed").collect():
        speeds.setdefault(r.icaoaircrafttype, []).append(r.mean_speed)
    for r in C.approx_speed_quantiles_by_type(spark, folder).collect():
        values = sorted(speeds[r.icaoaircrafttype])
        n = len(values)
        assert r.blocks == n
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
