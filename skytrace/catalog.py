"""Named jobs over a feed stored as tables in one folder.

Each function takes ``(spark, folder)``, reads ``position_reports``,
``feed_files`` and ``aircraft_registry`` from ``<folder>/<name>.parquet`` and
returns the job's result as a DataFrame. Jobs of the feature chain write tables
that they read more than once while that DataFrame is built, and the rest runs
when it is used. Parameters are the standard
ones of the feature job (min_rows 1000, sample_size 100, outlier factor 1.5)
unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.config import LENIENT, NUMERIC_FIELDS, FeatureConfig
from skytrace.functions.geo import ecef
from skytrace.functions.numbers import coerce_numeric
from skytrace.functions.times import report_timestamp, time_only_timestamp
from skytrace.operators import blocks as B
from skytrace.operators import coverage, encounters
from skytrace.operators import enrich as E
from skytrace.operators import feed as FD
from skytrace.operators import insights as I
from skytrace.operators import legs as L
from skytrace.operators import outliers as O
from skytrace.operators import registry_history
from skytrace.operators import tracks as T
from skytrace.operators import validation as V
from skytrace.plans.features import FeatureRun, block_assignment as _block_assignment
from skytrace.sources.tables import read_feed, read_registry_table, read_table, REPORTS, REGISTRY

STANDARD = FeatureConfig()


def feature_run(spark: SparkSession, folder: str, config: FeatureConfig = STANDARD, registry: bool = True,
                lean: bool = True) -> FeatureRun:
    """The feature chain over a folder's tables. ``lean`` drops Altitude and
    Metar right after the scan; only jobs that show those two fields in their
    output (the cleaned points and the fill steps) turn it off."""
    reports, files = read_feed(spark, folder)
    reg = read_registry_table(spark, folder) if registry else None
    return FeatureRun(reports, files, reg, config, lean=lean)


# Whole jobs -----------------------------------------------------------------

def flight_features(spark, folder) -> DataFrame:
    """Enriched, outlier-filtered feature rows of the standard job."""
    return feature_run(spark, folder).result


def flight_features_no_registry(spark, folder) -> DataFrame:
    """The job without a registry: placeholder registry fields, one type code."""
    return feature_run(spark, folder, registry=False).result


def flight_features_lenient(spark, folder) -> DataFrame:
    """The job under lenient rules (carry-forward filling,
    bridged distances, undated blocks dropped)."""
    return feature_run(spark, folder, LENIENT).result


def flight_features_dated_dedup(spark, folder) -> DataFrame:
    """The job with repeats keyed on (ID, Date, Time)."""
    return feature_run(spark, folder, STANDARD.with_(dedup_on_date=True)).result


def flight_features_undated(spark, folder) -> DataFrame:
    """The job that also takes tracks without any date, timed by clock time alone."""
    return feature_run(spark, folder, STANDARD.with_(undated_tracks=True)).result


def run_summary(spark, folder) -> DataFrame:
    """Counters of one standard run: files, distinct aircraft, tracks, feature rows."""
    run = feature_run(spark, folder)
    files = run.files.agg(F.count(F.lit(1)))
    ids = run.sizes.agg(F.count(F.lit(1)))  # one row per aircraft
    tracks = run.block_stats.agg(F.count_distinct("ID"))  # every track that is used has a block
    rows = run.result.agg(F.count(F.lit(1)))
    # One row of four scalar subqueries, each a one-row aggregate.
    return spark.range(1).select(
        files.scalar().alias("files_processed"),
        ids.scalar().alias("distinct_ids"),
        tracks.scalar().alias("processed_aircraft"),
        rows.scalar().alias("extracted_features"),
    )


# File and report level --------------------------------------------------------

def file_validation(spark, folder) -> DataFrame:
    """Status of every landed file and the reason the job would skip it."""
    return feature_run(spark, folder).status.select("src_file", "status", "data_lines", "has_date", "has_time", "landed_at")


def quarantined_reports(spark, folder) -> DataFrame:
    """Rows of the files that the job skips, unchanged, with the file's status."""
    run = feature_run(spark, folder)
    return V.quarantined_reports(run.reports, run.status)


def flight_legs(spark, folder) -> DataFrame:
    """Single flights of every aircraft, cut at silences of more than ten minutes."""
    return L.flight_legs(feature_run(spark, folder).usable)


def flight_phases(spark, folder) -> DataFrame:
    """Climb, cruise and descent of every flight."""
    return L.flight_phases(feature_run(spark, folder, lean=False).usable)


def resampled_flights(spark, folder) -> DataFrame:
    """Interpolated position and altitude of every flight, ten seconds apart."""
    return L.resampled_flights(feature_run(spark, folder, lean=False).usable)


def airspace_load(spark, folder) -> DataFrame:
    """Aircraft per day and cell of one degree, with the fullest minute."""
    return coverage.airspace_load(feature_run(spark, folder).usable)


def receiver_outages(spark, folder) -> DataFrame:
    """Stretches of hours in which a receiver has no report."""
    run = feature_run(spark, folder)
    return coverage.receiver_outages(run.usable, run.files)


def receiver_coverage(spark, folder) -> DataFrame:
    """Largest and median distance at which each receiver heard aircraft, per day."""
    run = feature_run(spark, folder)
    return coverage.receiver_coverage(run.usable, run.files, read_table(spark, folder, "receivers"))


def close_encounters(spark, folder) -> DataFrame:
    """Pairs of aircraft within 5 nautical miles, 1000 feet and 5 seconds of each other, per day."""
    return encounters.close_encounters(feature_run(spark, folder, lean=False).usable)


def registry_changes(spark, folder) -> DataFrame:
    """Registrations whose address or type changed between registry exports."""
    return registry_history.registry_changes(read_table(spark, folder, "registry_snapshots"))


def numeric_coercion(spark, folder) -> DataFrame:
    """The five measured fields of every report as doubles, unreadable as null."""
    r = read_table(spark, folder, REPORTS)
    return r.select("src_file", "line_no", *[coerce_numeric(c).alias(c) for c in NUMERIC_FIELDS])


def report_timestamps(spark, folder) -> DataFrame:
    """Every report's timestamp from its date and clock-time texts."""
    r = read_table(spark, folder, REPORTS)
    return r.select("src_file", "line_no", report_timestamp("Date", "Time").alias("ts"))


def ecef_positions(spark, folder) -> DataFrame:
    """Earth-centred X, Y, Z of every report with a numeric position."""
    r = read_table(spark, folder, REPORTS).select("src_file", "line_no", coerce_numeric("Lat").alias("lat"),
                                                  coerce_numeric("Lon").alias("lon"))
    r = r.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    x, y, z = ecef("lat", "lon")
    return r.select("src_file", "line_no", x.alias("X"), y.alias("Y"), z.alias("Z"))


def dedup_reports(spark, folder) -> DataFrame:
    """First arrival per (ID, Time text) among usable reports."""
    return feature_run(spark, folder).deduped.select("src_file", "line_no", "ID", "Time")


def dedup_reports_dated(spark, folder) -> DataFrame:
    """First arrival per (ID, Date text, Time text) among usable reports."""
    run = feature_run(spark, folder, STANDARD.with_(dedup_on_date=True))
    return run.deduped.select("src_file", "line_no", "ID", "Date", "Time")


def track_eligibility(spark, folder) -> DataFrame:
    """Per aircraft: row counts, header facts and whether the track is used."""
    return feature_run(spark, folder).facts.select("ID", "raw_rows", "kept_rows", "has_date", "has_time", "eligible")


def gap_fill_linear(spark, folder) -> DataFrame:
    """Numeric fields of eligible tracks, gaps interpolated over arrival position."""
    return feature_run(spark, folder, lean=False).filled.select("src_file", "line_no", "ID", *NUMERIC_FIELDS)


def gap_fill_ffill(spark, folder) -> DataFrame:
    """Numeric fields of eligible tracks, gaps carried forward then backward."""
    run = feature_run(spark, folder, STANDARD.with_(fill="ffill"), lean=False)
    return run.filled.select("src_file", "line_no", "ID", *NUMERIC_FIELDS)


def text_fill_first(spark, folder) -> DataFrame:
    """Tail and Metar of eligible tracks, gaps taking the track's first value."""
    run = feature_run(spark, folder, lean=False)
    return T.fill_text(run.eligible).select("src_file", "line_no", "ID", "Tail", "Metar")


def time_order(spark, folder) -> DataFrame:
    """Eligible tracks numbered from 0 by report time."""
    return feature_run(spark, folder).clean.select("src_file", "line_no", "ID", "ts", "pos")


def clean_tracks(spark, folder) -> DataFrame:
    """The cleaned point table."""
    return feature_run(spark, folder, lean=False).clean


def time_only_timestamps(spark, folder) -> DataFrame:
    """Timestamps from the clock-time field alone, for tracks with no date column.

    A bare clock time is placed on the date named by its file
    (``<yyyymmdd>_<hhmm>.csv``); a time text with its own date keeps it.
    """
    run = feature_run(spark, folder)
    undated = run.facts.where(~F.col("has_date") & F.col("has_time")).select("ID")
    rows = run.deduped.join(undated, "ID")
    base = F.to_date(FD.file_hour("src_file"))
    return rows.select("src_file", "line_no", "ID", "Time", time_only_timestamp("Time", base).alias("ts"))


# Blocks ---------------------------------------------------------------------------

def _blocked(run: FeatureRun) -> DataFrame:
    return B.assign_blocks(run.clean_with_neighbours, run.config.sample_size)


def block_assignment(spark, folder) -> DataFrame:
    """Block number and block size of every cleaned point."""
    run = feature_run(spark, folder)
    return _block_assignment(run.clean, run.config.sample_size)


def heading_deltas(spark, folder) -> DataFrame:
    """Signed heading change from the predecessor in the same block."""
    b = _blocked(feature_run(spark, folder))
    return b.where(F.col("pos") % STANDARD.sample_size != 0).select("ID", "pos", "sample_index", "delta")


def step_distances(spark, folder) -> DataFrame:
    """Planar X/Y step from the predecessor in the same block."""
    b = _blocked(feature_run(spark, folder))
    return b.where(F.col("pos") % STANDARD.sample_size != 0).select("ID", "pos", "sample_index", "step")


def block_endpoints(spark, folder) -> DataFrame:
    """First and last report time of each block, with its first tail."""
    s = feature_run(spark, folder).block_stats.where(F.col("block_rows") >= 2)
    return s.select("ID", "sample_index", F.col("_first.Tail").alias("Tail"), F.col("_first.ts").alias("entry_time"),
                    F.col("_last.ts").alias("exit_time"), "block_rows")


def block_duration(spark, folder) -> DataFrame:
    return feature_run(spark, folder).features.select("ID", "sample_index", "duration")


def block_mean_speed(spark, folder) -> DataFrame:
    return feature_run(spark, folder).features.select("ID", "sample_index", "mean_speed")


def block_heading_change(spark, folder) -> DataFrame:
    return feature_run(spark, folder).features.select("ID", "sample_index", "mean_changeofheading")


def block_distance(spark, folder) -> DataFrame:
    return feature_run(spark, folder).features.select("ID", "sample_index", "distance")


def block_distance_skip_missing(spark, folder) -> DataFrame:
    """Block path length bridging reports without a position."""
    run = feature_run(spark, folder, STANDARD.with_(distance="bridge"))
    return run.features.select("ID", "sample_index", "distance")


def block_features(spark, folder) -> DataFrame:
    """The nine-column feature row of every block."""
    return feature_run(spark, folder).features.select(
        "ID", "sample_index", "Tail", "entry_time", "exit_time", "duration", "mean_speed", "mean_changeofheading", "distance"
    )


def block_weather(spark, folder) -> DataFrame:
    """Wind, visibility, ceiling, temperatures and pressure at the start of every block."""
    from skytrace.plans.weather import block_weather as decode

    return decode(*read_feed(spark, folder), STANDARD)


def multi_size_block_features(spark, folder, sizes=(25, 50, 100, 200)) -> DataFrame:
    """Block features for several block sizes from one pass over the cleaned points.

    Each point is repeated once per size (explode), so the cleaned table is
    built once and one block aggregate serves all sizes.
    """
    run = feature_run(spark, folder)
    sizes_col = F.explode(F.array(*[F.lit(int(s)).cast("long") for s in sizes]))
    pts = run.clean_with_neighbours.withColumn("sample_size", sizes_col)
    blocked = B.assign_blocks(pts, F.col("sample_size"))
    stats = B.block_aggregate(blocked, ("sample_size", "ID", "sample_index"))
    return B.block_features(stats, leading=("sample_size",))


def median_duration(spark, folder) -> DataFrame:
    """Exact median block duration per aircraft."""
    m = O.median_duration(feature_run(spark, folder).features)
    return m.select("ID", F.col("_n").alias("blocks"), "median_duration")


def duration_outlier_filter(spark, folder) -> DataFrame:
    """Blocks within 1.5 x their aircraft's median duration (no registry join)."""
    return O.filter_outliers(feature_run(spark, folder).features, STANDARD.outlier_factor)


# Registry ------------------------------------------------------------------------

def load_registry(spark, folder) -> DataFrame:
    """The registry with its key normalised, every record kept."""
    return E.normalize_registry(read_table(spark, folder, REGISTRY))


def normalized_tails(spark, folder) -> DataFrame:
    return FD.normalized_tails(read_table(spark, folder, REPORTS))


def registry_duplicates(spark, folder) -> DataFrame:
    return FD.registry_duplicates(read_table(spark, folder, REGISTRY))


def enrich_registry(spark, folder) -> DataFrame:
    """Blocks joined to the registry with type codes, before outlier filtering."""
    return feature_run(spark, folder).enriched


def enrich_without_registry(spark, folder) -> DataFrame:
    return E.enrich_without_registry(feature_run(spark, folder).features)


def type_codes(spark, folder) -> DataFrame:
    """Code and block count of every aircraft type of the enriched rows."""
    e = feature_run(spark, folder).enriched
    return e.groupBy("icaoaircrafttype", "type_code").agg(F.count(F.lit(1)).alias("blocks"))


def attach_group_median(spark, folder) -> DataFrame:
    return O.attach_group_median(feature_run(spark, folder).enriched)


def unmatched_tails(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    return I.unmatched_tails(run.features, run.registry)


def ambiguous_type_blocks(spark, folder) -> DataFrame:
    return I.ambiguous_type_blocks(feature_run(spark, folder).enriched)


# Feed health ----------------------------------------------------------------------

def feed_quality(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    return FD.feed_quality(run.files, run.reports, run.status)


def late_files(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    return FD.late_files(run.files, run.reports)


def duplicate_files(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    return FD.duplicate_files(run.files, run.reports)


def receiver_overlap(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    return FD.receiver_overlap(FD.usable_timed(run.usable, run.files))


def daily_traffic(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    return FD.daily_traffic(FD.usable_timed(run.usable, run.files))


def approx_daily_aircraft(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    return FD.approx_daily_aircraft(FD.usable_timed(run.usable, run.files))


def tail_changes(spark, folder) -> DataFrame:
    return FD.tail_changes(feature_run(spark, folder).deduped)


# Tracks and features ----------------------------------------------------------------

def position_jumps(spark, folder) -> DataFrame:
    return I.position_jumps(feature_run(spark, folder).clean_with_neighbours)


def track_gaps(spark, folder) -> DataFrame:
    return I.track_gaps(feature_run(spark, folder).clean_with_neighbours)


def track_summary(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    run.more_stats = I.point_stats()
    return I.track_summary(run.block_stats, run.features)


def tracks_without_position(spark, folder) -> DataFrame:
    run = feature_run(spark, folder)
    run.more_stats = I.point_stats()
    return I.tracks_without_position(run.block_stats, run.features)


def type_feature_stats(spark, folder) -> DataFrame:
    return I.type_feature_stats(feature_run(spark, folder).result)


def approx_duration_quantiles(spark, folder) -> DataFrame:
    return I.approx_duration_quantiles(feature_run(spark, folder).features)


def approx_speed_quantiles_by_type(spark, folder) -> DataFrame:
    return I.approx_speed_quantiles_by_type(feature_run(spark, folder).result)


# Variants of the whole job ---------------------------------------------------------

def flight_features_parallel(spark, folder, workers: int = 4) -> DataFrame:
    """The job as a multi-worker run: the per-track stages run with at least
    ``workers`` parallel tasks, their per-block result is written once to the shared
    folder, then joined, filtered and returned. Rows do not depend on ``workers``."""
    from skytrace.plans.job import shuffle_partitions

    run = feature_run(spark, folder)
    with shuffle_partitions(spark, workers):
        run.block_stats
    return run.result


def export_features_by_day(spark, folder) -> DataFrame:
    """Feature rows written to a day-partitioned folder and read back."""
    from skytrace.plans.job import export_features_by_day as export
    from skytrace.session import fresh_subdir

    return export(feature_run(spark, folder).result, fresh_subdir(spark, "features-by-day"))


def compare_feature_modes(spark, folder) -> DataFrame:
    """How the features change under the lenient rules."""
    return I.compare_features(flight_features(spark, folder), flight_features_lenient(spark, folder))


# Models ---------------------------------------------------------------------------

def aircraft_type_classifier(spark, folder) -> DataFrame:
    """Predicted types of blocks whose tail matches no registry record, from a
    random forest trained on matched blocks."""
    from skytrace.operators.models import classify_unmatched

    run = feature_run(spark, folder)
    return classify_unmatched(run.enriched, run.registry)


def track_type_consensus(spark, folder) -> DataFrame:
    """One predicted type for each aircraft that the registry doesn't know."""
    from skytrace.operators.models import type_consensus

    run = feature_run(spark, folder)
    return type_consensus(run.enriched, run.registry)


def type_classifier_evaluation(spark, folder) -> DataFrame:
    """Precision and recall of the aircraft type model per type, on unseen aircraft."""
    from skytrace.operators.models import evaluate_types

    return evaluate_types(feature_run(spark, folder).enriched)


def block_feature_clusters(spark, folder) -> DataFrame:
    """k-means behaviour clusters of the feature blocks."""
    from skytrace.operators.models import cluster_blocks

    return cluster_blocks(feature_run(spark, folder).result)
