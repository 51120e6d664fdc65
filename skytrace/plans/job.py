"""The batch feature job: report tree and registry in, feature CSV and run
counters out."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skytrace.config import FeatureConfig
from skytrace.operators.validation import quarantined_reports
from skytrace.plans.features import FeatureRun
from skytrace.session import discard
from skytrace.sources.csv_tree import read_report_tree
from skytrace.sources.registry import read_registry_csv
from skytrace.sources.sinks import read_by_day, write_by_day, write_features_csv


@dataclass(frozen=True)
class RunSummary:
    """Counters of one job run.

    files_processed: every ``*.csv`` file found, empty and skipped ones included.
    distinct_ids: distinct present IDs in rows of usable files.
    processed_aircraft: tracks that passed the gate (or, with
        ``count_tracks_with_blocks``, tracks that produced at least one block).
    extracted_features: feature rows written.
    """

    files_processed: int
    distinct_ids: int
    processed_aircraft: int
    extracted_features: int

    def as_dict(self) -> dict:
        return asdict(self)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Temporarily run shuffles with at least ``n`` partitions (the job's worker count)."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(max(int(old), int(n or 0))))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def run_feature_job(
    spark: SparkSession,
    input_root: str,
    output_path: str,
    registry_path: str | None = None,
    min_rows: int | None = None,
    sample_size: int | None = None,
    config: FeatureConfig | None = None,
    workers: int | None = None,
    count_tracks_with_blocks: bool = False,
    quarantine_path: str | None = None,
) -> RunSummary:
    """Run the whole job over a tree of report CSV files.

    Reads every ``*.csv`` under ``input_root`` with its own header, skips empty
    files, files that could not be read to their end, files without an ID column
    and files with a malformed line, builds the features, joins the registry CSV at
    ``registry_path`` (or adds placeholders without one), filters outliers and
    writes CSV with a header to ``output_path``, replacing it. ``min_rows`` and
    ``sample_size`` override the config's when given. With ``quarantine_path`` the
    rows of skipped files are written there as Parquet with file and status,
    replacing it. ``workers`` is the least number of shuffle partitions (parallel
    tasks) of the run; results do not depend on it.
    """
    sizes = {"min_rows": min_rows, "sample_size": sample_size}
    cfg = (config or FeatureConfig()).with_(**{k: v for k, v in sizes.items() if v is not None})
    with shuffle_partitions(spark, workers):
        kept: list[str] = []
        reports, files = read_report_tree(spark, input_root, kept)
        registry = read_registry_csv(spark, registry_path) if registry_path else None
        run = FeatureRun(reports, files, registry, cfg, lean=True)
        if quarantine_path:
            quarantined_reports(reports, run.status).write.mode("overwrite").parquet(quarantine_path)
        written = Observation()
        write_features_csv(run.result.observe(written, F.count(F.lit(1)).alias("rows")), output_path)
        tracks = run.block_stats.where(F.col("block_rows") >= 2) if count_tracks_with_blocks else run.block_stats
        summary = RunSummary(
            files_processed=files.count(),
            distinct_ids=run.sizes.count(),
            processed_aircraft=tracks.select("ID").distinct().count(),
            extracted_features=written.get["rows"],
        )
        discard(spark, kept + run.kept)
        return summary


def export_features_by_day(features: DataFrame, path: str) -> DataFrame:
    """Write features partitioned by entry date (replacing only the written
    days) and return the folder read back."""
    write_by_day(features, path)
    return read_by_day(features.sparkSession, path, features.schema)
