"""The feature job as a chain of DataFrame steps.

reports + files -> file status -> usable rows -> dedup -> track facts / gate
-> gap fill (arrival order) -> text fill -> Earth-centred coordinates
-> time order -> blocks -> block features -> registry join + type codes
-> duration outlier filter.

Step order is part of the result: dedup precedes the gate, filling precedes
the time sort, and the registry join (with its fan-out) and type coding
precede the outlier filter.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.config import BLOCK_FEATURE_COLUMNS, TEXT_FIELDS, FeatureConfig
from skytrace.operators import blocks as B
from skytrace.operators import enrich as E
from skytrace.operators import outliers as O
from skytrace.operators import tracks as T
from skytrace.operators.dedup import dedup_reports
from skytrace.operators.validation import file_status, usable_reports
from skytrace.session import store

# Fields no block feature uses. A lean run drops them right after the scan, so
# the long weather text never travels through the shuffles.
LEAN_DROPPED = ("Altitude", "Metar", "overflow")

CLEAN_COLUMNS = (
    "src_file", "line_no", "ID", "Date", "Time", "Altitude", "Speed", "Heading", "Lat", "Lon",
    "Tail", "Metar", "ts", "pos", "X", "Y", "Z",
)


class FeatureRun:
    """Lazily built intermediate tables of one feature job.

    reports: one row per data line (src_file, line_no, report fields, overflow).
    files: one row per landed file (src_file, receiver, header, size_bytes, landed_at).
    registry: optional registry table (registration first, any other columns).
    lean: drop the fields that only the cleaned point table shows (Altitude,
        Metar) right after the scan; block features and all later tables are
        unchanged, and ``clean`` then leaves those two fields out.
    """

    def __init__(self, reports: DataFrame, files: DataFrame, registry: DataFrame | None = None,
                 config: FeatureConfig = FeatureConfig(), lean: bool = False):
        self.reports = reports
        self.files = files
        self.registry = registry
        self.config = config
        self.lean = lean
        # Further aggregates that ``block_stats`` holds for each block.
        self.more_stats: dict[str, Column] = {}
        # Folders of this run's written intermediates (see ``session.store``).
        self.kept: list[str] = []

    @classmethod
    def from_usable(cls, usable: DataFrame, registry: DataFrame | None = None,
                    config: FeatureConfig = FeatureConfig(), lean: bool = False) -> "FeatureRun":
        """Start from rows already known to be usable (with per-row ``has_date``
        and ``has_time`` facts of their files), such as an ingested reports table."""
        run = cls(usable, None, registry, config, lean)
        run.__dict__["usable"] = usable
        return run

    @cached_property
    def status(self) -> DataFrame:
        return file_status(self.files, self.reports)

    @cached_property
    def usable(self) -> DataFrame:
        rows = usable_reports(self.reports, store(self.status, self.kept))
        if self.lean:
            rows = rows.select(*[c for c in rows.columns if c not in LEAN_DROPPED])
        return rows

    @cached_property
    def deduped(self) -> DataFrame:
        return store(dedup_reports(self.usable, on_date=self.config.dedup_on_date), self.kept)

    @cached_property
    def facts(self) -> DataFrame:
        # Written, so that adaptive execution can split a busy aircraft's reports where they are joined with it.
        return store(T.track_facts(self.deduped, self.config.min_rows, self.config.undated_tracks), self.kept)

    @cached_property
    def eligible(self) -> DataFrame:
        return T.eligible_rows(self.deduped, self.facts)

    @cached_property
    def filled(self) -> DataFrame:
        """Eligible rows with numeric gaps filled (arrival index in ``_arrival``)."""
        return T.fill_gaps(self.eligible, self.config.fill, keep=self.kept)

    @cached_property
    def sizes(self) -> DataFrame:
        """One row per aircraft with usable reports (see ``track_sizes``)."""
        return store(T.track_sizes(self.usable), self.kept)

    def _ordered(self, filled: DataFrame, whole: bool) -> DataFrame:
        # A lean run has no Metar to fill; it is left out, not faked.
        rows = T.fill_text(filled, columns=("Tail",) if self.lean else TEXT_FIELDS)
        rows = T.add_ecef(rows, self.config.height_m)
        ordered = T.time_order(rows, with_neighbours=True, keep=self.kept, whole=whole)
        return ordered.select(*[c for c in CLEAN_COLUMNS if c in ordered.columns], "_prev_row", "_prev_xy")

    @cached_property
    def clean_with_neighbours(self) -> DataFrame:
        """Cleaned points with their predecessors. Tracks of up to ``whole_rows`` reports are each
        cleaned within one task; only longer ones are cut into chunks."""
        c = self.config
        short = T.short_tracks(self.usable, self.sizes, c.min_rows, c.whole_rows, c.dedup_on_date, c.undated_tracks)
        points = self._ordered(T.fill_gaps(short, c.fill, whole=True), whole=True)
        long = self.sizes.where(F.col("rows") > c.whole_rows).select("ID")
        if long.isEmpty():
            return points
        rest = FeatureRun.from_usable(self.usable.join(F.broadcast(long), "ID", "left_semi"), None, c, self.lean)
        rest.kept = self.kept
        return points.unionByName(rest._ordered(rest.filled, whole=False))

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned point table: one row per kept report of an eligible track
        (without Altitude and Metar in a lean run)."""
        df = self.clean_with_neighbours
        return df.select(*[c for c in CLEAN_COLUMNS if c in df.columns])

    @cached_property
    def block_stats(self) -> DataFrame:
        """Per-block aggregate, one-row blocks included (see ``block_rows``)."""
        blocked = B.assign_blocks(self.clean_with_neighbours, self.config.sample_size)
        return store(B.block_aggregate(blocked, more=self.more_stats), self.kept)

    @cached_property
    def features(self) -> DataFrame:
        f = B.block_features(self.block_stats, self.config.distance, self.config.undated_duration)
        return f.select(*BLOCK_FEATURE_COLUMNS)

    @cached_property
    def enriched(self) -> DataFrame:
        if self.registry is None:
            return E.enrich_without_registry(self.features)
        return store(E.enrich_registry(self.features, self.registry), self.kept)

    @cached_property
    def result(self) -> DataFrame:
        """Enriched, outlier-filtered feature rows."""
        return O.filter_outliers(self.enriched, self.config.outlier_factor, keep=self.kept)


def block_assignment(clean: DataFrame, sample_size: int) -> DataFrame:
    """(ID, pos, sample_index, block_rows) for every cleaned point."""
    blocked = clean.select("ID", "pos", F.floor(F.col("pos") / F.lit(sample_size)).cast("long").alias("sample_index"))
    sizes = blocked.groupBy("ID", "sample_index").agg(F.count(F.lit(1)).alias("block_rows"))
    return blocked.join(sizes, ["ID", "sample_index"]).select("ID", "pos", "sample_index", "block_rows")
