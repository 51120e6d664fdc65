"""Parameters and column names of the feature job."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Texts that stand for a missing value in a report field.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>")

# Report fields as they appear in the files' headers.
REPORT_FIELDS = ("ID", "Date", "Time", "Altitude", "Speed", "Heading", "Lat", "Lon", "Tail", "Metar")

# Measured fields, coerced to doubles and gap-filled.
NUMERIC_FIELDS = ("Altitude", "Speed", "Heading", "Lat", "Lon")

# Text fields filled with the track's first known value.
TEXT_FIELDS = ("Tail", "Metar")

# Registry columns in file order; registration is the join key.
REGISTRY_FIELDS = (
    "registration",
    "icao24",
    "icaoaircrafttype",
    "manufacturername",
    "model",
    "operator",
    "owner",
    "built",
)

# Columns of one block feature row.
BLOCK_FEATURE_COLUMNS = (
    "ID",
    "Tail",
    "sample_index",
    "entry_time",
    "exit_time",
    "duration",
    "mean_speed",
    "mean_changeofheading",
    "distance",
)

UNKNOWN = "UNKNOWN"

# WGS84 ellipsoid and the fixed cruise height used for Earth-centred coordinates.
WGS84_A = 6378137.0
WGS84_E2 = 6.69437999014e-3
CRUISE_HEIGHT_M = 30000 * 0.3048


@dataclass(frozen=True)
class FeatureConfig:
    """Knobs of the feature job.

    min_rows: a track needs at least this many reports after deduplication.
    sample_size: reports per block; blocks of one report are dropped.
    outlier_factor: blocks longer than factor x the track's median duration are dropped.
    dedup_on_date: repeat key is (ID, Date, Time) instead of (ID, Time).
    fill: "linear" interpolates numeric gaps over arrival position; "ffill" carries
        the previous value forward, then the next one backward.
    distance: "strict" makes a block's distance unknown when any report lacks a
        position; "bridge" skips such reports and joins the remaining ones.
    undated_duration: "zero" gives a block with an unknown end time duration 0.0;
        "null" leaves it unknown, so the outlier filter removes it.
    undated_tracks: also take tracks whose files all lack a Date column; their
        reports are timed by the clock time alone, all on one date.
    whole_rows: tracks of more reports than this are cut into chunks, so that none has to
        fit in one task; results do not depend on it.
    height_m: height above the ellipsoid for the Earth-centred coordinates.
    """

    min_rows: int = 1000
    sample_size: int = 100
    outlier_factor: float = 1.5
    dedup_on_date: bool = False
    fill: str = "linear"
    distance: str = "strict"
    undated_duration: str = "zero"
    undated_tracks: bool = False
    whole_rows: int = 500_000
    height_m: float = CRUISE_HEIGHT_M

    def __post_init__(self):
        if self.sample_size < 2:
            raise ValueError("sample_size must be at least 2: blocks of one report carry no features")
        if self.min_rows < 0:
            raise ValueError("min_rows must not be negative")
        if self.fill not in ("linear", "ffill"):
            raise ValueError(f"unknown fill mode {self.fill!r}")
        if self.distance not in ("strict", "bridge"):
            raise ValueError(f"unknown distance mode {self.distance!r}")
        if self.undated_duration not in ("zero", "null"):
            raise ValueError(f"unknown undated_duration mode {self.undated_duration!r}")

    def with_(self, **changes) -> "FeatureConfig":
        return replace(self, **changes)


# Lenient rules: carry-forward filling, bridged distances and
# undated blocks left without a duration.
LENIENT = FeatureConfig(fill="ffill", distance="bridge", undated_duration="null")
