"""Blocks of consecutive reports and their features.

A block is ``sample_size`` consecutive reports of a time-ordered track
(``sample_index = pos div sample_size``). Per-step values (heading change,
planar step) use the predecessor at ``pos - 1`` attached by ``time_order``, so
the block aggregate needs no window of its own and combines map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import heading_delta, planar_step


def assign_blocks(points: DataFrame, sample_size: int | Column) -> DataFrame:
    """Add ``sample_index`` and per-step values to time-ordered points.

    delta: signed heading change from the predecessor in the same block.
    step: X/Y distance from the predecessor in the same block.
    bridge_step: X/Y distance from the nearest earlier point of the same block
    that has a position (used by the bridging distance).
    """
    s = sample_size if isinstance(sample_size, Column) else F.lit(sample_size)
    same_block = (F.col("pos") % s) != 0
    prev = F.col("_prev_row.v")
    cols = {"sample_index": F.floor(F.col("pos") / s).cast("long")}
    if "Heading" in points.columns:
        cols["delta"] = F.when(same_block, heading_delta(F.col("Heading"), prev["Heading"]))
    else:
        cols["delta"] = F.lit(None).cast("double")
    cols["step"] = F.when(same_block, planar_step("X", "Y", prev["X"], prev["Y"]))
    pxy = F.col("_prev_xy")
    cols["bridge_step"] = F.when(
        pxy.isNotNull() & (F.floor(pxy["i"] / s) == F.floor(F.col("pos") / s)),
        planar_step("X", "Y", pxy["v"]["X"], pxy["v"]["Y"]),
    )
    return points.withColumns(cols)


def block_aggregate(blocked: DataFrame, group=("ID", "sample_index"), more: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per block (``group``, by default ID and sample_index) with every
    block statistic, before the two-row minimum is applied (``block_rows`` is
    kept for that). ``more`` names further aggregates of a block's points."""
    has_xy = F.col("X").isNotNull() & F.col("Y").isNotNull()
    return blocked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("block_rows"),
        F.min(F.struct("pos", "Tail", "ts")).alias("_first"),
        F.max(F.struct("pos", "ts")).alias("_last"),
        F.avg("Speed").alias("_mean_speed"),
        F.avg(F.abs("delta")).alias("_mean_turn"),
        F.sum("step").alias("_path"),
        F.sum(F.when(has_xy, 1).otherwise(0)).alias("_with_xy"),
        F.sum("bridge_step").alias("_bridge_path"),
        *[v.alias(name) for name, v in (more or {}).items()],
    )


def block_features(blocks: DataFrame, distance: str = "strict", undated_duration: str = "zero", leading=()) -> DataFrame:
    """The nine feature columns of every block of at least two reports, after
    any ``leading`` grouping columns."""
    entry = F.col("_first.ts")
    exit_ = F.col("_last.ts")
    seconds = F.timestamp_diff("MICROSECOND", entry, exit_) / F.lit(1e6)
    duration = F.coalesce(seconds, F.lit(0.0)) if undated_duration == "zero" else seconds
    if distance == "strict":
        dist = F.when(F.col("_with_xy") == F.col("block_rows"), F.col("_path"))
    else:
        dist = F.coalesce(F.col("_bridge_path"), F.lit(0.0))
    return blocks.where(F.col("block_rows") >= 2).select(
        *leading,
        "ID",
        F.col("_first.Tail").alias("Tail"),
        "sample_index",
        entry.alias("entry_time"),
        exit_.alias("exit_time"),
        duration.cast("double").alias("duration"),
        F.coalesce(F.col("_mean_speed"), F.lit(0.0)).alias("mean_speed"),
        F.coalesce(F.col("_mean_turn"), F.lit(0.0)).alias("mean_changeofheading"),
        dist.cast("double").alias("distance"),
    )
