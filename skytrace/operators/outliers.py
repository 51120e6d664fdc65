"""Duration outliers: blocks much longer than their aircraft's median block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.ordered import exact_group_median
from skytrace.session import store


def median_duration(features: DataFrame, keep: list | None = None) -> DataFrame:
    """Exact median block duration per ID (rows with a null duration left out)."""
    return exact_group_median(features, "ID", "duration", out="median_duration", count_out="_n", keep=keep)


def attach_group_median(features: DataFrame, keep: list | None = None) -> DataFrame:
    """Every row with its aircraft's exact median duration over all its rows,
    repeated rows included; an aircraft without durations gets null.

    The medians are written first, so that adaptive execution can split a busy aircraft's
    rows in the join; an aggregate on the join's own key would pin them to one task."""
    med = store(median_duration(features, keep).select("ID", "median_duration"), keep)
    return features.join(med, "ID", "left").select(*features.columns, "median_duration")


def filter_outliers(features: DataFrame, factor: float = 1.5, keep: list | None = None) -> DataFrame:
    """Keep rows with duration <= factor x the aircraft's median duration.

    One-sided and inclusive; a null duration never passes.
    """
    with_median = attach_group_median(features, keep)
    return with_median.where(F.col("duration") <= F.lit(factor) * F.col("median_duration")).drop("median_duration")
