"""Weather numbers for each feature block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.config import FeatureConfig
from skytrace.functions.weather import weather
from skytrace.plans.features import FeatureRun


def block_weather(reports: DataFrame, files: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """One row per block of at least two reports with the weather of its first report.

    A report without a weather text has its track's first. Only the texts of the blocks' first reports are decoded.
    """
    size = config.sample_size
    starts = FeatureRun(reports.drop("Altitude"), files, None, config).clean.where(F.col("pos") % size < 2)
    blocks = starts.groupBy("ID", F.floor(F.col("pos") / size).alias("sample_index")).agg(
        F.min(F.struct("pos", "Metar")).alias("first"), F.count(F.lit(1)).alias("starts")
    )
    return blocks.where("starts = 2").select("ID", "sample_index", *[v.alias(name) for name, v in weather(F.col("first.Metar")).items()])
