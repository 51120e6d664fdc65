"""The feed as tables: one row per data line of a landed report file
(``position_reports``), the landing log (``feed_files``) and the registry
(``aircraft_registry``), each stored as Parquet in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REPORTS = "position_reports"
FILES = "feed_files"
REGISTRY = "aircraft_registry"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(reports, files) of a feed stored as tables."""
    return read_table(spark, folder, REPORTS), read_table(spark, folder, FILES)


def read_registry_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY)
