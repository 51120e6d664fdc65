"""The aircraft registry as a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, header names kept; quoted fields may hold commas,
    quotes and line breaks."""
    df = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )
    if "registration" not in df.columns:
        raise ValueError(f"registry {path} has no 'registration' column")
    return df
