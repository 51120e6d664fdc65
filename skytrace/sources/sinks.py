"""Writing feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

#: Tasks that write one day's rows.
TASKS_PER_DAY = 8

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_features_csv(features: DataFrame, path: str) -> None:
    """Write as CSV part files with a header, replacing whatever is at ``path``."""
    (
        features.write.mode("overwrite")
        .option("header", "true")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_by_day(features: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``entry_date`` (the date of entry_time).

    Only the date folders present in ``features`` are replaced (dynamic
    partition overwrite); other days stay as they are. Blocks without an entry
    time land in the null-date folder. Rows are dealt by date over a few tasks each,
    so a day gets a few files, however many tasks computed it.
    """
    out = features.withColumn("entry_date", F.to_date("entry_time"))
    out = out.repartition("entry_date", F.pmod(F.xxhash64(*features.columns), F.lit(TASKS_PER_DAY)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("entry_date")
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned feature folder back with its exact column types."""
    full = StructType(list(schema.fields) + [StructField("entry_date", DateType(), True)])
    return spark.read.schema(full).parquet(path)
