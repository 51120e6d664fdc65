"""Changes between monthly exports of the aircraft registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.text import normalize_key


def registry_changes(snapshots: DataFrame) -> DataFrame:
    """Registrations whose transponder address or type differs from the latest earlier export that lists them.

    Case and outer white space never make a change. A registration may have several
    records in one export, so the sets of its known values are compared.
    """
    listed = snapshots.select(
        "snapshot_date", *[normalize_key(c).alias(c) for c in ("registration", "icao24", "icaoaircrafttype")]
    ).where(F.length("registration") > 0)
    known = [F.array_sort(F.collect_set(F.when(F.length(c) > 0, F.col(c)))).alias(c) for c in ("icao24", "icaoaircrafttype")]
    sets = listed.groupBy("registration", "snapshot_date").agg(*known)
    earlier = F.lag(F.struct("snapshot_date", "icao24", "icaoaircrafttype")).over(Window.partitionBy("registration").orderBy("snapshot_date"))
    pairs = sets.withColumn("old", earlier).where("old IS NOT NULL")
    return pairs.where((F.col("icao24") != F.col("old.icao24")) | (F.col("icaoaircrafttype") != F.col("old.icaoaircrafttype"))).select(
        "registration",
        "snapshot_date",
        F.col("old.snapshot_date").alias("previous_date"),
        F.col("old.icao24").alias("old_icao24"),
        F.col("icao24").alias("new_icao24"),
        F.col("old.icaoaircrafttype").alias("old_types"),
        F.col("icaoaircrafttype").alias("new_types"),
    )
