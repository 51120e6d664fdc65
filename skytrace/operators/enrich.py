"""Registry enrichment and aircraft type codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.config import UNKNOWN
from skytrace.functions.text import normalize_key


def normalize_registry(registry: DataFrame) -> DataFrame:
    """The registry with its join key normalised; every record kept, repeats included."""
    return registry.withColumn("registration", normalize_key("registration"))


def _registry_columns(features: DataFrame, registry: DataFrame) -> list[tuple[str, str]]:
    """(registry column, output name) in registry order, without the key.

    A registry column whose name clashes with a feature column (ignoring case)
    is prefixed with ``registry_``.
    """
    taken = {c.lower() for c in features.columns}
    out = []
    for c in registry.columns:
        if c == "registration":
            continue
        out.append((c, f"registry_{c}" if c.lower() in taken else c))
    return out


def type_code_table(enriched: DataFrame) -> DataFrame:
    """Dense codes 1..k for the distinct aircraft types of the enriched rows.

    Types are numbered by first appearance in (ID, sample_index) order, which is
    repeatable. The table has one row per type, so the numbering window runs on
    k rows only.
    """
    firsts = enriched.groupBy("icaoaircrafttype").agg(
        F.min(F.struct("ID", "sample_index")).alias("_first"), F.count(F.lit(1)).alias("blocks")
    )
    w = Window.orderBy(F.col("_first"), F.col("icaoaircrafttype"))
    return firsts.select("icaoaircrafttype", F.row_number().over(w).cast("long").alias("type_code"), "blocks")


def join_registry(features: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry left join with the 'UNKNOWN' fills, without type codes."""
    reg = normalize_registry(registry).where(F.col("registration").isNotNull())
    cols = _registry_columns(features, reg)
    reg = reg.select(F.col("registration").alias("_key"), *[F.col(c).alias(o) for c, o in cols])
    blocks = features.withColumn("Tail", normalize_key("Tail"))
    joined = blocks.join(reg, blocks["Tail"] == reg["_key"], "left").drop("_key")
    for c in ("icao24", "icaoaircrafttype"):
        if c not in joined.columns:
            joined = joined.withColumn(c, F.lit(None).cast("string"))
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(UNKNOWN)))
    out_order = list(features.columns) + [o for _, o in cols]
    for c in ("icao24", "icaoaircrafttype"):
        if c not in out_order:
            out_order.append(c)
    return joined.select(*out_order)


def enrich_registry(features: DataFrame, registry: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Left-join blocks to every registry record with an equal normalised key.

    A block matching m records appears m times; unmatched blocks keep null
    registry columns. Null icao24 / icaoaircrafttype become 'UNKNOWN' and
    ``type_code`` numbers the types (or comes from ``codes``, a type
    dictionary covering every type present). The registry grows with the data,
    so the join is left to the planner: adaptive execution broadcasts the
    registry when its measured size allows, and splits a hot tail's partition
    otherwise.
    """
    joined = join_registry(features, registry)
    if codes is None:
        codes = type_code_table(joined)
    codes = codes.select("icaoaircrafttype", "type_code")
    return joined.join(codes, "icaoaircrafttype", "left").select(*joined.columns, "type_code")


def enrich_without_registry(features: DataFrame) -> DataFrame:
    """Placeholder registry fields when no registry is available."""
    return features.withColumns(
        {"icao24": F.lit(UNKNOWN), "icaoaircrafttype": F.lit(UNKNOWN), "type_code": F.lit(1).cast("long")}
    )
