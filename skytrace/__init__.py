"""skytrace: trajectory features from raw aircraft position reports, on Spark.

The library turns a feed of position-report files (one CSV file per ground
receiver and hour) into one feature row per block of consecutive reports of
an aircraft: block duration, mean speed, mean heading change and path length,
enriched from an aircraft registry and filtered for duration outliers.

Every step is a DataFrame -> DataFrame function built from Spark's own
expressions, windows, aggregates and joins, so Catalyst plans the whole job
and no aircraft, however busy, has to fit in a single task.
"""

from skytrace.config import FeatureConfig

__all__ = ["FeatureConfig"]
