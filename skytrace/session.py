"""Spark session settings the feature job relies on, and the shared folder for
written intermediates."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the job needs: UTC so naive report times are never shifted, ANSI
# casts (bad text goes through try_* functions), adaptive execution for
# runtime broadcast decisions, skewed-partition splitting and partition
# coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def build_session(master: str = "local[*]", app: str = "skytrace", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    b = b.config("spark.ui.showConsoleProgress", "false")
    b = b.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir``. When a local session has none, a fresh
    local folder is made and registered. On a cluster a missing setting is an
    error, because executors can't see each other's local folders.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            d = tempfile.mkdtemp(prefix="skytrace-ckpt-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Write a table that is read more than once to the shared folder as Parquet,
    and return it read back.

    Every reader then takes only the columns it needs, and a lost executor costs
    a re-read. The files are deleted when the driver's JVM ends, or earlier by
    ``discard`` with the ``keep`` list that this call appends their folder to.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, "stored")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    if keep is not None:
        keep.append(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, kept: list[str]) -> None:
    """Delete tables that ``store`` wrote, once nothing reads them any more."""
    while kept:
        folder = spark._jvm.org.apache.hadoop.fs.Path(kept.pop())
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def local_path(path: str) -> str:
    """The local file-system path of a ``file:`` URI (other paths unchanged)."""
    if path.startswith("file:"):
        p = path[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
        return p
    return path


def reuse(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table that a plan reads in two branches, or that an
    iteration replaces, into the shared checkpoint folder.

    Rows keep their partitions and order, and Spark deletes the files once the
    table is unreachable if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is
    on. Wide tables are better kept with ``store``.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
