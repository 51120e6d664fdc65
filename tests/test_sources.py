"""Report trees on disk, the batch job and the day-partitioned export."""

import csv
import os

from pyspark.sql import functions as F

from skytrace.plans.job import export_features_by_day, run_feature_job


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_feature_job_end_to_end(spark, workdir):
    lines = ["ID,Date,Time,Speed,Heading,Lat,Lon,Tail"]
    for i in range(12):
        lines.append(f"7,2024-05-06,10:00:{i:02d},{100 + i},{i * 10},40.{i:02d},-80.0, n7 ")
    write(f"{workdir}/in/raw/rx1/20240506_1000.csv", "\n".join(lines) + "\n")
    write(f"{workdir}/in/raw/rx1/20240506_1100.csv", "")
    write(f"{workdir}/in/raw/rx2/bad.csv", "Date,Time\n2024-05-06,10:00:00\n")
    # Registry with a quoted owner name that contains a comma.
    with open(f"{workdir}/registry.csv", "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["registration", "icao24", "icaoaircrafttype", "owner"])
        w.writerow(["N7", "abc123", "B738", "Acme, Inc."])
    out = f"{workdir}/out"
    summary = run_feature_job(spark, f"{workdir}/in", out, f"{workdir}/registry.csv", min_rows=10, sample_size=5)
    assert summary.as_dict() == {"files_processed": 3, "distinct_ids": 1, "processed_aircraft": 1, "extracted_features": 3}
    spark_out = spark.read.option("header", "true").csv(out)
    assert sorted(r.sample_index for r in spark_out.collect()) == ["0", "1", "2"]
    assert set(spark_out.columns) >= {"ID", "Tail", "icao24", "owner", "type_code"}
    assert {r.owner for r in spark_out.collect()} == {"Acme, Inc."}
    again = run_feature_job(spark, f"{workdir}/in", out, None, min_rows=10, sample_size=5, workers=3,
                            count_tracks_with_blocks=True)
    assert again.extracted_features == 3


def test_export_by_day_round_trip(spark, workdir):
    df = spark.createDataFrame(
        [("A", 0, "2024-05-06 10:00:00.123456", 1.5), ("A", 1, None, 0.0), ("B", 0, "2024-05-07 00:00:00", 2.25)],
        "ID string, sample_index bigint, t string, duration double",
    ).withColumn("entry_time", F.col("t").cast("timestamp_ntz")).drop("t")
    path = f"{workdir}/by_day"
    back = export_features_by_day(df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [tuple(r) + (r.entry_time.date() if r.entry_time else None,) for r in df.collect()], key=str)
    # A rerun replaces only the days it writes.
    export_features_by_day(df.where("ID = 'B'").withColumn("duration", F.lit(9.0)), path)
    rows = {(r.ID, r.sample_index): r.duration for r in spark.read.parquet(path).collect()}
    assert rows == {("A", 0): 1.5, ("A", 1): 0.0, ("B", 0): 9.0}
