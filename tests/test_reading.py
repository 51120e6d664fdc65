"""Reading report files that are damaged, hidden or written oddly, and what the job does with them."""

import csv
import os

from skytrace.config import FeatureConfig
from skytrace.plans.job import run_feature_job


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return len(text.encode())


def feed(root):
    """Two made-up tracks of 12 reports, one of a single report, and one file of each faulty kind."""
    head = "ID,Date,Time,Speed,Heading,Lat,Lon,Tail"
    rows = [f"{i},2024-05-06,10:00:{s:02d},100,{s},40.{s:02d},-80.0,n{i}" for i in (7, 8) for s in range(12)]
    write(f"{root}/rx/a.csv", "\n".join([head, *rows, "9,2024-05-06,10:00:00,1,1,1,1,n9"]) + "\n")
    write(f"{root}/rx/noid.csv", "Time\n10:00:00\n")
    write(f"{root}/rx/long.csv", "ID,Time\n7,10:00:00\n7,10:00:01,more\n")
    write(f"{root}/rx/empty.csv", "")


def test_job_counts_and_quarantine(spark, workdir):
    feed(f"{workdir}/in")
    with open(f"{workdir}/registry.csv", "w", newline="") as fh:
        csv.writer(fh).writerows([["registration", "owner"], ["N7", "two\nlines"], ["N8", "one"]])
    config = FeatureConfig(min_rows=1, sample_size=5)
    job = lambda **more: run_feature_job(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/registry.csv", config=config, **more)
    bad = f"{workdir}/quarantine"
    summary = job(quarantine_path=bad)
    # Blocks of 5, 5 and 2 reports, of which the last starts 10 s in; aircraft 9 has no block of two reports.
    assert summary.as_dict() == {"files_processed": 4, "distinct_ids": 3, "processed_aircraft": 3, "extracted_features": 6}
    assert job(count_tracks_with_blocks=True, workers=2).processed_aircraft == 2
    assert job(min_rows=13).processed_aircraft == 0
    rows = sorted((r.src_file, r.line_no, r.status, r.ID, r.overflow) for r in spark.read.parquet(bad).collect())
    assert rows == [("rx/long.csv", 2, "malformed", "7", None), ("rx/long.csv", 3, "malformed", "7", "more"), ("rx/noid.csv", 2, "no_id", None, None)]


def test_job_leaves_no_intermediates(spark, workdir):
    feed(f"{workdir}/in")
    base = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(base))
    run_feature_job(spark, f"{workdir}/in", f"{workdir}/out", config=FeatureConfig(min_rows=1, sample_size=5))
    assert set(os.listdir(base)) == before
