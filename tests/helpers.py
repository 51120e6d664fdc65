"""Small hand-built feeds for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.config import REPORT_FIELDS

REPORT_SCHEMA = "src_file string, line_no bigint, " + ", ".join(f"{c} string" for c in REPORT_FIELDS) + ", overflow string"
FILES_SCHEMA = "src_file string, receiver string, header string, size_bytes bigint, landed_at timestamp_ntz"
FULL_HEADER = ",".join(REPORT_FIELDS)


def reports(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Report rows from dicts; src_file defaults to f1.csv and line_no to the
    row's position (from 2) within its file."""
    out = []
    counters: dict[str, int] = {}
    for r in rows:
        f = r.get("src_file", "f1.csv")
        counters[f] = counters.get(f, 1) + 1
        line = r.get("line_no", counters[f])
        out.append(tuple([f, line] + [r.get(c) for c in REPORT_FIELDS] + [r.get("overflow")]))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def files_for(spark: SparkSession, reps: DataFrame, header: str = FULL_HEADER, extra: list[tuple] = ()) -> DataFrame:
    """One ok file row per src_file in ``reps``, plus ``extra`` rows."""
    import datetime

    names = sorted(r.src_file for r in reps.select("src_file").distinct().collect())
    t = datetime.datetime(2024, 5, 6, 12, 0, 0)
    rows = [(n, "rx", header, 100, t) for n in names] + list(extra)
    return spark.createDataFrame(rows, FILES_SCHEMA)


def track(id_: str, times: list, **cols) -> list[dict]:
    """One report per time on 2024-05-06; other columns given as lists."""
    rows = []
    for i, t in enumerate(times):
        r = {"ID": id_, "Date": "2024-05-06", "Time": t}
        for c, vals in cols.items():
            r[c] = vals[i]
        rows.append(r)
    return rows


def seconds(n: int, start: int = 0) -> list[str]:
    return [f"10:{(start + i) // 60:02d}:{(start + i) % 60:02d}" for i in range(n)]
