import math

import pytest
from pyspark.sql import functions as F

from skytrace.functions import coerce_numeric, ecef, heading_delta, is_missing, normalize_key, report_timestamp


def col_values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_coerce_numeric(spark):
    vals = ["12.5", "1e3", "bad", "true", "NaN", "1d", "-1", ".5", "12..5", "inf", "-Infinity", "0x1p3", " 7", "1e999", None, "+3", "5."]
    got = col_values(spark, vals, coerce_numeric)
    assert got == [12.5, 1000.0, None, None, None, None, -1.0, 0.5, None, None, None, None, None, None, None, 3.0, 5.0]


def test_report_timestamp(spark):
    rows = [
        ("2024-05-06", "10:00:00"), ("05/06/2024", "10:00:00.5"), ("0000-00-00", "10:00:00"), ("2024-05-06", "24:00:60"),
        ("2024-05-06", "99:99:99"), ("TBD", "10:00:00"), ("2024-02-30", "10:00:00"), (None, "10:00:00"), ("2024-05-06", "junk"),
        ("2024-05-06", "10:00:00.123456"), ("2024-05-06", "10:00:00.1234567"), ("2024-5-6", "10:00:00"), ("NA", "NA"),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(report_timestamp("d", "t")).collect()]
    assert [str(x) if x else None for x in got] == [
        "2024-05-06 10:00:00", "2024-05-06 10:00:00.500000", None, None, None, None, None, None, None,
        "2024-05-06 10:00:00.123456", None, None, None,
    ]


def test_normalize_key(spark):
    got = col_values(spark, [" qx7k2a\t", "n1", None, " ab c　", "NA"], normalize_key)
    assert got == ["QX7K2A", "N1", None, "AB C", "NA"]


def test_is_missing(spark):
    got = col_values(spark, ["", "NA", "nan", "None", "#N/A", "<NA>", "x", None, " NA"], is_missing)
    assert got == [True, True, True, True, True, True, False, True, False]


def test_heading_delta(spark):
    df = spark.createDataFrame([(10.0, 350.0), (350.0, 10.0), (180.0, 0.0), (None, 3.0)], "h double, p double")
    got = [r[0] for r in df.select(heading_delta("h", "p")).collect()]
    assert got == [20.0, -20.0, -180.0, None]


@pytest.mark.parametrize(
    "lat,lon,expect",
    [
        (0.0, 0.0, (6387281.0, 0.0, 0.0)),
        (90.0, 0.0, (0.0, 0.0, 6365896.314)),
        (45.0, 45.0, (3198991.145, 3198991.145, 4493814.193)),
    ],
)
def test_ecef(spark, lat, lon, expect):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    x, y, z = ecef("lat", "lon")
    got = df.select(x, y, z).first()
    for g, e in zip(got, expect):
        assert math.isclose(g, e, abs_tol=1e-3)
