"""The chunked ordered index against a brute-force whole-key window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrace.operators.ordered import exact_group_median, sequence_index


def test_sequence_index_matches_row_number(spark):
    rnd = random.Random(3)
    rows = []
    for k in ("a", "b", "hot"):
        n = 400 if k == "hot" else rnd.randint(1, 30)
        for i in range(n):
            v = None if rnd.random() < 0.6 else float(rnd.randint(0, 99))
            rows.append((k, rnd.randint(0, 9), i, v))
    # An odd row: a key whose value column is null throughout.
    rows.append(("empty", 0, 0, None))
    df = spark.createDataFrame(rows, "k string, chunk int, o int, v double")
    got = sequence_index(df, ["k"], ["chunk"], [F.col("o")], index_col="idx",
                         prev_values={"p": F.col("v")}, next_values={"n": F.col("v")})
    w = Window.partitionBy("k").orderBy("chunk", "o")
    ref = df.select(
        "k", "chunk", "o",
        (F.row_number().over(w) - 1).alias("idx"),
        F.last(F.when(F.col("v").isNotNull(), F.struct((F.row_number().over(w) - 1).alias("i"), F.col("v").alias("v"))),
               ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p"),
    )
    a = {(r.k, r.chunk, r.o): (r.idx, r.p) for r in got.collect()}
    b = {(r.k, r.chunk, r.o): (r.idx, r.p) for r in ref.collect()}
    assert a == b
    # next non-null: brute force in Python
    by_key = {}
    for r in got.collect():
        by_key.setdefault(r.k, []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r.idx)
        for j, r in enumerate(rs):
            later = [(x.idx, x.v) for x in rs[j + 1:] if x.v is not None]
            exp = later[0] if later else None
            assert (tuple(r.n) if r.n else None) == exp


def test_exact_median(spark):
    rnd = random.Random(5)
    rows = [("k1", float(rnd.randint(0, 50)) + rnd.random()) for _ in range(301)]
    rows += [("k2", x) for x in (1.0, 2.0, 10.0, 20.0)] + [("k3", 0.0)] * 1000 + [("k3", 5.0)] + [("k4", None)]
    df = spark.createDataFrame(rows, "k string, d double")
    got = {r.k: r.m for r in exact_group_median(df, "k", "d", out="m").collect()}
    k1 = sorted(x for k, x in rows if k == "k1")
    assert got["k1"] == k1[150]
    assert got["k2"] == 6.0 and got["k3"] == 0.0 and "k4" not in got
