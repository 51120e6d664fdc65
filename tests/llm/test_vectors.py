"""Whitening and hard negatives against direct computations."""

import numpy as np
import pytest

from skytrace.llm.hard_negatives import SignCodes, among_best, hard_negatives
from skytrace.llm.jobs import mined_negatives, whitened_vectors
from skytrace.llm.whitening import fit_whitening, principal_directions


def spread(name):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((200, 12))
    return {
        "random": x,
        "graded": x * np.logspace(0, -6, 12),
        "equal variances": np.concatenate([np.eye(12), -np.eye(12)]),
        "fewer rows than columns": x[:5],
        "repeated and constant columns": np.column_stack([x[:, :6], x[:, :5], np.zeros(200)]),
        "one column": x[:, :1],
        "equal rows": np.zeros((4, 12)),
    }[name]


@pytest.mark.parametrize("name", ["random", "graded", "equal variances", "fewer rows than columns", "repeated and constant columns", "one column", "equal rows"])
def test_directions_of_a_triangle(name):
    x = spread(name)
    r = np.zeros((x.shape[1], x.shape[1]))
    top = np.linalg.qr(x, mode="r")
    r[: len(top)] = top
    values, v = principal_directions(r, 12)
    want = np.linalg.svd(x, compute_uv=False) ** 2
    want = want[want > 1e-20]
    assert len(values) == len(want) and np.allclose(values, want, rtol=1e-9)
    assert np.allclose(v.T @ v, np.eye(len(want)), atol=1e-12)
    assert np.allclose(x.T @ (x @ v), v * values, atol=1e-12 * values.max(initial=1))


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(99_000, 101_000, (300, 5)) * np.array([1, 2, 3, 4, 5])
    x[250:] = x[0]  # copies count each time
    frame = spark.createDataFrame([(k, v.tolist(), 7) for k, v in enumerate(x)], "vec_id long, vector array<long>, component int").repartition(40)
    got = {(r.vec_id, r.component): r for r in whitened_vectors(frame.drop("component"), components=3).collect()}
    assert len(got) == 900
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    for c in (1, 2, 3):
        want = centred @ directions[:, -c] / np.sqrt(values[-c])
        mine = np.array([got[k, c].whitened for k in range(300)])
        assert min(abs(mine - want).max(), abs(mine + want).max()) < 1e-9
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    assert [got[k, 1].deviation for k in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got[0, 1].identity_error < 1e-9
    assert whitened_vectors(frame.limit(0)).count() == 0
    assert whitened_vectors(frame.limit(1)).count() == 0  # one vector has no variance
    assert fit_whitening(frame.selectExpr("CAST(vector AS array<double>) AS vector").limit(0)) is None


def mined(rows, positives, negatives, percent):
    out = set()
    for a, label, v in rows:
        if a % 10 == 0:
            near = sorted((-int(v @ w), b, other) for b, other, w in rows if b != a)
            for p, positive, _ in [n for n in near if n[2] == label][:positives]:
                far = [n for n in near if n[2] != label and percent * -p <= 100 * -n[0] <= 100 * -p]
                out |= {(a, positive, k + 1, b, -p, -s) for k, (s, b, _) in enumerate(far[:negatives])}
    return out


def test_mined_negatives_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 70))
    x = np.round(20 * (centres[rng.integers(0, 6, 400)] + 0.7 * rng.standard_normal((400, 70)))).astype(int)
    x[300:340] = x[0]  # ties
    x[340] = 0
    rows = [(k, int(label), v) for k, (label, v) in enumerate(zip(rng.integers(0, 4, 400), x))]
    odd = [(900, None, x[0].tolist()), (901, 1, None), (None, 1, x[0].tolist()), (902, 1, [None] * 70), (10, 3, (x[10] + 10**6).tolist())]
    frame = spark.createDataFrame([(k, label, v.tolist()) for k, label, v in rows] + odd, "id long, label long, vector array<long>")
    want = mined([r if r[0] != 10 or r[1] < 3 else min(r, (10, 3, x[10] + 10**6), key=lambda t: t[2].tolist()) for r in rows], 3, 4, 60)
    for shard_rows in (10_000, 60):
        got = hard_negatives(frame, "id % 10 = 0", 3, 4, 60, shard_rows).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives(frame.limit(0), "id % 10 = 0").count() == 0


def test_codes_rule_out_most_rows_and_no_near_one():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((50, 64))
    x = centres[rng.integers(0, 50, 5_000)] + 0.3 * rng.standard_normal((5_000, 64))
    codes, left = SignCodes(x), 0
    for q in x[:100]:
        rows = codes.candidates(q, np.arange(len(x)), among_best(5))
        assert set(np.argsort(-(x @ q))[:5]) <= set(rows)
        left += len(rows)
    assert left < 0.05 * 100 * len(x)


def test_negatives_of_vectors_with_odd_components(spark):
    rows = [(0, 1, [0.5, 0.5]), (1, 1, [0.5, 0.25]), (2, 2, [0.4, 0.3]), (3, 2, [float("nan"), 1.0]), (4, 2, None), (5, None, [1.0, 1.0])]
    got = mined_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    grid = {k: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for k, _, v in rows[:3]}
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, int(grid[0] @ grid[1]), int(grid[0] @ grid[2]))]
