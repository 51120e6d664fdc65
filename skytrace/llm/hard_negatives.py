"""Hard negatives of anchor vectors, filtered by rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its components, together with
how well it aligns with those signs. What the signs leave over is coded in the same way,
a few times. A popcount of an anchor's bits with a row's signs estimates their inner
product, and the Cauchy-Schwarz inequality bounds what the estimate can miss. Rows whose
interval can't reach an anchor's best ones leave after every second code; only the rows that are
left have their integer inner product computed. The intervals always hold, so the result
is that of comparing all rows.

Rows are dealt to shards by a hash of their id, so no label or group of copies crowds one.
All anchors visit every shard twice: for their positives and, once the positives' scores
are known, for the negatives. They are a stated share of the rows, so the work grows with
anchors times rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.nearest import matrix
from skytrace.llm.runs import stretches
from skytrace.session import reuse

#: Rows that a task holds at a time, on average.
SHARD_ROWS = 16_384

LEVELS = 6  # one-bit codes of each vector; the first leaves about 0.6 of its length, all together 0.12
PLANES = 6  # bits of each rotated component of an anchor
ROUNDING = 1e-9  # share of the vectors' lengths by which computed bounds may be off

Wanted = Callable[[np.ndarray, np.ndarray], np.ndarray]


def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of ``size`` components into a multiple of 64 dimensions."""
    wide = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(13).standard_normal((wide, wide)))[0][:size]


class SignCodes:
    """One-bit codes of the rows of a matrix and their alignments with the rows.

    ``bits[k]`` has the signs of what the first k codes leave of each rotated row,
    ``scale[k]`` its mean size along those signs, and ``rest[k]`` the length left after it.
    """

    def __init__(self, rows: np.ndarray):
        self.turn = rotation(rows.shape[1])
        left = rows @ self.turn
        self.length = np.linalg.norm(left, axis=1)
        self.bits, self.scale, self.rest = [], [], []
        for _ in range(LEVELS):
            positive = left >= 0
            scale = np.abs(left).mean(axis=1)
            left = left - np.where(positive, scale[:, None], -scale[:, None])
            self.bits.append(np.packbits(positive, axis=1).view(np.uint64).T.copy())  # words x rows
            self.scale.append(scale)
            self.rest.append(np.linalg.norm(left, axis=1))

    def candidates(self, anchor: np.ndarray, rows: np.ndarray, wanted: Wanted) -> np.ndarray:
        """Those of the rows with the numbers ``rows`` that ``wanted`` still admits after the last code.

        ``wanted`` gets lower and upper bounds of the rows' inner products with the anchor.
        """
        q = anchor @ self.turn
        low, step = q.min(), (np.ptp(q) or 1.0) / (2**PLANES - 1)
        level = np.round((q - low) / step).astype(np.uint8)
        coarse = low + step * level
        planes = [np.packbits(level >> b & 1).view(np.uint64) for b in range(PLANES)]
        ones = int(level.sum())
        missed, square = np.linalg.norm(q - coarse) + ROUNDING * np.linalg.norm(q), coarse @ coarse
        estimate = np.zeros(len(rows))
        for code, (bits, scale, rest) in enumerate(zip(self.bits, self.scale, self.rest), 1):
            own = bits[:, rows]
            common = np.zeros(len(rows), np.int32)  # sum of the anchor's levels where the row's sign is positive
            positive = np.zeros(len(rows), np.int32)
            for k, word in enumerate(own):
                positive += np.bitwise_count(word)
                for b, plane in enumerate(planes):
                    common += np.bitwise_count(word & plane[k]).astype(np.int32) << b
            along = low * (2 * positive - len(q)) + step * (2 * common - ones)
            estimate = estimate + scale[rows] * along
            if code % 2:
                continue  # one code rules out little, and the test costs as much
            # What is left of a row is orthogonal to its last signs, so only that part of the anchor counts.
            slack = rest[rows] * np.sqrt(np.maximum(square - along**2 / len(q), 0)) + missed * self.length[rows]
            keep = wanted(estimate - slack, estimate + slack)
            rows, estimate = rows[keep], estimate[keep]
        return rows


def _least(low: np.ndarray, k: int) -> float:
    """The k-th largest lower bound: no row below it is among the k best."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def among_best(k: int) -> Wanted:
    return lambda low, high: high >= _least(low, k)


def among_best_between(ranges: list[tuple[float, float]], k: int) -> Wanted:
    """Admits rows that can be among the k best within any of the ranges (both ends included)."""

    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(low), bool)
        for least, most in ranges:
            inside = low[(low >= least) & (high <= most)]
            keep |= (high >= max(least, _least(inside, k))) & (low <= most)
        return keep

    return wanted


def _shard(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a shard, without the rows that can't be among an anchor's best.

    Of rows that share an id the one with the smallest label and vector stays, and of equal
    vectors of a label those with the ``copies`` smallest ids.
    """
    ids, labels, vectors = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.append(True, np.diff(ids[order]) != 0)]
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    _, group = np.unique(np.column_stack([labels, vectors]), axis=0, return_inverse=True)
    order = np.argsort(group, kind="stable")  # by id within a group
    place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    keep = np.sort(order[place < copies])
    return ids[keep], labels[keep], vectors[keep]


def _search(k: int, percent: int | None):
    """Holds the rows of one shard, which come first, and passes all anchors by them.

    Without ``percent`` an anchor gets its k best rows of its own label. With it, the anchor
    brings the scores of its positives, and for each gets the k best rows of other labels
    that reach this share of the score and don't exceed it.
    """

    def best(anchor: int, place: int, rows: np.ndarray, ids: np.ndarray, score: np.ndarray) -> list[tuple[int, int, int, int]]:
        rows = rows[np.lexsort((ids[rows], -score[rows]))[:k]]
        return [(anchor, place, int(ids[r]), int(score[r])) for r in rows]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, codes = None, [], None
        ids = labels = vectors = np.zeros(0, np.int64)
        for (now, asks), some in stretches(batches, ["shard", "asks"]):
            if now != shard:
                shard, parts, codes = now, [], None
            if not asks:
                parts.append((some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["vector"])))
                continue
            if codes is None:
                ids, labels, vectors = _shard(parts, k + 1)
                codes = SignCodes(vectors.astype(float))
            out = []
            for anchor, label, q, scores in zip(some["id"].to_pylist(), some["label"].to_numpy(), matrix(some["vector"]), some["scores"].to_pylist()):
                if percent is None:
                    rows = codes.candidates(q.astype(float), np.flatnonzero((labels == label) & (ids != anchor)), among_best(k))
                    out += best(anchor, 0, np.arange(len(rows)), ids[rows], vectors[rows] @ q)
                    continue
                ranges = [(-(-percent * p // 100), p) for p in scores]
                rows = codes.candidates(q.astype(float), np.flatnonzero(labels != label), among_best_between(ranges, k))
                near, score = ids[rows], vectors[rows] @ q
                for place, (least, most) in enumerate(ranges):
                    out += best(anchor, place, np.flatnonzero((score >= least) & (score <= most)), near, score)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["anchor_id", "place", "id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best of each anchor's rows from all shards, numbered from 1; ties go to the smaller id."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for contrastive training.

    ``rows`` has ``id`` (long), ``label`` (long) and ``vector`` (array of long, all of one
    length); ``is_anchor`` is a condition on them. Scores are inner products, which must fit
    into a long. An anchor's positives are its ``positives`` best other rows of its label.
    For each of them follow the ``negatives`` best rows of other labels that score no higher
    than the positive and at least ``percent`` per cent of it. A positive without any gives
    no row, and neither does an anchor without positives. Ties go to the smaller id.

    Rows with a null in any of the columns or components take no part. Of rows that share an
    id, the one with the smallest label and vector counts.
    """
    good = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").select("id", "label", "vector")
    shards = good.count() // shard_rows + 1
    none = F.array().cast("array<long>").alias("scores")
    held = good.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "id", "label", "vector", none)
    anchors = good.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")

    def search(asked: DataFrame, k: int, percent: int | None) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
        sent = asked.select(everywhere, F.lit(1).alias("asks"), "id", "label", "vector", "scores")
        both = held.union(sent).repartition("shard").sortWithinPartitions("shard", "asks")
        return _best(both.mapInArrow(_search(k, percent), "anchor_id long, place long, id long, score long"), k)

    near = reuse(search(anchors.select("*", none), positives, None))
    ranked = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))
    asked = anchors.join(ranked, anchors["id"] == ranked["anchor_id"])
    far = search(asked, negatives, percent)
    pairs = near.select("anchor_id", F.col("rank").alias("positive_rank"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    far = far.select("anchor_id", (F.col("place") + 1).alias("positive_rank"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(far, ["anchor_id", "positive_rank"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
