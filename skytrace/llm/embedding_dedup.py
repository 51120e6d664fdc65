"""Near-duplicate vectors of one label, by dual traversal of cover trees.

Two unit vectors have a cosine of at least c if they lie at most sqrt(2 - 2c) apart. The
top levels of the tree are distributed: a crowded cell is cut around pivots of its own, again
and again, while that keeps vectors apart. Each vector is a member of its nearest
pivot's cell and visits those other cells that can hold a vector within reach. Inside a
task, members and visitors have cover trees with radii that halve from level to level. Both
trees are descended together, and a pair of nodes is dropped when their centres lie
further apart than both covering radii and the reach allow. Only children of pairs that
are still open are compared. What is left are exactly the pairs within reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.components import connected_components
from skytrace.llm.nearest import matrix, usable
from skytrace.llm.runs import stretches
from skytrace.llm.simhash import spanning_links
from skytrace.session import reuse, store

#: Members of a cell that a task holds at a time; cells with more are dealt over several shards.
SHARD_ROWS = 4_096

#: Cells with more shards than this are cut around pivots, and into how many cells.
FEW_SHARDS, PIVOTS = 4, 32

LEVELS = (1.0, 0.5, 0.25)  # radii of the tree's levels between the root and the points
SLACK = 1e-9  # added to bounds, for rounding


class CoverTree:
    """Points in an order in which every node of every level is one stretch.

    Each level has the first child of every node of the level above, and the centre, covering
    radius and first point of its own nodes. The last level's nodes are the points.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        starts = np.array([0, len(points)])
        for radius in LEVELS:
            children, centre, reach, ends, parts = [0], [], [], [0], []
            for a, b in zip(starts, starts[1:]):
                left = self.order[a:b]
                while len(left):
                    far = distance(points[left[:1]], points[left])[0]
                    inside = far <= radius
                    inside[0] = True
                    centre.append(left[0])
                    reach.append(far[inside].max() if len(left) > 1 else 0.0)
                    parts.append(left[inside])
                    ends.append(ends[-1] + len(parts[-1]))
                    left = left[~inside]
                children.append(len(centre))
            self.order = np.concatenate(parts)
            starts = np.array(ends)
            self.levels.append((np.array(children), points[centre], np.array(reach), starts))
        self.levels.append((starts, points[self.order], np.zeros(len(points)), np.arange(len(points) + 1)))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors (rows of a by rows of b)."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def pairs_within(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Points of ``a`` and of ``b`` whose cosine is at least ``cosine``, as two arrays of row numbers, and how many nodes were compared."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    i, j, compared, found = np.zeros(1, int), np.zeros(1, int), 0, []
    for (children_a, centre_a, radius_a, start_a), (children_b, centre_b, radius_b, start_b) in zip(a.levels, b.levels):
        open_i, open_j = [], []
        cuts = [0, *(np.flatnonzero(np.diff(i)) + 1).tolist(), len(i)] if len(i) else [0]
        for p, q in zip(cuts, cuts[1:]):
            own = np.arange(children_a[i[p]], children_a[i[p] + 1])
            other = np.concatenate([np.arange(children_b[k], children_b[k + 1]) for k in j[p:q]])
            near = distance(centre_a[own], centre_b[other]) <= radius_a[own][:, None] + radius_b[other] + reach
            compared += near.size
            k, m = np.nonzero(near)
            open_i.append(own[k])
            open_j.append(other[m])
        i, j = (np.concatenate(x) if x else np.zeros(0, int) for x in (open_i, open_j))
        # Two nodes of one point each are the points; all others go on to their children.
        single = (start_a[i + 1] - start_a[i] == 1) & (start_b[j + 1] - start_b[j] == 1)
        found.append((start_a[i[single]], start_b[j[single]]))
        i, j = i[~single], j[~single]
    i, j = (np.concatenate(x) for x in zip(*found))
    exact = (a.levels[-1][1][i] * b.levels[-1][1][j]).sum(axis=1) >= cosine
    return a.order[i[exact]], b.order[j[exact]], compared


def _link(cosine: float):
    """Links within shards: members arrive first, then visitors in batches.

    Each output row has an id, how many vectors it links to, and null or an id that the
    link joins it to. Links that repeat what others connect are counted only.
    """

    def result(a, b, ids_a, ids_b, n_a, n_b) -> pa.RecordBatch:
        count: dict[int, int] = {}
        for ids, n in ((ids_a[a], n_b[b]), (ids_b[b], n_a[a])):
            known, at = np.unique(ids, return_inverse=True)
            for i, s in zip(known.tolist(), np.bincount(at, n).astype(int).tolist()):
                count[i] = count.get(i, 0) + s
        forest = list(spanning_links(ids_a[a].tolist(), ids_b[b].tolist()))
        rows = [*((i, s, None) for i, s in count.items()), *((x, 0, y) for x, y in forest)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["id", "links", "joined"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []
        for (*now_in, visits), some in stretches(batches, ["label", "cell", "salt", "visits"]):
            if now_in != shard:
                shard, members = now_in, []
            for k in range(0, len(some), SHARD_ROWS):
                part = some.slice(k, SHARD_ROWS)
                units, *now = matrix(part["unit"]), part["id"].to_numpy(), part["n"].to_numpy()
                tree = CoverTree(units)
                if not visits:
                    i, j, _ = pairs_within(tree, tree, cosine)
                    once = i < j
                    if once.any():
                        yield result(i[once], j[once], now[0], now[0], now[1], now[1])
                for other, held in members:  # a shard's members may come in several batches; each meets those before it
                    i, j, _ = pairs_within(other, tree, cosine)
                    if len(i):
                        yield result(i, j, held[0], now[0], held[1], now[1])
                if not visits:
                    members.append((tree, now))

    return run


def _children(reach: float):
    """Adds the child cells of each row, the nearest pivot's first. A cell's pivots arrive before its rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, pivots = None, []
        for (*now_in, visits), some in stretches(batches, ["label", "cell", "salt", "visits"]):
            if now_in != cell:
                cell, pivots = now_in, []
            if visits < 0:
                pivots.append(matrix(some["unit"]))
                continue
            far = distance(matrix(some["unit"]), np.concatenate(pivots))
            nearest = far.argmin(axis=1)
            # A vector within reach that is nearer to another pivot than to this one's lets that pivot be 2 reaches further at most.
            far_enough = far <= far.min(axis=1, keepdims=True) + 2 * reach
            far_enough[np.arange(len(far)), nearest] = False
            children = [[int(k), *np.flatnonzero(row).tolist()] for k, row in zip(nearest, far_enough)]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(children, pa.list_(pa.int64()))], names=[*some.schema.names, "children"])

    return run


ROW = ["label", "cell", "visits", "id", "n", "unit"]


def deal_to_cells(rows: DataFrame, cosine: float, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Members (``visits`` 0) and visitors (1) of each cell, so that every pair within reach meets in exactly one.

    Of a pair from two child cells the vector from the one with the higher number visits
    the other. Cells whose vectors would visit over a quarter of its children are left whole.
    """
    reach, done = float(np.sqrt(2 - 2 * cosine)) + SLACK, []
    rest = rows.select("label", F.lit(0).cast("long").alias("cell"), F.lit(0).alias("visits"), "id", "n", "unit")
    while True:
        counts = rest.where("visits = 0").groupBy("label", "cell").agg(F.count("*").alias("members"))
        crowded = reuse(counts.where(F.col("members") > FEW_SHARDS * shard_rows).withColumn("salts", F.ceil(F.col("members") / shard_rows)))
        if crowded.isEmpty():
            return reduce(DataFrame.union, done, rest)
        done.append(rest.join(crowded, ["label", "cell"], "left_anti").select(ROW))
        full = rest.join(crowded, ["label", "cell"])
        order = Window.partitionBy("label", "cell").orderBy(F.xxhash64("id"), "id")
        pivots = full.where("visits = 0").withColumn("k", F.row_number().over(order)).where(F.col("k") <= PIVOTS)
        pivots = pivots.withColumn("visits", F.lit(-1)).withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)))
        both = pivots.select(*ROW, "salt").union(full.withColumn("salt", F.pmod(F.xxhash64("id"), "salts")).select(*ROW, "salt"))
        both = both.repartition("label", "cell", "salt").sortWithinPartitions("label", "cell", "salt", "visits")
        kinds = {f.name: f.dataType.simpleString() for f in both.schema}
        placed = store(both.mapInArrow(_children(reach), ", ".join(f"{k} {v}" for k, v in kinds.items()) + ", children array<long>"))
        spread = placed.where("visits = 0").groupBy("label", "cell").agg(F.avg(F.size("children")).alias("visited"))
        whole = reuse(spread.where(F.col("visited") > PIVOTS / 4).select("label", "cell"))
        done.append(placed.join(whole, ["label", "cell"], "left_semi").select(ROW))
        each = placed.join(whole, ["label", "cell"], "left_anti").select("*", F.posexplode("children").alias("place", "child"))
        each = each.where("visits = 1 OR place = 0 OR child < children[0]")
        rest = each.select("label", (F.col("cell") * PIVOTS + F.col("child") + 1).alias("cell"), F.greatest("visits", F.least("place", F.lit(1))).alias("visits"), "id", "n", "unit")
        rest = store(rest)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of ``vectors`` (id long, label int, vector).

    ``n_links`` counts the other rows of the same label with a cosine of at least
    ``cosine`` (which must be above 0); ``component_id`` is the smallest id that links
    reach, and ``kept`` is true for that row. Rows without a label, and vectors that are
    null, zero or not finite, have no links. Equal vectors are compared once.
    """
    good = vectors.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    classes = good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    v = F.col("vector").cast("array<double>")
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    classes = reuse(classes.select("label", "vector", "id", "n", F.transform(v, lambda x: x / length).alias("unit")))
    placed = deal_to_cells(classes, cosine, shard_rows)
    salts = reuse(placed.where("visits = 0").groupBy("label", "cell").agg(F.ceil(F.count("*") / shard_rows).alias("salts")))

    # Members of a crowded cell are dealt over shards and visit those before their own; visitors visit all.
    dealt = placed.join(salts, ["label", "cell"]).withColumn("own", F.when(F.col("visits") == 0, F.pmod(F.xxhash64("id"), "salts")))
    last = F.coalesce("own", F.col("salts") - 1)
    dealt = dealt.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    dealt = dealt.withColumn("visits", F.when(F.col("salt") == F.col("own"), 0).otherwise(1)).select(*ROW, "salt")
    dealt = dealt.repartition("label", "cell", "salt").sortWithinPartitions("label", "cell", "salt", "visits")
    links = reuse(dealt.mapInArrow(_link(cosine), "id long, links long, joined long"))

    groups = connected_components(links.where("joined IS NOT NULL").select("id", "joined"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.select("label", "vector", "id", "n").join(counts, "id", "left").join(groups, "id", "left")
    known = known.select("label", "vector", F.coalesce("component", "id").alias("least"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    out = vectors.join(known, ["label", "vector"], "left").select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
