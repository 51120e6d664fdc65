"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are grouped by length, each group up to twice as long as the last, so that one very long vector doesn't
press all others into one cell. In each group they get one more component so that all have
the same length; the largest inner product is then the smallest Euclidean distance. Each
hash table cuts the space into cells by a few random projections. A query visits its own
cell and then the cells around it, in the order in which they are likely to hold near
vectors. Only the rows of visited cells are looked up, and those found in any table are ranked by
their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.runs import stretches
from skytrace.session import reuse

#: Indexed vectors that a task holds at a time. Each shard answers a query with its k best
#: rows, so fewer, larger shards leave less to merge.
SHARD_ROWS = 32_768

FOUND = "query_id long, id long, score double"


@dataclass(frozen=True)
class HashTables:
    """``tables`` hash tables of ``hashes`` projections each (8 at most), with cells ``width`` times a vector's length wide.

    A query visits ``probes`` cells of each table (3 ** hashes at most). More probes
    find more and cost more.
    """

    tables: int = 2
    hashes: int = 7
    width: float = 2.0
    probes: int = 600
    seed: int = 0

    def _project(self, x: np.ndarray) -> np.ndarray:
        """Projections (rows x tables x hashes) of vectors of length 1 at most, in cell widths."""
        rng = np.random.default_rng(self.seed)
        lines = rng.standard_normal((x.shape[1] + 1, self.tables * self.hashes))
        shift = rng.uniform(0, 1, self.tables * self.hashes)
        rest = np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0))
        at = (x @ lines[:-1] + rest[:, None] * lines[-1]) / self.width + shift
        return at.reshape(len(x), self.tables, self.hashes)

    def cells(self, x: np.ndarray, longest: dict[int, float]) -> np.ndarray:
        """Cell number in each table (rows x tables); ``longest`` has the largest length in each group."""
        group = length_group(x)[0]
        scale = np.array([longest[g] for g in group.tolist()])
        return self._number(np.floor(self._project(x / scale[:, None]))) + group_offset(group)[:, None]

    def visits(self, x: np.ndarray, groups: list[int]) -> np.ndarray:
        """Cells that each query visits (rows x tables x probes of each group of lengths), likeliest first within a group.

        A cell one step off in some projections is the likelier to hold near vectors, the
        smaller the squared distances from the query to the borders crossed.
        """
        at = self._project(x / np.linalg.norm(x, axis=1, keepdims=True) * (1 - 1e-12))
        home = np.floor(at)
        steps = np.array(list(product((-1, 0, 1), repeat=self.hashes)))
        below = (at - home) ** 2
        cost = below @ (steps == -1).T + (1 - (at - home)) ** 2 @ (steps == 1).T
        best = np.argsort(cost, axis=2, kind="stable")[:, :, : self.probes]
        number = self._number(home[:, :, None] + steps[best])
        return np.concatenate([number + group_offset(np.array(g)) for g in groups], axis=2)

    def _number(self, cell: np.ndarray) -> np.ndarray:
        return (cell.astype(np.int64) + 32) @ (64 ** np.arange(self.hashes, dtype=np.int64))


def length_group(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group and length of each vector. A group ends at three quarters of a power of two, as many lengths lie around 1."""
    length = np.linalg.norm(x, axis=1)
    return np.frexp(length / 0.75)[1], length


def group_offset(group: np.ndarray) -> np.ndarray:
    """What a group of lengths adds to its cells' numbers, which lie below 2^48."""
    return (group.astype(np.int64) + 2_048) << 48


def finite(vector: Column) -> Column:
    """True for vectors that are neither null nor empty and have only finite components."""
    v = vector.cast("array<double>")
    known = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(known & (F.size(v) > 0), F.lit(False))


def usable(vector: Column) -> Column:
    """True for finite vectors that aren't zero."""
    return finite(vector) & F.coalesce(F.exists(vector.cast("array<double>"), lambda x: x != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


class CellIndex:
    """The rows of a shard in the order of their cells."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        rows, ids, cells = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(cells, kind="stable")
        self.rows, self.ids = rows[order], ids[order]
        self.cells, start = np.unique(cells[order], return_index=True)
        self.ends = np.append(start, len(cells))

    def look_up(self, cells: np.ndarray) -> np.ndarray:
        """Numbers of the rows in the given cells; of all rows if none are given."""
        if not len(cells):
            return np.arange(len(self.rows))
        at = np.searchsorted(self.cells, cells)
        at = at[(at < len(self.cells)) & (self.cells[np.minimum(at, len(self.cells) - 1)] == cells)]
        start, size = self.ends[at], self.ends[at + 1] - self.ends[at]
        return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())

    def best(self, query: np.ndarray, query_id: int, cells: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows in the given cells, the query's own row left out."""
        found = self.look_up(cells)
        found = found[self.ids[found] != query_id]
        rough = self.rows[found] @ query
        if len(found) > k:
            slack = 1e-9 * np.abs(rough).max()
            found = found[rough >= np.partition(rough, -k)[-k] - slack]
        score = (self.rows[found] * query).sum(axis=1)  # summed alike for all rows, so copies tie exactly
        order = np.lexsort((self.ids[found], -score))[:k]
        return self.ids[found][order], score[order]


def _match(k: int):
    """Holds the rows of one shard, which come first, and passes the shard's queries by them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for (*now, is_query), some in stretches(batches, ["table", "part", "salt", "is_query"]):
            if now != shard:
                shard, parts, index = now, [], None
            if not is_query:
                parts.append((matrix(some["vector"]), some["id"].to_numpy(), matrix(some["cells"])[:, 0]))
                continue
            if not parts:
                continue
            index = index or CellIndex(parts)
            queries = some["id"].to_pylist()
            found = [index.best(v, q, np.array(c, np.int64), k) for v, q, c in zip(matrix(some["vector"]), queries, some["cells"].to_pylist())]
            ids, score = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, [len(i) for i, _ in found]), pa.int64()), pa.array(ids, pa.int64()), pa.array(score)], names=["query_id", "id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, hashing: HashTables = HashTables(), shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, id, score): the k rows with the largest inner product found for each query.

    Both inputs have columns ``id`` (long) and ``vector``; a query is not compared with
    the row of its own id. Ranks start at 1, and ties go to the smaller id. Vectors that
    are null, zero or not finite take no part, and all others must have one length.
    Rows that repeat an id are compared one by one, and the best of them counts. Queries for
    which the visited cells hold fewer than k rows are compared with every row.
    """
    clean = lambda df: df.where(usable(F.col("vector")) & F.col("id").isNotNull()).select("id", F.col("vector").cast("array<double>").alias("vector"))
    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    rows = reuse(clean(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    queries = reuse(clean(queries).dropDuplicates(["id"]))
    count = rows.count()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")

    @F.arrow_udf("struct<group:int,length:double>")
    def group(v: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in length_group(matrix(v))], ["group", "length"])

    sizes = rows.select(group("vector").alias("g")).groupBy("g.group").agg(F.max("g.length").alias("longest"))
    longest = {r.group: r.longest for r in sizes.collect()}  # one for each power of two at most

    @F.arrow_udf("array<long>")
    def cells(v: pa.Array) -> pa.Array:
        return pa.array(list(hashing.cells(matrix(v), longest)), pa.list_(pa.int64()))

    @F.arrow_udf("array<array<long>>")
    def visits(v: pa.Array) -> pa.Array:
        return pa.array(hashing.visits(matrix(v), sorted(longest)).tolist(), pa.list_(pa.list_(pa.int64())))

    parts = count // shard_rows + 1
    part = F.pmod(F.xxhash64("cell"), F.lit(parts)).alias("part")
    stored = rows.select("id", "vector", F.posexplode(cells("vector")).alias("table", "cell")).select("id", "vector", "table", "cell", part)
    stored = reuse(stored)
    # A part that one crowded cell fills is dealt over several shards.
    shards = stored.groupBy("table", "part").agg(F.ceil(F.count("*") / (2 * shard_rows)).alias("salts"))
    shard_of = F.pmod(F.xxhash64("id"), F.col("salts")).alias("salt")
    stored = stored.join(shards, ["table", "part"]).select("table", "part", shard_of, F.lit(0).alias("is_query"), "id", "vector", F.array("cell").alias("cells"))

    def search(asked: DataFrame) -> DataFrame:
        sent = asked.join(shards, ["table", "part"]).select(
            "table", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), F.lit(1).alias("is_query"), "id", "vector", "cells"
        )
        both = stored.union(sent).repartition("table", "part", "salt").sortWithinPartitions("table", "part", "salt", "is_query")
        return both.mapInArrow(_match(k), FOUND)

    probed = queries.select("id", "vector", F.posexplode(visits("vector")).alias("table", "visited"))
    by_part = F.transform("visited", lambda c: F.struct(F.pmod(F.xxhash64(c), F.lit(parts)).alias("part"), c.alias("cell")))
    probed = probed.withColumn("visited", by_part).select("*", F.explode(F.array_distinct("visited.part")).alias("part"))
    own = F.transform(F.filter("visited", lambda v: v["part"] == F.col("part")), lambda v: v["cell"])
    found = reuse(search(probed.select("table", "part", "id", "vector", own.alias("cells"))))
    full = found.select("query_id", "id").distinct().groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(full, queries["id"] == full["query_id"], "left_anti")
    if count > 1 and not short.isEmpty():
        all_parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
        everywhere = short.select(F.lit(0).alias("table"), all_parts, "id", "vector", F.array().cast("array<long>").alias("cells"))
        found = found.union(search(everywhere))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
