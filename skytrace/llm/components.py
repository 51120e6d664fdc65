"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.session import discard, store


def _large_star(links: DataFrame, written: list[str]) -> DataFrame:
    """Links every larger neighbour of a node to the smallest one around that node."""
    both = links.union(links.select("b", "a"))
    least = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), written)
    return store(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), written)


def _small_star(links: DataFrame, written: list[str]) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them (every link here has a > b)."""
    least = store(links.groupBy("a").agg(F.min("b").alias("m")), written)
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): for each linked id the smallest id that links reach from it.

    ``links`` has two columns of ids of one type; order, repeats, nulls and
    self-links don't matter. Ids without a link to another id are left out. Both
    steps aggregate before they shuffle. The aggregate is written before its links are joined
    with it, so adaptive execution can split a node with very many links. The table shrinks to one row per node;
    the number of passes grows with the logarithm of the longest chain. Each pass reads written
    tables, so that small ones take few tasks, and deletes those of the pass before.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where((a != b))
    read: list[str] = []
    links = store(links.distinct(), read)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b")
            ).distinct()
        before, passed = state, read
        read = []
        links = store(_small_star(_large_star(links, passed), passed), read)
        discard(links.sparkSession, passed)
