"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint's 64 bits are cut into 2t + 1 segments that lie on a ring, where t
is the largest number of differing bits that still links. If two fingerprints
differ in at most t bits, there is a segment from which every chain of l
consecutive segments holds at most l * t / (2t + 1) of the differences. Its first
two segments must then be equal, which gives the key that brings candidates
together; longer chains prune them before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytrace.llm.components import connected_components
from skytrace.llm.runs import whole_runs
from skytrace.session import reuse

#: Buckets with more distinct fingerprints than this are linked through shared neighbours instead.
BUCKET_ROWS = 20_000


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are what ASCII white space separates, with A-Z in lower case. A text of
    fewer words than a shingle is one shingle; a text without words has
    fingerprint zero. A bit is set if it is set in more than half the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    for _ in range(0, n, 1 << 16):
        block = np.fromiter(map(xxh64_intdigest, islice(shingles, 1 << 16), repeat(42)), np.uint64)
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint column (long) of a text column; see ``fingerprint_of``."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of(text)


def ring_masks(max_bits: int) -> list[int]:
    """Bit masks of the ring's segments, as unsigned integers."""
    edges = np.linspace(0, 64, 2 * max_bits + 2).round().astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _near(x: np.ndarray, start: np.ndarray, masks: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether differences ``x`` pass each chain from their start segment, and then the full check."""
    passed, total = np.ones(len(x), bool), np.zeros(len(x), np.int64)
    for length in range(1, len(masks) + 1):
        at = np.flatnonzero(passed)
        total[at] += np.bitwise_count(x[at] & masks[(start[at] + length - 1) % len(masks)])
        passed[at] = total[at] * len(masks) <= length * max_bits
    return passed


def spanning_links(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """The links that join what earlier links have not joined yet."""
    top: dict[int, int] = {}

    def root(x: int) -> int:
        while (y := top.get(x, x)) != x:
            top[x] = top.get(y, y)
            x = y
        return x

    for x, y in zip(a, b):
        p, q = root(x), root(y)
        if p != q:
            top[max(p, q)] = min(p, q)
            yield x, y


def _link_buckets(max_bits: int):
    masks = np.array(ring_masks(max_bits), np.uint64)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_runs(batches, ["start", "key"]):
            start, key, first = (t[c].to_numpy() for c in ("start", "key", "first"))
            bits = t["fingerprint"].to_numpy().view(np.uint64)
            at = np.arange(len(key))
            for step in range(1, len(key)):
                # Rows that still have a row of their own bucket ``step`` places on.
                at = at[at + step < len(key)]
                at = at[(key[at] == key[at + step]) & (start[at] == start[at + step])]
                if not len(at):
                    break
                hit = at[_near(bits[at] ^ bits[at + step], start[at], masks, max_bits)]
                if len(hit):
                    found = list(spanning_links(first[hit].tolist(), first[hit + step].tolist()))
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return link


def near_links(firsts: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most ``max_bits`` differing bits.

    ``firsts`` has each distinct ``fingerprint`` once, with an id in ``first``.
    Links that repeat what others already connect may be left out, so a group of
    near copies doesn't yield all its pairs.
    """
    if not max_bits:
        return firsts.select(F.col("first").alias("a"), F.col("first").alias("b")).limit(0)
    masks = ring_masks(max_bits)
    keys = [
        F.struct(F.lit(k).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m | masks[(k + 1) % len(masks)]))).alias("key"))
        for k, m in enumerate(masks)
    ]
    keyed = firsts.select("fingerprint", "first", F.inline(F.array(*keys)))
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["start", "key"])
    near = (
        shared.where(F.col("n") <= bucket_rows)
        .select("start", "key", "fingerprint", "first")
        .repartition("start", "key")
        .sortWithinPartitions("start", "key", "fingerprint")
        .mapInArrow(_link_buckets(max_bits), "a long, b long")
    )
    return near.union(_neighbour_links(shared.where(F.col("n") > bucket_rows), max_bits))


def _neighbour_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """The same links for crowded buckets, in steps that grow only with the number of rows.

    Two fingerprints differ in at most t bits if and only if some value lies at most
    t // 2 flipped bits from one and at most t - t // 2 from the other. All rows near a
    value are linked to the first row that is in its closer reach.
    """
    flips = F.array(*(F.lit(_signed(1 << k)) for k in range(64)), F.lit(0).cast("long"))

    def wider(reach):
        return F.array_distinct(F.flatten(F.transform(reach, lambda v: F.transform(flips, lambda f: v.bitwiseXOR(f)))))

    reach = [F.array(F.col("fingerprint"))]
    for _ in range(max_bits - max_bits // 2):
        reach.append(wider(reach[-1]))
    rows = crowded.select("fingerprint", "first").distinct()
    least = rows.select("first", F.explode(reach[max_bits // 2]).alias("value")).groupBy("value").agg(F.min("first").alias("b"))
    spread = rows.select(F.col("first").alias("a"), F.explode(reach[-1]).alias("value"))
    return spread.join(least, "value").where("a != b").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    ``fingerprint`` is a long; ``component_id`` is the smallest id that links of at
    most ``max_bits`` differing bits reach, the document's own included. Texts that
    are null or have no words share fingerprint zero and are linked like any others.
    A document with a null id has a fingerprint and takes its group's component.
    Rows that repeat an id are kept.
    """
    marked = reuse(docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`"), shingle_words).alias("fingerprint")))
    firsts = reuse(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = connected_components(near_links(firsts.where("first IS NOT NULL"), max_bits))
    whole = firsts.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(whole, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
