"""Packing documents into token sequences of one length, lexically close ones together.

Documents are dealt over shards of about one size by a tree over their terms, so that
lexically close ones mostly meet, however large the corpus is. Each shard has an inverted
index with BM25 weights, whose document frequencies and mean length come from the whole
corpus. A seed document asks the index for the shard's nearest unused documents by all of
its terms, which fill its window one after the other. A document that reaches over the end
of a window is cut there, and its rest begins the next one, so only the last window of a
shard has room left.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.session import reuse

#: Documents of a shard, on average.
SHARD_DOCS = 4_096

#: Dimensions of the points by which documents are dealt to shards.
DIMENSIONS = 64

#: Documents for each shard, on average, from which the tree over the points is grown.
SHARD_SAMPLE = 64

#: Neighbours that are sorted at once; the others follow when these don't fill a window.
FIRST_NEIGHBOURS = 64

K1, B = 1.2, 0.75  # BM25's usual constants

#: Terms of a shard whose weights are kept as a matrix, at most.
COMMON_TERMS = 96

#: Characters that stand for the bytes 0 to 255 in byte-level vocabularies: printable ones for themselves, others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = [chr(b) if b in _PRINTED else chr(256 + b - sum(p < b for p in _PRINTED)) for b in range(256)]

#: Texts of characters that no other form of composition or of lower case exists for: Latin up to U+017F without the dotted I, and punctuation.
PLAIN = re.compile("[\t-\r -~\xa1-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e]*")
SPACES = "\t\n\x0b\x0c\r "
LETTERS, DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe"

#: What stands between words of letters in lower-case text: a shortened English ending, one digit, or other characters.
BETWEEN = re.compile(f"[^\0{LETTERS}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=[{DIGITS}])|[^\0{LETTERS}{DIGITS}]*)")

_encoders: dict[str, WordIds] = {}


class WordIds:
    """Ids of texts as bytes, for tokenizers that drop white space and case and mark word ends.

    A zero byte takes the place of the mark, so that a byte-pair encoder without such
    marks gives the same ids, several times as fast. Texts with characters outside
    ``PLAIN`` or with special tokens go to the tokenizer's own library. Nothing is kept
    between texts.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = id_type(self.tokenizer.get_vocab_size())
        definition = json.loads(tokenizer_json)
        self.special = [t["content"] for t in definition["added_tokens"]]
        vocabulary, byte = definition["model"]["vocab"], {c: bytes([b]) for b, c in enumerate(BYTE_CHARS)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in definition["model"]["merges"]]
        rank: dict[bytes, int] = {}
        ids = []
        for token in [*BYTE_CHARS, *[c + "</w>" for c in BYTE_CHARS[1:]], *merged]:
            word = token.removesuffix("</w>")
            rank[b"".join(map(byte.__getitem__, word)) + b"\0" * (word != token)] = len(ids)
            ids.append(vocabulary[token])
        self.ids = np.array(ids, self.width)
        self.pairs = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=rank, special_tokens={})
        probe = "It's one\nTWO,  34 stra\xdfe... \"'re'real\""
        if self._plain(probe) != self._library(probe):
            raise ValueError("only tokenizers that drop white space and case and mark word ends are supported")

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width).tobytes()

    def _plain(self, text: str) -> bytes:
        text = text.lower()
        for space in SPACES:
            text = text.replace(space, "\0")
        return self.ids[self.pairs.encode_to_numpy(BETWEEN.sub("\0\\g<0>\0", text) + "\0")].tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        text = text or ""
        plain = PLAIN.fullmatch(text) and not any(s in text for s in self.special)
        return self._plain(text) if plain else self._library(text)


def id_type(vocabulary: int) -> np.dtype:
    """The smallest little-endian integer that holds every id."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def encode_documents(spark: SparkSession, text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Ids of each text and then ``end_id``, as bytes of the tokenizer's ``id_type``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    key = hashlib.sha256(definition.encode()).hexdigest()
    sent = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _encoders:
            _encoders[key] = WordIds(sent.value)
        words = _encoders[key]
        end = np.array([end_id], words.width).tobytes()
        for batch in batches:
            yield pa.array([words.encode(text.as_py()) + end for text in batch], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def _distinct(docs: Iterable[np.ndarray], vocabulary: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each document and how often it has them, in an order that only depends on the document."""
    place = np.zeros(vocabulary, np.int64)
    for ids in docs:
        own = np.arange(len(ids))
        place[ids] = own
        terms = ids[place[ids] == own]
        place[terms] = own[: len(terms)]
        yield terms, np.bincount(place[ids])


def _term_counts(width: np.dtype, vocabulary: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for terms, _ in _distinct((np.frombuffer(ids.as_py(), width) for ids in batch["ids"]), vocabulary):
                docs[terms] += 1
        seen = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(docs[seen])], names=["term", "docs"])

    return count


def _weights(docs: list[np.ndarray], idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each document, one document after the other, their BM25 weights, and where each document ends."""
    found = [*_distinct(docs, len(idf))]
    size = np.array([len(t) for t, _ in found])
    term = np.concatenate([t for t, _ in found]).astype(np.int64)
    count = np.concatenate([c for _, c in found]).astype(np.float32)
    length = np.repeat(np.array([len(d) for d in docs], np.float32), size)
    return term, idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_length)), np.cumsum(size)


class ContentTree:
    """Deals documents to shards by their terms.

    A document's point is the weighted sum of random directions, one for each term. The
    tree cuts a sample of the points in two, between two centres, until a part is worth
    one shard. Points that can't be told apart, as those of copies, share several shards.
    """

    def __init__(self, idf: np.ndarray, mean_length: float):
        self.idf, self.mean_length = idf, mean_length
        self.directions = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (len(idf), DIMENSIONS))
        self.normals: list[np.ndarray] = []
        self.edges: list[float] = []
        self.below: list[list[int]] = []  # the nodes on both sides of a plane; leaf k is -1 - k
        self.leaves: list[tuple[int, int]] = []  # first shard and number of shards

    def points(self, docs: list[np.ndarray]) -> np.ndarray:
        term, weight, ends = _weights(docs, self.idf, self.mean_length)
        weight *= self.idf[term]
        spans = [slice(a, b) for a, b in zip([0, *ends[:-1]], ends)]
        sums = np.stack([weight[s] @ self.directions[term[s]].astype(np.float32) for s in spans])
        return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float16)

    def grow(self, x: np.ndarray, shards: float) -> int:
        """The node over points ``x``, which stand for so many shards; the first one grown is the root."""
        ways = max(1, round(shards))
        normal, middle = _plane(x) if ways > 1 and len(x) else (np.zeros(DIMENSIONS, np.float32), 0)
        at = np.round(x @ normal, 4)  # those of equal points may differ in the last digits
        values = np.unique(at)
        if len(values) < 2:
            self.leaves.append((sum(self.leaves[-1]) if self.leaves else 0, ways))
            return -len(self.leaves)
        k = np.clip(np.searchsorted(values, np.clip(middle, *np.quantile(at, [0.3, 0.7]))), 1, len(values) - 1)
        edge = (values[k - 1] + values[k]) / 2
        node = len(self.edges)
        self.normals.append(normal)
        self.edges.append(edge)
        self.below.append([0, 0])
        for side, part in enumerate((x[at < edge], x[at >= edge])):
            self.below[node][side] = self.grow(part, shards * len(part) / len(x))
        return node

    def shards(self, docs: list[np.ndarray], deal: np.ndarray) -> np.ndarray:
        """Shard of each document; ``deal`` are numbers that choose among the shards of a leaf."""
        node = np.full(len(docs), 0 if self.edges else -1)
        if self.edges:
            x, normals, edges, below = self.points(docs).astype(np.float32), np.stack(self.normals), np.array(self.edges), np.array(self.below)
            while len(inner := np.flatnonzero(node >= 0)):
                at = node[inner]
                above = np.einsum("ij,ij->i", x[inner], normals[at]) >= edges[at]
                node[inner] = below[at, above.astype(int)]
        first, ways = np.array(self.leaves)[-1 - node].T
        return first + deal % ways


def _plane(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Normal of the plane halfway between the centres of two groups of points, and its place along the normal; zeros if all points are equal."""
    a = x[np.argmax(((x - x.mean(0)) ** 2).sum(1))]
    b = x[np.argmax(((x - a) ** 2).sum(1))]
    for _ in range(10):
        nearer = ((x - a) ** 2).sum(1) < ((x - b) ** 2).sum(1)
        if nearer.all() or not nearer.any():
            break
        a, b = x[nearer].mean(0), x[~nearer].mean(0)
    normal = (b - a) / max(np.linalg.norm(b - a), 1e-9)
    return normal, float((a + b) @ normal / 2)


class ShardIndex:
    """Inverted index of one shard with a BM25 weight for each posting.

    Weights are multiples of 2^-30, so that their sums are exact in any order and copies tie.

    The most common terms would have most of the postings. Their weights form a matrix
    instead, with a row for each document.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.terms, weight, self.ends = _weights(docs, idf, mean_length)
        weight = np.round(weight.astype(float) * 2**30) / 2**30
        doc = np.repeat(np.arange(len(docs)), np.diff(self.ends, prepend=0))
        having = np.bincount(self.terms, minlength=len(idf))
        common = np.argsort(-having, kind="stable")[:COMMON_TERMS]
        common = common[having[common] > len(docs) / 8]
        self.column = np.full(len(idf), -1)
        self.column[common] = np.arange(len(common))
        column = self.column[self.terms]
        dense = column >= 0
        self.matrix = np.zeros((len(docs), len(common)))
        self.matrix[doc[dense], column[dense]] = weight[dense]
        self.row_doc = np.arange(len(docs))
        rare = np.flatnonzero(~dense)
        rare = rare[np.argsort(self.terms[rare], kind="stable")]
        self.doc, self.weight = doc[rare], weight[rare]
        self.start = np.searchsorted(self.terms[rare], np.arange(len(idf) + 1))

    def _drop_used(self, unused: np.ndarray) -> None:
        keep = unused[self.doc]
        self.start = np.append(0, np.cumsum(keep))[self.start]
        self.doc, self.weight = self.doc[keep], self.weight[keep]
        rows = unused[self.row_doc]
        self.row_doc, self.matrix = self.row_doc[rows], self.matrix[rows]

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with the seed, best first (ties in shard order)."""
        if 4 * np.count_nonzero(unused) < 3 * len(self.row_doc):
            self._drop_used(unused)
        terms = self.terms[self.ends[seed - 1] if seed else 0 : self.ends[seed]]
        column = self.column[terms]
        rare = terms[column < 0]
        spans = [slice(a, b) for a, b in zip(self.start[rare].tolist(), self.start[rare + 1].tolist())] or [slice(0)]
        found = np.concatenate([self.doc[s] for s in spans])
        score = np.bincount(found, np.concatenate([self.weight[s] for s in spans]), len(unused)).astype(float)
        shared = np.zeros(self.matrix.shape[1])
        shared[column[column >= 0]] = 1
        score[self.row_doc] += self.matrix @ shared
        score[~unused] = 0
        least = np.partition(score, -FIRST_NEIGHBOURS)[-FIRST_NEIGHBOURS] if len(score) > FIRST_NEIGHBOURS else 0
        for some in (score >= least, score < least):
            found = np.flatnonzero(some & (score > 0))
            yield from found[np.argsort(-score[found], kind="stable")].tolist()


def pack_shard(docs: list[np.ndarray], index: ShardIndex, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece."""
    unused = np.ones(len(docs), bool)
    sequence = offset = 0
    following = 0
    queue: Iterator[int] = iter(())
    for _ in range(len(docs)):
        doc = next((d for d in queue if unused[d]), None)
        if doc is None:
            while not unused[following]:
                following += 1
            doc = following
        unused[doc] = False
        start, size, n = 0, len(docs[doc]), 0
        while start < size:
            n = min(size - start, length - offset)
            yield doc, start, n, sequence, offset
            start, offset = start + n, offset + n
            if offset == length:
                sequence, offset = sequence + 1, 0
        if not offset:
            queue = iter(())
        elif n == offset:  # the open window begins with this document
            queue = index.neighbours(doc, unused)


def _deal(coded: DataFrame, width: np.dtype, tree: ContentTree, shards: int, shard_docs: int) -> DataFrame:
    """``coded`` with the ``shard`` of each document; the driver gets some bytes for each document of the corpus."""
    spark, mark = coded.sparkSession, F.xxhash64("id", "ids")

    def parts(ids: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        for k in range(0, len(ids), 500):
            yield k, [np.frombuffer(x, width) for x in ids[k : k + 500].to_pylist()]

    if shards == 1:
        return coded.withColumn("shard", F.lit(0).cast("long"))
    unfitted = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("binary")
    def point(ids: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for _, docs in parts(ids) for x in unfitted.value.points(docs)], pa.binary())

    sample = coded.where(F.pmod(mark, F.lit(max(1, shard_docs // SHARD_SAMPLE))) == 0).select(point("ids").alias("point")).toArrow()
    points = sorted(sample["point"].to_pylist())  # in an order that doesn't depend on partitions
    tree.grow(np.frombuffer(b"".join(points), np.float16).reshape(-1, DIMENSIONS).astype(np.float32), shards)
    grown = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("long")
    def shard(ids: pa.Array, deal: pa.Array) -> pa.Array:
        deal = deal.to_numpy(zero_copy_only=False)
        return pa.array([s for k, docs in parts(ids) for s in grown.value.shards(docs, deal[k : k + 500]).tolist()], pa.int64())

    return coded.withColumn("shard", shard("ids", mark))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text", shard_docs: int = SHARD_DOCS) -> DataFrame:
    """One row for each piece of a document in a sequence of ``length`` tokens.

    Columns: the id, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence). A text's tokens are those of the tokenizer
    library without added special tokens, and then ``end_id``; a null text has only that
    one. Every token lies in exactly one piece.
    Rows that repeat an id are packed one by one. Documents that are equally near to a
    seed follow in the order of their ids, then of their tokens.
    """
    spark = docs.sparkSession
    key = docs.schema[id_col].dataType
    ids = encode_documents(spark, F.col(f"`{text_col}`"), tokenizer_path, end_id)
    coded = reuse(docs.select(F.col(f"`{id_col}`").alias("id"), ids.alias("ids")))
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    width = id_type(vocabulary)
    count, size = coded.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    terms = coded.select("ids").mapInArrow(_term_counts(width, vocabulary), "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    frequency = np.zeros(vocabulary)
    for r in terms.collect():  # one row for each id of the vocabulary at most
        frequency[r.term] = r.docs
    idf = np.log(1 + (count - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    mean_length = (size or 0) / width.itemsize / max(count, 1)
    sent = spark.sparkContext.broadcast((idf, mean_length))

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("ids", "ascending")])
        tokens = [np.frombuffer(x, width) for x in shard["ids"].to_pylist()]
        pieces = list(pack_shard(tokens, ShardIndex(tokens, *sent.value), length))
        doc, start, n, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        cut = pa.array([tokens[d][s : s + k].astype("<u4").tobytes() for d, s, k, _, _ in pieces], pa.binary())
        total = np.array([len(t) for t in tokens])[doc]
        first = shard["shard"][0].as_py() << 32
        return pa.table([shard["id"].take(pa.array(doc)), start, n, cut, total, sequence + first, offset], names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    dealt = _deal(coded, width, ContentTree(idf, mean_length), count // shard_docs + 1, shard_docs)
    return dealt.groupBy("shard").applyInArrow(run, f"`{id_col}` {key.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
