"""Token counts of whole texts, looked up per pre-token on the map side.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its
leading space, a run of digits, a run of signs) and then encodes each one on its
own, so a text's token count is the sum of its pre-tokens' lengths. Two tiers
answer those lengths inside each task, and no pre-token is ever shuffled:

1. a compact table of frequent pre-tokens, broadcast once. It holds the
   vocabulary entries that are pre-tokens themselves, which are the most
   frequent ones by the way a BPE vocabulary is made. Its size is bounded by the
   vocabulary's.
2. a cache in each Python worker, which asks the tokenizer library for what the
   table lacks and starts over when it reaches ``CACHE_ENTRIES``.
"""

from __future__ import annotations

import hashlib
import json
import os

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE tokenizers of this family cut a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Most pre-tokens that a worker's cache holds at a time; bounds memory only.
CACHE_ENTRIES = 400_000

_counters: dict[str, PreTokenCounter] = {}


def frequent_lengths(tokenizer) -> dict[str, int]:
    """Lengths of the vocabulary entries that are single pre-tokens."""
    words = [tokenizer.decode([i], skip_special_tokens=False) for i in tokenizer.get_vocab(with_added_tokens=False).values()]
    whole = [w for w in words if "�" not in w and PRE_TOKEN.fullmatch(w) and PRE_TOKEN.findall(w) == [w]]
    found = tokenizer.encode_batch(whole, add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(whole, found)}


class PreTokenCounter:
    """Counts tokens of texts from the frequent table, a cache and the library."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent = frequent
        self.cache = dict(frequent)

    def count_all(self, texts: list[str | None]) -> list[int]:
        return [self.count(t) if t else 0 for t in texts]

    def count(self, text: str) -> int:
        if any(s in text for s in self.specials):
            # The library cuts at special strings before it forms pre-tokens.
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = PRE_TOKEN.findall(text)
        try:
            return sum(map(self.cache.__getitem__, parts))
        except KeyError:
            self._learn(parts)
            return sum(map(self.cache.__getitem__, parts))

    def _learn(self, parts: list[str]) -> None:
        new = [p for p in set(parts) if p not in self.cache]
        if len(self.cache) + len(new) > CACHE_ENTRIES:
            self.cache = dict(self.frequent)
            new = [p for p in set(parts) if p not in self.cache]
        for p, e in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.cache[p] = len(e.ids)


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A function from a text column to its token count (long; null counts 0).

    ``tokenizer_path`` is a ``.json`` file of the ``tokenizers`` library with
    byte-level pre-tokens, read here and sent to the workers. Counts equal the
    library's, without begin, end or added special tokens; special strings
    inside a text count as the library counts them by default.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    pre = json.loads(definition).get("pre_tokenizer") or {}
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        raise ValueError(f"{tokenizer_path} doesn't cut texts into byte-level pre-tokens")
    key = hashlib.sha256(definition.encode()).hexdigest()
    sent = spark.sparkContext.broadcast((definition, frequent_lengths(Tokenizer.from_str(definition))))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if key not in _counters:
            _counters[key] = PreTokenCounter(*sent.value)
        counts = (n for k in range(0, len(texts), 500) for n in _counters[key].count_all(texts[k : k + 500].to_pylist()))
        return pa.array(counts, pa.int64())

    def apply(text: Column) -> Column:
        return count(text)

    return apply
