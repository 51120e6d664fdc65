"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Encoding cuts a text into units that begin with white space, because no piece
of such a vocabulary reaches from a word into the space after it. Units that a
worker has not met before are encoded together: their characters lie in one flat
symbol array, and each round finds every unit's best pair, merges it at its
leftmost places and closes the gaps, until no pair is left in the vocabulary
(see ``merges``).
Ids and decoded texts equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.merges import MergeTable, cut

SPACE = "▁"

#: Most units that a worker's cache holds at a time; bounds memory only.
CACHE_ENTRIES = 400_000

#: Texts that are encoded together and leave a worker together.
BATCH_ROWS = 200

#: Symbols from here on are characters outside the vocabulary.
FOREIGN = 1 << 24

_codecs: dict[str, PieceCodec] = {}


class PieceCodec:
    """Encoder and decoder of one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize(" a  ﬁ\n") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ\n":
            raise ValueError("only models that keep a text as it is and begin it with a space are supported")
        ids = range(sp.vocab_size())
        pieces = [sp.id_to_piece(i) for i in ids]
        normal = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.unknown = sp.unk_id()
        self.byte_ids = np.full(256, self.unknown, np.int32)
        for i in ids:
            if sp.is_byte(i):
                self.byte_ids[int(pieces[i][3:5], 16)] = i
        self.has_bytes = bool((self.byte_ids != self.unknown).all())
        self._decoder(sp, pieces)
        self._pairs(sp, pieces, normal)
        within = any(a != SPACE and b == SPACE for i in normal for a, b in zip(pieces[i], pieces[i][1:]))
        self.units = re.compile(".+" if within else f"{SPACE}+[^{SPACE}]*", re.DOTALL)
        self.cache: dict[str, bytes] = {}

    def _pairs(self, sp, pieces: list[str], normal: list[int]) -> None:
        """Symbols of characters, and the pairs of symbols that make a piece."""
        symbol = {pieces[i]: i for i in normal}
        for c in {c for i in normal for c in pieces[i]}:
            symbol.setdefault(c, len(pieces) + len(symbol))
        self.char_symbol = np.arange(0x110000, dtype=np.int32) + FOREIGN
        for p, s in symbol.items():
            if len(p) == 1:
                self.char_symbol[ord(p)] = s
        self.symbol_char = {s: ord(p) for p, s in symbol.items() if s >= len(pieces)}
        scores = sorted({sp.get_score(i) for i in normal}, reverse=True)
        rank = {s: k for k, s in enumerate(scores)}
        self.merges = MergeTable(
            (symbol[p[:k]], symbol[p[k:]], rank[sp.get_score(i)], i)
            for i in normal for p in [pieces[i]] for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol
        )

    def _decoder(self, sp, pieces: list[str]) -> None:
        self.surface = [
            b"" if sp.is_control(i) else bytes([int(p[3:5], 16)]) if sp.is_byte(i)
            else " ⁇ ".encode() if sp.is_unknown(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.is_byte = [sp.is_byte(i) for i in range(len(pieces))]
        self.leads = [p.startswith(SPACE) for p in pieces]
        self.control = {i for i in range(len(pieces)) if sp.is_control(i)}

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of each unit as little-endian 32-bit integers; characters outside the vocabulary become their bytes."""
        text = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, size = self.merges.merge(self.char_symbol[text], np.array([len(u) for u in units]))
        foreign = np.flatnonzero(symbols >= len(self.surface))
        if len(foreign):
            ids = {s: self._foreign_ids(s) for s in set(symbols[foreign].tolist())}
            count = np.ones(len(symbols), np.int64)
            count[foreign] = [len(ids[s]) for s in symbols[foreign].tolist()]
            spread = np.repeat(symbols, count)
            at = np.cumsum(count) - count
            for k in foreign:
                spread[at[k] : at[k] + count[k]] = ids[int(symbols[k])]
            symbols, size = spread, np.add.reduceat(count, np.cumsum(size) - size)
        return cut(symbols, size)

    def _foreign_ids(self, symbol: int) -> list[int]:
        if not self.has_bytes:
            return [self.unknown]
        c = symbol - FOREIGN if symbol >= FOREIGN else self.symbol_char[symbol]
        return self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))].tolist()

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for an empty or null text."""
        units = [self.units.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self._learn(set().union(*units))
        return [b"".join(map(self.cache.__getitem__, u)) for u in units]

    def _learn(self, units: set[str]) -> None:
        new = [u for u in units if u not in self.cache]
        if len(self.cache) + len(new) > CACHE_ENTRIES:
            self.cache, new = {}, list(units)
        if new:
            self.cache.update(zip(new, self.encode_units(new)))

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids; bytes that are no valid text become U+FFFD each."""
        parts = list(map(self.surface.__getitem__, ids))
        k = next((k for k, i in enumerate(ids) if i not in self.control), None)
        if k is not None and self.leads[ids[k]]:
            parts[k] = parts[k][1:]
        if self.control.isdisjoint(ids):
            try:
                return b"".join(parts).decode()
            except UnicodeDecodeError:
                pass
        return self._decode_runs(ids, parts)

    def _decode_runs(self, ids: list[int], parts: list[bytes]) -> str:
        out, run = [], b""
        for i, p in zip([*ids, -1], [*parts, b""]):
            if i >= 0 and self.is_byte[i]:
                run += p
                continue
            while run:
                for n in (1, 2, 3, 4):
                    try:
                        out.append(run[:n].decode())
                        run = run[n:]
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    out.append("�")
                    run = run[1:]
            out.append(p.decode())
        return "".join(out)


def _codec(key: str, sent) -> PieceCodec:
    if key not in _codecs:
        _codecs[key] = PieceCodec(sent.value)
    return _codecs[key]


def _flat(lists: list[bytes]) -> pa.Array:
    """Arrow lists of the little-endian 32-bit integers in each item."""
    ends = np.cumsum([0, *(len(x) // 4 for x in lists)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(lists), np.int32)))


class PieceFunctions:
    """Column functions of one SentencePiece BPE model, which is read here and sent to the workers.

    No begin or end ids are added. A null text has no ids, and null ids give an
    empty text. Results leave the workers in small batches, so memory doesn't grow
    with the number of rows in an Arrow batch.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as f:
            model = f.read()
        self._key = hashlib.sha256(model).hexdigest()
        self._sent = spark.sparkContext.broadcast(model)

    def _apply(self, kind: str, work, column: Column) -> Column:
        key, sent = self._key, self._sent

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for k in range(0, len(batch), BATCH_ROWS):
                    yield work(_codec(key, sent), batch[k : k + BATCH_ROWS].to_pylist())

        return F.arrow_udf(run, kind)(column)

    def encode(self, text: Column) -> Column:
        """Ids (array of int) of a text column."""
        return self._apply("array<int>", lambda codec, texts: _flat(codec.encode_all(texts)), text)

    def decode(self, ids: Column) -> Column:
        """Text of a column of ids."""
        return self._apply("string", lambda codec, ids: pa.array([codec.decode(x or []) for x in ids], pa.string()), ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of ``ids`` and of the ``text`` that they decode to, in one pass."""

        def work(codec: PieceCodec, texts: list[str | None]) -> pa.Array:
            ids = codec.encode_all(texts)
            back = [codec.decode(np.frombuffer(x, np.int32).tolist()) for x in ids]
            return pa.StructArray.from_arrays([_flat(ids), pa.array(back, pa.string())], ["ids", "text"])

        return self._apply("struct<ids:array<int>,text:string>", work, text)
