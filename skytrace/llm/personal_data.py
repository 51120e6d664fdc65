"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Strict patterns with checks (Luhn's checksum, parts up to 255) find what is certain. Loose
generators propose many more spans, which may overlap: addresses spelled with "at" and
"dot", numbers with other separators or without a country code. Gradient-boosted trees
judge each proposal by its format and the text around it, and it counts from a probability
on that was right often enough for its kind on held-out examples.

The trees learn from the corpus itself. What the strict patterns find is personal; written
in looser ways, it shows what the generators should catch. What the generators propose
elsewhere, and finds with a broken checksum or range, is not.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Documents, on average, and examples of each class that the trees learn from.
SAMPLE_DOCS, EXAMPLES = 20_000, 2_000

BEFORE, AFTER = 32, 16  # characters around a span that the features see

# Strict patterns. Each can only begin where an earlier beginning is impossible, and none goes back, so long texts take
# linear time. All patterns begin with one set of characters, which the search skips to.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose generators.
AT = re.compile(r"[@Aa(\[{](?:(?<=@)|(?<=[Aa])[Tt]\b(?<!\w..)|(?<=[(\[{])\s?[Aa][Tt]\s?[)\]}])\s?[A-Za-z0-9-]{1,63}(?:(?:\s?[(\[{]\s?[Dd][Oo][Tt]\s?[)\]}]\s?|\s[Dd][Oo][Tt]\s|\.)[A-Za-z0-9-]{1,63}){1,4}")
PARTS = re.compile(r"[0-9](?<![0-9.].)[0-9]{0,3}(?:\s?(?:[(\[{]\s?(?:\.|[Dd][Oo][Tt])\s?[)\]}]|\.)\s?[0-9]{1,4}){3}(?![0-9])")
NUMBER = re.compile(r"[+(0-9](?<![0-9].)(?:[\s()./-]{0,3}[0-9]){6,18}(?![0-9])")

#: Words that often stand before personal data, by kind.
CUES = {
    "email": re.compile(r"mail|contact|write|kontakt|correo|courriel", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|host|server|address|login|adres", re.IGNORECASE),
    "card": re.compile(r"card|visa|payment|karte|carte|tarjeta", re.IGNORECASE),
    "phone": re.compile(r"phone|call|tel|mobile|fax|ruf|movil", re.IGNORECASE),
}

SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean>>"

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _local_part(text: str, floor: int, at: int) -> int:
    """Where the characters of an address's first part begin that end at ``at``; at most back to ``floor``."""
    return floor + len(text[floor:at].rstrip(LOCAL))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """Certain finds, each kind leftmost first and without overlaps, in order of start and kind."""
    found, floor = [], 0
    for m in DOMAIN.finditer(text):
        floor = max(floor, text.rfind("@", floor, m.start()) + 1)
        if (start := _local_part(text, floor, m.start())) < m.start():
            found.append((start, 0, m.end()))
            floor = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def proposals(text: str) -> list[Span]:
    """Everything that may be personal data; spans can overlap, and a number can be proposed as two kinds."""
    found = []
    for m in AT.finditer(text):
        at = m.start() - text[max(0, m.start() - 1) : m.start()].isspace()
        if (start := _local_part(text, max(0, at - 64), at)) < at:
            found.append((start, 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in PARTS.finditer(text)]
    for m in NUMBER.finditer(text):
        size = len(_digits(m[0]))
        found += [(m.start(), kind, m.end()) for kind, least, most in ((2, 12, 19), (3, 7, 15)) if least <= size <= most]
    return found


def features(kind: int, before: str, span: str, after: str) -> list[float]:
    """Format of a span and what surrounds it."""
    groups = re.findall(r"[0-9]+", span)
    sizes = [len(g) for g in groups] or [0]
    digits = "".join(groups)
    letters = sum(c.isalpha() for c in span)
    words = re.findall(r"\w+", before)
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(span), len(digits), letters, len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("/"), span.count("@"),
        span.startswith(("+", "00")), bool(digits) and luhn(digits), max((int(g) for g in groups if len(g) < 10), default=0) <= 255,
        len(re.split(r"\W+", span)[-1]), len(re.findall(r"\bdot\b", span, re.IGNORECASE)), bool(re.search(r"[)\]}]", span)),
        bool(CUES[KINDS[kind]].search(before)), before[-1:].isspace() or not before, after[:1].isalnum(), after[:1] in "%$€°",
        bool(words) and words[-1].isdigit(), bool(re.match(r"\s?[0-9]", after)),
    ]


def disguised(kind: int, span: str, rng: random.Random) -> str:
    """A certain find as people also write it."""
    if kind == 0:
        at, dot = rng.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" @ ", ".")])
        # Half of them without digits, so that a corpus in which all addresses have some teaches no such rule.
        local, _, domain = (re.sub(r"[0-9]+", "", span) if rng.random() < 0.5 else span).partition("@")
        return local + at + domain.replace(".", dot)
    if kind == 1:
        return span.replace(".", rng.choice(["[.]", "(.)", " . ", "[dot]"]))
    digits = _digits(span)
    if kind == 2:
        return rng.choice([".", "/", "  ", "\t", " - "]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    rest = re.sub(r"^\+[0-9]+\W*", "", span)  # without the country code
    return rng.choice(["00" + span[1:], rest, "(" + digits[-10:-7] + ") " + digits[-7:]])


def broken(kind: int, span: str, rng: random.Random) -> str:
    """Something that looks like a find of this kind but can't be one."""
    if kind == 1:
        return re.sub(r"[0-9]+$", str(rng.randint(256, 9999)), span)
    if kind == 2:
        return span[:-1] + str((int(span[-1]) + rng.randint(1, 9)) % 10)
    if kind == 3:
        form = rng.choice(["{:04}-{:02}-{:02}", "{:04}-{:02}-{:02} {:02}", "{:04}.{:02}.{:02}", "{:04}/{:02}/{:02} {:02}", "{3} {4} {4}", "{4} {4} {4}"])
        return form.format(rng.randint(1900, 2099), rng.randint(1, 12), rng.randint(1, 31), rng.randint(0, 23), rng.choice(["000", "500", "250"]))
    return span.partition("@")[0] + " at " + rng.choice(["noon.Then", "home.We", "work.It", "last.But"])


@dataclass
class BoostedTrees:
    """Trees that ask one question on each level; an example's answers are the number of its leaf."""

    feature: np.ndarray  # trees x levels
    border: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row of features to be personal data."""
        answers = x[:, self.feature] > self.border
        at = answers @ (1 << np.arange(self.feature.shape[1]))
        return 1 / (1 + np.exp(-self.start - self.leaf[np.arange(len(self.leaf)), at].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, levels: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Boosting with Newton steps on the log loss; the same rows give the same trees."""
    borders = [(f, b) for f in range(x.shape[1]) for b in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1]))]
    asked = np.stack([x[:, f] > b for f, b in borders], axis=1).astype(np.float32)
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score, feature, border, leaf = np.full(len(y), start), [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = (y - p).astype(np.float32), (p * (1 - p)).astype(np.float32)
        at, picked = np.zeros(len(y), int), []
        for level in range(levels):
            inside = np.eye(1 << level, dtype=np.float32)[at].T
            gain = 0
            for side in (asked, 1 - asked):
                gain = gain + ((inside @ (slope[:, None] * side)) ** 2 / (inside @ (bend[:, None] * side) + 1)).sum(axis=0)
            picked.append(int(gain.argmax()))
            at |= asked[:, picked[-1]].astype(int) << level
        leaf.append(rate * np.bincount(at, slope, 1 << levels) / (np.bincount(at, bend, 1 << levels) + 1))
        score += leaf[-1][at]
        feature.append([borders[k][0] for k in picked])
        border.append([borders[k][1] for k in picked])
    return BoostedTrees(np.array(feature), np.array(border), np.array(leaf), start)


@dataclass
class Finder:
    """Fitted trees and the least probability at which a proposal of each kind counts."""

    trees: BoostedTrees | None = None
    least: tuple[float, ...] = (2.0,) * len(KINDS)

    def spans(self, text: str | None) -> list[tuple[Span, bool]]:
        """Certain finds and the likeliest proposals that overlap nothing better, in order, and whether each is certain."""
        text = text or ""
        strict = strict_spans(text)
        loose = proposals(text) if self.trees else []
        if loose:
            taken = bytearray(len(text))
            for start, _, end in strict:
                taken[start:end] = b"\1" * (end - start)
            loose = [s for s in loose if taken.find(1, s[0], s[2]) < 0]
        added = []
        if loose:
            p = self.trees.probability(np.array([features(*described(text, s)) for s in loose], float))
            for k in np.argsort(-p, kind="stable"):
                start, kind, end = loose[k]
                if p[k] >= self.least[kind] and taken.find(1, start, end) < 0:
                    taken[start:end] = b"\1" * (end - start)
                    added.append(loose[k])
        return sorted([*((s, True) for s in strict), *((s, False) for s in added)])


def described(text: str, span: Span) -> tuple[int, str, str, str]:
    start, kind, end = span
    return kind, text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER]


def fit_finder(docs: DataFrame, text_col: str = "text", precision: float = 0.98) -> Finder:
    """Trees and thresholds learned from about ``SAMPLE_DOCS`` documents, picked by a hash of their text.

    At most ``EXAMPLES`` certain finds and as many other proposals reach the driver. A third of
    them sets the thresholds: of the held-out proposals of a kind above its threshold, the
    share ``precision`` is personal. Without finds, or where no threshold does it, only the
    strict patterns count.
    """
    text = F.col(f"`{text_col}`")
    mark = F.xxhash64(text)
    ways = docs.count() // SAMPLE_DOCS + 1

    @F.arrow_udf("array<struct<certain:boolean,kind:int,before:string,span:string,after:string>>")
    def examples(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            strict = strict_spans(t)
            taken = bytearray(len(t))
            for start, _, end in strict:
                taken[start:end] = b"\1" * (end - start)
            other = [s for s in proposals(t) if taken.find(1, s[0], s[2]) < 0]
            out.append([dict(zip(("certain", "kind", "before", "span", "after"), (sure, *described(t, s)))) for sure, some in ((True, strict), (False, other)) for s in some])
        return pa.array(out, pa.list_(pa.struct([("certain", pa.bool_()), ("kind", pa.int32()), ("before", pa.string()), ("span", pa.string()), ("after", pa.string())])))

    found = docs.where(text.isNotNull() & (F.pmod(mark, F.lit(ways)) == 0)).select(F.explode(examples(text)).alias("e")).select("e.*")
    pick = [F.xxhash64("before", "span"), "before", "span", "after", "kind"]
    rows = [r for sure in (True, False) for r in found.where(F.col("certain") == sure).orderBy(*pick).limit(EXAMPLES).collect()]
    rng = random.Random(11)
    x, y, kinds = [], [], []
    for r in rows:
        now = [(r.span, r.certain)]
        if r.certain:
            now += [(disguised(r.kind, r.span, rng), True), (broken(r.kind, r.span, rng), False)]
        for span, personal in now:
            x.append(features(r.kind, r.before, span, r.after))
            y.append(personal)
            kinds.append(r.kind)
    if len(set(y)) < 2:
        return Finder()
    x, y, kinds = np.array(x, float), np.array(y, float), np.array(kinds)
    held = np.arange(len(y)) % 3 == 2
    held = held[np.random.default_rng(11).permutation(len(y))]
    trees = fit_trees(x[~held], y[~held])
    return Finder(trees, tuple(_threshold(trees.probability(x[held & (kinds == k)]), y[held & (kinds == k)], precision) for k in range(len(KINDS))))


def _threshold(p: np.ndarray, personal: np.ndarray, precision: float) -> float:
    """The least probability from which on the share ``precision`` is personal; at least one half, 2 if there is none."""
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(personal[order]) / np.arange(1, len(p) + 1)
    last = np.append(p[order][1:] < p[order][:-1], True)  # equal probabilities stay together
    good = p[order][(right >= precision) & last[: len(p)]]
    return max(0.5, float(good.min())) if len(good) else 2.0


def find_personal_data(spark: SparkSession, finder: Finder, text: Column) -> Column:
    """Spans of personal data in whole texts, in order of start and kind.

    Places are counted in code points, ends are exclusive. ``strict`` tells what the strict
    patterns found; these can overlap where a text fits two kinds. Null and empty texts have none.
    """
    sent = spark.sparkContext.broadcast(finder)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "strict": sure} for (a, k, b), sure in sent.value.spans(t)] for t in texts.to_pylist()], kind)

    return find(text)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span of ``find_personal_data`` replaced by its kind, as in ``[email]``; overlapping ones by the first."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.struct(F.concat(done["out"], kept, F.lit("["), s["kind"], F.lit("]")).alias("out"), s["end"].alias("at"))
        return F.when(s["start"] >= done["at"], more).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at")))

    return F.aggregate(spans, begin, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
