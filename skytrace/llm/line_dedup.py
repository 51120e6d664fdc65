"""Removal of repeated line runs, with a suffix order over line ids.

Every line gets an id, and each document is a sequence of ids. Prefix doubling ranks
the suffixes of all sequences: after round k, suffixes with equal rank share their
first 2^k lines, and ranks follow the order of those lines. Suffixes that share a run
are neighbours in that order, an interval with a common prefix at least that long. The
interval's first suffix in document order is the run's first copy, and the lines of
all later copies are removed.

A maximal repeated run with at least ``min_words`` words goes as a whole. It is found by
the shortest runs with enough words inside it: one from each line on and one up to each
line. Every line of the maximal run lies in one of them, and each of them is a repeated run
itself. So the doubling ends after as many rounds as ``min_words`` has binary digits,
however long the runs are. Unique lines leave after the first grouping. All steps are joins
and aggregates that combine before they shuffle. An aggregate that its own rows are joined
with is written first, so that adaptive execution can split a run that a large part of all
documents has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.session import reuse


def _lines(text: Column) -> Column:
    """Lines of a text; blank lines stay with the line before them."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _content(line: Column) -> Column:
    """A line without the white space at its end, the blank lines after it included."""
    return F.rtrim(line, F.lit(" \t\n\x0b\f\r"))


def _shortest_run(words: Column, min_words: int) -> Column:
    """(words, lines) of the shortest start of ``words`` that adds up to ``min_words``, or of all of it."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))

    def add(s: Column, w: Column) -> Column:
        more = F.struct((s["words"] + w).alias("words"), (s["lines"] + 1).alias("lines"))
        return F.when(s["words"] < min_words, more).otherwise(s)

    return F.aggregate(words, start, add)


def _lines_from(words: Column, line: Column, min_words: int) -> Column:
    """How many lines from ``line`` on hold ``min_words`` words; null if the text ends before."""
    # One line more, as the first of a text can be blank.
    run = _shortest_run(F.slice(words, line + 1, min_words + 1), min_words)
    return F.when(run["words"] >= min_words, run["lines"])


def _lines_up_to(words: Column, line: Column, min_words: int) -> Column:
    """How many lines up to ``line`` hold ``min_words`` words; null if there are too few or ``_lines_from`` their first one finds the same."""
    first = F.greatest(line - min_words, F.lit(0))
    run = _shortest_run(F.reverse(F.slice(words, first + 1, line - first + 1)), min_words)
    return F.when(run["words"] - F.get(words, line) >= min_words, run["lines"])


def _ranked(pairs: DataFrame) -> DataFrame:
    """(doc, line, rank) of the suffixes whose pair (a, b) occurs more than once; ranks are ordered as the pairs."""
    repeated = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1")
    ranks = reuse(repeated.orderBy("a", "b").select("a", "b", F.monotonically_increasing_id().alias("rank")))
    return reuse(pairs.join(ranks, ["a", "b"]).select("doc", "line", "rank"))


def _later_copies(starts: DataFrame, ranks: DataFrame, size: int) -> DataFrame:
    """Starts of runs of ``size`` to 2 * ``size`` - 1 lines that have an earlier copy.

    Two overlapping stretches of ``size`` lines, one from each end, tell whether runs are equal.
    """
    now = starts.where((F.col("needed") >= size) & (F.col("needed") < 2 * size))
    tails = ranks.select("doc", F.col("line").alias("end"), F.col("rank").alias("tail"))
    runs = reuse(now.join(ranks, ["doc", "line"]).withColumn("end", F.col("line") + F.col("needed") - size).join(tails, ["doc", "end"]))
    place = F.struct("doc", "line")
    firsts = reuse(runs.groupBy("needed", "rank", "tail").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    return runs.join(firsts, ["needed", "rank", "tail"]).where(place > F.col("first")).select("doc", "line", "needed")


def repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, lines): numbers of the lines to remove from each document that has any.

    ``doc`` is a struct of the id and a hash of the text, so rows that repeat an id are
    told apart by their text, and exact copies of a row are one document. Lines that
    differ only in white space at their end, or in the blank lines after them, are equal.
    """
    text = F.col(f"`{text_col}`")
    split = docs.select(document_key(id_col, text_col).alias("doc"), _lines(text).alias("units"))
    counted = split.withColumn("words", F.transform("units", lambda u: F.regexp_count(u, F.lit(r"\S+"))))
    each = F.transform(
        "units",
        lambda u, k: F.struct(
            k.alias("line"), F.xxhash64(_content(u)).alias("a"), F.hash(_content(u)).alias("b"), _lines_from(F.col("words"), k, min_words).alias("from"), _lines_up_to(F.col("words"), k, min_words).alias("up_to")
        ),
    )
    lines = reuse(counted.select("doc", F.inline(each)).dropDuplicates(["doc", "line"]))
    ranks = _ranked(lines.select("doc", "line", "a", "b"))
    from_here, up_to_here = F.struct("line", F.col("from").alias("needed")), F.struct((F.col("line") - F.col("up_to") + 1).alias("line"), F.col("up_to").alias("needed"))
    starts = lines.select("doc", F.inline(F.array(from_here, up_to_here))).where("needed IS NOT NULL")
    starts = reuse(starts.join(ranks.select("doc", "line"), ["doc", "line"]))
    copies, size = [], 1
    while True:
        copies.append(_later_copies(starts, ranks, size))
        if starts.where(F.col("needed") >= 2 * size).isEmpty():
            break
        following = ranks.select("doc", (F.col("line") - size).alias("line"), F.col("rank").alias("b"))
        ranks = _ranked(ranks.withColumnRenamed("rank", "a").join(following, ["doc", "line"]))
        size *= 2
    spans = reduce(DataFrame.union, copies)
    gone = spans.select("doc", F.explode(F.sequence("line", F.col("line") + F.col("needed") - 1)).alias("line"))
    return gone.groupBy("doc").agg(F.collect_set("line").alias("lines"))


def document_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("text"))


def dedup_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies of repeated line runs, and ``removed_lines`` (long).

    All columns but an earlier ``removed_lines`` are kept, and so are documents of which
    nothing is left (their text is empty). The first copy, by document id and then by line, stays. A null text stays null.
    """
    gone = repeated_lines(docs, min_words, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), document_key(id_col, text_col).alias("doc"))
    kept = F.array_join(F.filter(_lines(F.col("row")[text_col]), lambda u, k: ~F.array_contains("lines", k)), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row")[text_col]).otherwise(kept)
    joined = rows.join(gone.hint("shuffle_hash"), "doc", "left")
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("removed_lines"))
