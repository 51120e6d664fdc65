"""Ordered positions and neighbour values within a key, computed chunk by chunk.

A track's arrival index, its time position and the rank of a duration are all
"row number within a key in some order" problems. A plain
``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row of
a key to one task, so one busy aircraft (a third of the feed, say) becomes a
single straggler that may not fit on an executor.

``sequence_index`` splits each key into chunks whose order agrees with the
requested order (a report file, an hour of time, a second of duration). It
numbers rows within each chunk, sums chunk sizes into offsets on a small
per-chunk table, and joins the offsets back. The same per-chunk table carries
the last (or first) non-null value of each chunk, so the nearest earlier or
later non-null value of a column is found across chunk boundaries as well.
Chunk tasks are bounded by the chunk size, and only the per-chunk table (one row
per chunk) is windowed by key. Keys known to be small need no chunks: they are ordered
whole, and rows that already lie together by key aren't moved again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytrace.session import store


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def sequence_index(
    df: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[str],
    order: Sequence[Column | str],
    index_col: str = "idx",
    prev_values: Mapping[str, Column] | None = None,
    next_values: Mapping[str, Column] | None = None,
    weight: Column | None = None,
    keep: list | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add a 0-based position per key, plus nearest earlier/later non-null values.

    keys: columns that define the sequence (for example ``ID``).
    chunks: columns that cut each key's sequence into consecutive runs. Sorting
        chunks ascending (nulls first) must agree with ``order``. Without any,
        each key is ordered whole in one task, which only suits bounded keys.
    order: the ordering within a chunk; it must make rows distinct, or ties are
        broken arbitrarily.
    index_col: name of the added position column.
    prev_values: ``name -> expr``; adds ``name`` = ``struct(i, v)`` of the nearest
        strictly earlier row whose ``expr`` is not null (``i`` is that row's
        position), or null.
    next_values: the same for the nearest strictly later row.
    weight: optional non-negative long column; the position is then the sum of
        the weights of all earlier rows (a cumulative count), not a row count.
        Neighbour values must then stand on rows with a positive weight only.
    keep: list collecting the written intermediate's folder (see ``session.store``).
    materialize: write the windowed rows, which both the chunk summary and
        the final join read; leave it off when ``df`` is cheap to recompute (a
        scan or an aggregate of a stored table).
    """
    prev_values = dict(prev_values or {})
    next_values = dict(next_values or {})
    keys = list(keys)
    chunks = list(chunks)
    group = keys + chunks
    w_local = Window.partitionBy(*group).orderBy(*order)
    if not chunks:
        return _whole_index(df, w_local, index_col, prev_values, next_values, weight)

    if weight is None:
        local = F.row_number().over(w_local) - F.lit(1)
        size = F.lit(1)
    else:
        local = F.coalesce(F.sum(weight).over(w_local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        size = weight
    # Dealt by chunk, not by key: an upstream join may have left each key in one partition.
    base = df.repartition(*group).withColumn("_local", local.cast("long")).withColumn("_size", size.cast("long"))

    # Values tagged with their local position; the same window is reused, so
    # these lags and leads share the sort of the position column.
    tagged = {}
    for name, expr in {**prev_values, **next_values}.items():
        tagged[name] = F.when(expr.isNotNull(), F.struct(F.col("_local").alias("i"), expr.alias("v")))
    lagged = []
    for name in prev_values:
        base = base.withColumn(f"_tag_{name}", tagged[name])
    for name in next_values:
        if name not in prev_values:
            base = base.withColumn(f"_tag_{name}", tagged[name])
    for name in prev_values:
        lagged.append(F.expr(f"lag(_tag_{name}) ignore nulls").over(w_local).alias(f"_in_prev_{name}"))
    for name in next_values:
        lagged.append(F.expr(f"lead(_tag_{name}) ignore nulls").over(w_local).alias(f"_in_next_{name}"))
    rows = base.select("*", *lagged) if lagged else base
    if materialize:
        rows = store(rows, keep)

    # One row per chunk: its size and its last / first non-null values.
    aggs = [F.sum("_size").alias("_n")]
    for name in prev_values:
        aggs.append(F.max(F.col(f"_tag_{name}")).alias(f"_last_{name}"))
    for name in next_values:
        aggs.append(F.min(F.col(f"_tag_{name}")).alias(f"_first_{name}"))
    summary = rows.groupBy(*group).agg(*aggs)

    w_chunks = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in chunks])
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"),
    )
    shifted = []
    for name in prev_values:
        g = F.when(
            F.col(f"_last_{name}").isNotNull(),
            F.struct((F.col("_offset") + F.col(f"_last_{name}.i")).alias("i"), F.col(f"_last_{name}.v").alias("v")),
        )
        summary = summary.withColumn(f"_glast_{name}", g)
    for name in next_values:
        g = F.when(
            F.col(f"_first_{name}").isNotNull(),
            F.struct((F.col("_offset") + F.col(f"_first_{name}.i")).alias("i"), F.col(f"_first_{name}.v").alias("v")),
        )
        summary = summary.withColumn(f"_gfirst_{name}", g)
    for name in prev_values:
        shifted.append(F.expr(f"lag(_glast_{name}) ignore nulls").over(w_chunks).alias(f"_cprev_{name}"))
    for name in next_values:
        shifted.append(F.expr(f"lead(_gfirst_{name}) ignore nulls").over(w_chunks).alias(f"_cnext_{name}"))
    summary = summary.select(*group, "_offset", *shifted)

    s = summary.alias("_s")
    r = rows.alias("_r")
    joined = r.join(s, _null_safe_on(r, s, group), "inner")
    out_cols = [F.col(f"_r.{c}") for c in df.columns]
    out_cols.append((F.col("_s._offset") + F.col("_r._local")).alias(index_col))
    for name in prev_values:
        inner = F.col(f"_r._in_prev_{name}")
        out_cols.append(
            F.coalesce(
                F.when(inner.isNotNull(), F.struct((F.col("_s._offset") + inner["i"]).alias("i"), inner["v"].alias("v"))),
                F.col(f"_s._cprev_{name}"),
            ).alias(name)
        )
    for name in next_values:
        inner = F.col(f"_r._in_next_{name}")
        out_cols.append(
            F.coalesce(
                F.when(inner.isNotNull(), F.struct((F.col("_s._offset") + inner["i"]).alias("i"), inner["v"].alias("v"))),
                F.col(f"_s._cnext_{name}"),
            ).alias(name)
        )
    return joined.select(*out_cols)


def _whole_index(df: DataFrame, window: WindowSpec, index_col: str, prev_values: Mapping[str, Column],
                 next_values: Mapping[str, Column], weight: Column | None) -> DataFrame:
    """``sequence_index`` by plain windows over the keys."""
    if weight is None:
        index = F.row_number().over(window) - F.lit(1)
    else:
        index = F.coalesce(F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = df.withColumn(index_col, index.cast("long"))
    near = []
    for step, values in ((F.lag, prev_values), (F.lead, next_values)):
        for name, expr in values.items():
            rows = rows.withColumn(f"_tag_{name}", F.when(expr.isNotNull(), F.struct(F.col(index_col).alias("i"), expr.alias("v"))))
            near.append(F.expr(f"{step.__name__}(_tag_{name}) ignore nulls").over(window).alias(name))
    return rows.select(*df.columns, index_col, *near)


def exact_group_median(df: DataFrame, key: str, value: str, out: str = "median", count_out: str | None = None,
                       keep: list | None = None, chunk: float = 1.0) -> DataFrame:
    """Exact median of ``value`` per ``key``: the middle value, or the mean of
    the two middle values for an even count. Nulls are ignored.

    Equal values are first collapsed into counts (with map-side combining), so
    repeated values cost nothing; the remaining distinct values are ranked in
    chunks of ``chunk`` units of value by ``sequence_index``. The
    counts are read twice, so ``df`` should be cheap to recompute (a scan or a
    stored table).
    Returns one row per key that has a non-null value: ``key, out`` (and the
    count when ``count_out`` is given).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_chunk", F.floor(F.col(value) / chunk))
    ranked = sequence_index(counts, [key], ["_chunk"], [F.col(value)], index_col="_before", weight=F.col("_c"),
                            keep=keep, materialize=False)
    totals = counts.groupBy(key).agg(F.sum("_c").alias("_total"))
    ranked = ranked.join(totals, key)
    # 1-based ranks of the two middle values.
    k1 = F.floor((F.col("_total") + 1) / 2)
    k2 = F.floor(F.col("_total") / 2) + 1

    def covers(k):
        return (F.col("_before") < k) & (k <= F.col("_before") + F.col("_c"))

    picked = ranked.where(covers(k1) | covers(k2))
    aggs = [((F.max(F.when(covers(k1), F.col(value))) + F.max(F.when(covers(k2), F.col(value)))) / 2).alias(out)]
    if count_out:
        aggs.append(F.max("_total").cast("long").alias(count_out))
    return picked.groupBy(key).agg(*aggs)
