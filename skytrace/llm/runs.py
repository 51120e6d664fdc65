"""Arrow batches of a sorted partition, regrouped so that no run of equal keys is cut."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that each hold whole runs of rows with equal ``keys``.

    The rows must arrive sorted by the keys. Memory holds one batch and the
    longest run.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch[k][batch.num_rows - 1] for k in keys]
        at = batch.num_rows
        while at and all(batch[k][at - 1] == v for k, v in zip(keys, last)):
            at -= 1
        if at:
            yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held = [batch.slice(at)]
        elif held and any(held[-1][k][held[-1].num_rows - 1] != v for k, v in zip(keys, last)):
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def stretches(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Each stretch of rows with equal integer ``keys`` within a batch, with the keys' values.

    Rows sorted by the keys may come in several stretches, one for each batch they lie in.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            yield tuple(values[a].tolist()), batch.slice(a, b - a)
