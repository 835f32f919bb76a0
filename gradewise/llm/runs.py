"""Read sorted Arrow batches run by run, holding one run at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _changes(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """The rows, other than the first, at which any key differs from the row before."""
    changed = np.zeros(max(0, batch.num_rows - 1), dtype=bool)
    for key in keys:
        column = batch.column(key)
        a, b = column.slice(0, len(column) - 1), column.slice(1)
        same = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
        changed |= ~same.to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed) + 1


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield one table per run of equal keys; a run may span batches. NULL equals NULL."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] and
                        (held[-1].column(k)[-1].is_valid or batch.column(k)[0].is_valid) for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *_changes(batch, keys).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
