"""Add up counts by key inside a task, so that repeated keys are shuffled once per task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Rows held before equal keys are merged, and handed on if that doesn't halve them.
HELD_ROWS = 1 << 21


def added_up(batches: Iterable[pa.RecordBatch], held_rows: int = HELD_ROWS) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal `key` by adding `n`; other columns must depend on the key alone."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > held_rows:
            merged = _merged(held)
            held, rows = ([merged], merged.num_rows) if merged.num_rows < held_rows // 2 else ([], 0)
            if not held:
                yield merged
    if held:
        yield _merged(held)


def _merged(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    _, first, group = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
    total = np.zeros(len(first), dtype=np.int64)
    np.add.at(total, group, table["n"].to_numpy())
    kept = table.take(pa.array(first)).set_column(table.schema.get_field_index("n"), "n", pa.array(total))
    return kept.combine_chunks().to_batches()[0] if len(first) else held[0].slice(0, 0)
