"""Grid completion and median imputation for the batch recipe.

The grid of a block is every unit seen in it times every item seen in it.
Items per block are bounded by the rubric, so that side is broadcast; units
are distinct rows of the (already reduced) consensus table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.operators.consensus import median_by_counts
from gradewise.operators.joins import left_join_null_safe


def complete_grid(cells: DataFrame, block_keys, unit_keys, item_keys,
                  broadcast_items: bool = False) -> DataFrame:
    """Every (unit, item) pair of each block, with the cell's columns or NULLs.

    broadcast_items is for callers that know the item list is rubric-sized.
    """
    block_keys, unit_keys, item_keys = list(block_keys), list(unit_keys), list(item_keys)
    units = cells.select(*block_keys, *unit_keys).distinct()
    items = cells.select(*block_keys, *item_keys).distinct()
    grid = left_join_null_safe(units, F.broadcast(items) if broadcast_items else items, block_keys, "inner")
    return left_join_null_safe(grid, cells, [*block_keys, *unit_keys, *item_keys])
