"""Joins: null-safe natural joins and broadcasts behind a checked size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table we hint for broadcast; above it the planner and AQE decide.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the table holds at most max_rows rows.

    The count reads the (small) dimension once; if it is larger, no hint is
    given and Catalyst/AQE choose a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join on shared key columns where NULL matches NULL, keeping one copy of each key."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left", "left_outer", "inner", "left_semi", "left_anti"):
        return joined.drop(*[f"__r_{k}" for k in keys])
    return joined.withColumns({k: F.coalesce(F.col(k), F.col(f"__r_{k}")) for k in keys}).drop(
        *[f"__r_{k}" for k in keys])


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column the two sides share, NULL keys matching each other."""
    keys = [c for c in left.columns if c in right.columns]
    return left_join_null_safe(left, right, keys, "left")
