"""Rater consensus: exact medians per cell and the two-level room consensus.

Medians are computed from per-value counts: scores take a handful of distinct
values, so (group, value, count) rows are few, are produced by code-generated
hash aggregation, and a window over one group's distinct values finds the
middle. This never holds a group's ratings in one buffer, however large the
group, and avoids the object-based percentile aggregate entirely.

When the input is already clustered by the group keys (see `cluster_by`),
the value counts, the medians and any coarser aggregate over a prefix of
those keys run without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows per task where their number is known; the aggregates and windows of one stage hold about a kilobyte for each.
TASK_ROWS = 250_000


def cluster_by(df: DataFrame, keys, rows: int = 0) -> DataFrame:
    """Hash-partition rows by `keys` so later per-key work needs no further exchange.

    With `rows`, about how many there are, many rows make more tasks rather than
    larger ones: a stated number of partitions is kept, while others may be merged by their size in bytes.
    """
    parts = rows // TASK_ROWS
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, *keys)
    return df.repartition(*keys)


def median_by_counts(df: DataFrame, keys, value: str = "points_scored",
                     out: str = "points_scored", weight: str | None = None) -> DataFrame:
    """Exact median of non-NULL values per group (middle pair averaged); NULL if none.

    Every group of the input appears in the output, including all-NULL groups.
    With `weight`, each input row stands for that many copies of its value.
    """
    keys = list(keys)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*keys, value).agg(n.alias("_c"))
    valid = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0))
    counts = counts.withColumn("_v", valid)
    before = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    staged = counts.withColumns({
        "_start": F.coalesce(F.sum("_v").over(before), F.lit(0)),
        "_total": F.sum("_v").over(whole),
    })
    k0 = F.floor((F.col("_total") - 1) / 2)
    k1 = F.floor(F.col("_total") / 2)

    def holds(k):
        return (F.col("_v") > 0) & (k >= F.col("_start")) & (k < F.col("_start") + F.col("_v"))

    return staged.groupBy(*keys).agg(
        ((F.max(F.when(holds(k0), F.col(value))) + F.max(F.when(holds(k1), F.col(value)))) / 2.0
         ).alias(out))


def median_consensus(df: DataFrame, keys, value: str = "points_scored",
                     out: str = "points_scored", clustered: bool = False, rows: int = 0) -> DataFrame:
    """Median of non-NULL values per group (middle pair averaged); NULL if none."""
    src = df if clustered else cluster_by(df, keys, rows)
    return median_by_counts(src, keys, value, out)


def room_consensus(df: DataFrame, keys, room: str = "room", value: str = "points_scored",
                   out: str = "points_scored", clustered: bool = False,
                   weight: str | None = None, rows: int = 0) -> DataFrame:
    """Median per room, then the unweighted mean of the non-NULL room medians.

    A NULL room is one group of its own. A cell whose rooms all lack a score is NULL.
    The rows are clustered by the cell keys once; the room medians and the
    cell means then run in the same stage.
    """
    keys = list(keys)
    src = df if clustered else cluster_by(df, keys, rows)
    per_room = median_by_counts(src, [*keys, room], value, "_room_median", weight)
    return per_room.groupBy(*keys).agg(F.avg("_room_median").alias(out))


def event_consensus(df: DataFrame, keys, room_events, event: str = "event",
                    room: str = "room", value: str = "points_scored",
                    out: str = "points_scored", rows: int = 0) -> DataFrame:
    """Per cell: room-averaged medians for events graded per room, pooled medians otherwise.

    Both rules run in one aggregation: rooms are folded into one pseudo-room for
    events that pool them, so there is a single pass over the ratings.
    """
    room_key = F.when(F.col(event).isin(*room_events), F.col(room)).otherwise(F.lit(None))
    staged = df.withColumn("_room_key", room_key)
    return room_consensus(staged, keys, "_room_key", value, out, rows=rows)
