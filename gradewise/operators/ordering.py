"""Distributed running totals, average ranks and global row numbers.

A window over a low-cardinality key (say, one event and trial) sends every row
of that key to one task. These operators avoid that: rows are range-partitioned
on (group, order) so one large group spans many tasks, running sums are taken
within each range partition, and the few per-partition subtotals are
prefix-summed and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.operators.joins import left_join_null_safe
from gradewise.session import materialize


def _sort_cols(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


# Largest group (after ties are collapsed) that one task may rank with a window.
WINDOW_ROWS_LIMIT = 2_000_000


def running_total(df: DataFrame, group_keys, order, weight: str, out: str,
                  pinned_input: bool = False) -> DataFrame:
    """Add `out`: the sum of `weight` over earlier rows of the same group in `order`.

    Rows with equal order keys are still counted one after another, in an
    arbitrary but fixed order; callers pre-aggregate ties when they matter.
    The range split must be identical for the local sums and the subtotals.
    The range partitioner samples its bounds with a seed tied to the RDD it
    runs on, so two evaluations of the same exchange may split differently:
    the tagged rows are therefore always checkpointed before both uses.
    `pinned_input` is accepted for callers that already pinned their input;
    it does not skip this checkpoint.
    """
    group_keys = list(group_keys)
    sort = [F.col(k).asc_nulls_last() for k in group_keys] + _sort_cols(order)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    pinned = materialize(tagged)
    local_w = (Window.partitionBy("_pid", *group_keys).orderBy(*_sort_cols(order))
               .rowsBetween(Window.unboundedPreceding, -1))
    local = pinned.withColumn("_local", F.coalesce(F.sum(weight).over(local_w), F.lit(0)))
    sub = pinned.groupBy("_pid", *group_keys).agg(F.sum(weight).alias("_sub"))
    prior_w = (Window.partitionBy(*group_keys).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sub.withColumn("_offset", F.coalesce(F.sum("_sub").over(prior_w), F.lit(0))).drop("_sub")
    joined = left_join_null_safe(local, offsets, ["_pid", *group_keys], "inner")
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_pid")


def grouped_running_total(df: DataFrame, group_keys, order, weight: str, out: str,
                          window_limit: int = WINDOW_ROWS_LIMIT) -> DataFrame:
    """running_total for a checkpointed input, choosing the plan by the largest group.

    When every group fits one task (checked by a count on the pinned input), a
    plain window is one shuffle; otherwise the range-partitioned plan spreads a
    large group over many tasks.
    """
    group_keys = list(group_keys)
    largest = (df.groupBy(*group_keys).count().agg(F.max("count")).first()[0]
               if group_keys else df.count()) or 0
    if largest <= window_limit:
        w = (Window.partitionBy(*group_keys).orderBy(*_sort_cols(order))
             .rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumn(out, F.coalesce(F.sum(weight).over(w), F.lit(0)))
    return running_total(df, group_keys, order, weight, out, pinned_input=True)


def average_rank(df: DataFrame, group_keys, value: str, out: str = "rank",
                 tiebreak=(), decimals: int = 9, descending: bool = True,
                 window_limit: int = WINDOW_ROWS_LIMIT, pinned: bool = False) -> DataFrame:
    """Rank `value` within each group, averaging ties (1.5, 1.5, 3); NULLs come last.

    Values equal after rounding to `decimals` tie. NULL values take distinct
    ranks after all others, in ascending `tiebreak` order. The rank is a double.
    Ties are collapsed to (group, value, count) first, so a heavily repeated
    value costs one row; NULL rows travel whole and are ranked in the same pass.
    """
    group_keys = list(group_keys)
    tiebreak = list(tiebreak)
    rkey = "_rank_key"
    base = df.withColumn(rkey, F.round(F.col(value), decimals))
    base = base if pinned else materialize(base)
    valued = base.filter(F.col(rkey).isNotNull())
    counts = (valued.groupBy(*group_keys, rkey).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_isnull", F.lit(0)))
    nulls = base.filter(F.col(rkey).isNull()).withColumns({"_c": F.lit(1).cast("long"), "_isnull": F.lit(1)})
    combined = materialize(counts.unionByName(nulls, allowMissingColumns=True))
    key_order = F.col(rkey).desc() if descending else F.col(rkey).asc()
    order = [F.col("_isnull").asc(), key_order, *[F.col(c).asc_nulls_last() for c in tiebreak]]
    before = grouped_running_total(combined, group_keys, order, "_c", "_before", window_limit)
    value_ranks = before.filter(F.col("_isnull") == 0).select(
        *group_keys, rkey, (F.col("_before") + (F.col("_c") + 1) / 2.0).cast("double").alias(out))
    ranked_values = left_join_null_safe(valued, value_ranks, [*group_keys, rkey], "inner")
    ranked_nulls = before.filter(F.col("_isnull") == 1).withColumn(
        out, (F.col("_before") + 1).cast("double")).select(*ranked_values.columns)
    return ranked_values.unionByName(ranked_nulls).drop(rkey)


def row_numbers(df: DataFrame, order, out: str = "row_number") -> DataFrame:
    """Add a 1-based global row number in `order`, without a single-partition window."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    numbered = running_total(with_one, [], order, "_one", "_before")
    return numbered.withColumn(out, (F.col("_before") + 1).cast("long")).drop("_one", "_before")


def count_below(df: DataFrame, group_keys, value: str, out: str = "below", total: str = "n",
                decimals: int = 9, window_limit: int = WINDOW_ROWS_LIMIT) -> DataFrame:
    """Add, for each row, the number of non-NULL values of its group strictly below its own
    (values equal after rounding count as equal) and the group's number of non-NULL values.
    Rows with a NULL value get NULL in `out`."""
    group_keys = list(group_keys)
    rkey = "_below_key"
    base = materialize(df.withColumn(rkey, F.round(F.col(value), decimals)))
    counts = materialize(base.filter(F.col(rkey).isNotNull())
                         .groupBy(*group_keys, rkey).agg(F.count(F.lit(1)).alias("_c")))
    before = grouped_running_total(counts, group_keys, [F.col(rkey).asc()], "_c", out, window_limit)
    sizes = counts.groupBy(*group_keys).agg(F.sum("_c").alias(total))
    ranked = left_join_null_safe(base, before.drop("_c"), [*group_keys, rkey])
    return left_join_null_safe(ranked, sizes, group_keys).drop(rkey)
