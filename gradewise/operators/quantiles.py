"""Exact quantiles of large groups without gathering a group in one task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer, which is fine for discrete scores (a handful of levels)
but not for continuous values in a group that may hold a third of the data.
Here a first pass brackets each target rank with `percentile_approx`, whose
rank error is bounded by n / accuracy; a second pass counts values below the
bracket and gathers only the values inside it, pre-aggregated by value.
Groups whose bracket misses the target (never expected) are recomputed with
the exact aggregate as a fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.operators.joins import left_join_null_safe
from gradewise.session import materialize


def exact_quantiles(df: DataFrame, group_keys, value: str, probs: dict,
                    accuracy: int = 10_000) -> DataFrame:
    """One row per group with `n` and, for each name -> p in `probs`, the
    linearly interpolated quantile at 0-based position p * (n - 1).
    NULL values are ignored; a group with no value is absent."""
    group_keys = list(group_keys)
    names = list(probs)
    eps = 3.0 / accuracy
    # The values are read by the bracket pass, the selection pass and the fallback: pin them once.
    v = materialize(df.select(*group_keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull()))
    lo_p = [max(0.0, probs[k] - eps) for k in names]
    hi_p = [min(1.0, probs[k] + eps) for k in names]
    stats = v.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_x", hi_p, accuracy).alias("_hi"),
    )
    joined = left_join_null_safe(v, stats, group_keys, "inner")
    below = joined.groupBy(*group_keys).agg(*[
        F.sum(F.when(F.col("_x") < F.col("_lo")[i], 1).otherwise(0)).alias(f"_below{i}")
        for i in range(len(names))
    ])
    hits = F.filter(
        F.array(*[F.struct(F.lit(i).alias("q"), F.col("_x").alias("x"),
                           ((F.col("_x") >= F.col("_lo")[i]) & (F.col("_x") <= F.col("_hi")[i])).alias("in"))
                  for i in range(len(names))]),
        lambda s: s["in"])
    cand = (joined.select(*group_keys, F.explode(hits).alias("h"))
            .groupBy(*group_keys, F.col("h.q").alias("q"), F.col("h.x").alias("x"))
            .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(*group_keys, "q").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    cand = cand.withColumn("cum", F.coalesce(F.sum("c").over(w), F.lit(0)))
    info = left_join_null_safe(stats.select(*group_keys, "n"), below, group_keys)
    cand = left_join_null_safe(cand, info, group_keys, "inner")
    below_q = F.element_at(F.array(*[F.col(f"_below{i}") for i in range(len(names))]), F.col("q") + 1)
    p_q = F.element_at(F.array(*[F.lit(float(probs[k])) for k in names]), F.col("q") + 1)
    pos = p_q * (F.col("n") - 1)
    k0 = F.floor(pos)
    k1 = F.least(k0 + 1, F.col("n") - 1)
    start = below_q + F.col("cum")
    end = start + F.col("c")
    picked = cand.select(
        *group_keys, "q", "n",
        F.when((k0 >= start) & (k0 < end), F.col("x")).alias("x0"),
        F.when((k1 >= start) & (k1 < end), F.col("x")).alias("x1"),
        (pos - k0).alias("frac"),
    ).groupBy(*group_keys, "q").agg(
        F.first("n").alias("n"), F.max("x0").alias("x0"), F.max("x1").alias("x1"), F.first("frac").alias("frac"))
    picked = picked.withColumn(
        "val", F.col("x0") + F.col("frac") * (F.col("x1") - F.col("x0")))
    wide = picked.groupBy(*group_keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("q") == i, F.col("val"))).alias(k) for i, k in enumerate(names)])
    result = left_join_null_safe(stats.select(*group_keys, "n"), wide.drop("n"), group_keys)
    ok = F.lit(True)
    for k in names:
        ok = ok & F.col(k).isNotNull()
    good = result.filter(ok)
    # Fallback for any group whose bracket missed a target: the exact aggregate.
    bad = result.filter(~ok).select(*group_keys)
    exact = left_join_null_safe(v, bad, group_keys, "left_semi").groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile("_x", float(probs[k])).alias(k) for k in names])
    return good.unionByName(exact)
