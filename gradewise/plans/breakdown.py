"""Where each squad won and lost points: the parts of its totals beside the cohort's average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.scores import strict_sum
from gradewise.operators.consensus import cluster_by, median_by_counts, room_consensus
from gradewise.operators.joins import left_join_null_safe
from gradewise.plans.dashboard import UNIT, dashboard_ratings
from gradewise.plans.inputs import Inputs
from gradewise.session import materialize

PART = [*UNIT, "measure", "part"]


def task_parts(prepared: DataFrame, inp: Inputs, scheme: str) -> DataFrame:
    """Each item's consensus per unit, and what it adds to the Task total under a weight scheme."""
    cfg = inp.cfg
    items = room_consensus(prepared.filter(F.col("measure") == cfg.task_measure), [*UNIT, "measure", "description"],
                           out="score", rows=inp.rating_rows)
    # An item listed twice counts twice in the total; together its rows are one part.
    weights = (inp.item_weights.filter(F.col(cfg.gating_scheme).isNotNull())
               .groupBy("description").agg(strict_sum(F.col(scheme)).alias("weight")))
    weighted = left_join_null_safe(items, F.broadcast(weights) if inp.items_are_small() else weights, ["description"])
    return weighted.withColumnRenamed("description", "part").select(
        *PART, "score", (F.col("score") * F.col("weight") / cfg.task_divisor).alias("points"))


def performance_parts(prepared: DataFrame, inp: Inputs) -> DataFrame:
    """Each category's median per unit, and its share of the Performance total."""
    unit = [*UNIT, "measure"]
    rows = cluster_by(prepared.filter(F.col("measure") == inp.cfg.performance_measure), unit, inp.rating_rows)
    categories = median_by_counts(rows.withColumnRenamed("category", "part"), PART, out="score")
    scored = F.count("score").over(Window.partitionBy(*unit))
    return categories.select(
        *PART, "score", F.try_divide(F.col("score") / inp.cfg.performance_divisor, scored).alias("points"))


def total_breakdown(spark: SparkSession, base: str, scheme: str | None = None) -> DataFrame:
    """Split every unit's totals into what each item (Task) or category (Performance) adds to them.

    A unit's points sum to its total where that is not NULL. `cohort_points` is
    the mean over all units with the same part, event, trial and measure, and
    `gap` the distance from it.
    """
    inp = Inputs(spark, base)
    prepared = dashboard_ratings(inp)
    parts = materialize(task_parts(prepared, inp, scheme or inp.cfg.default_scheme)
                        .unionByName(performance_parts(prepared, inp)))
    cohort = ["event", "trial", "measure", "part"]
    means = parts.groupBy(*cohort).agg(F.avg("points").alias("cohort_points"))
    return left_join_null_safe(parts, means, cohort).select(
        *PART, "score", "points", "cohort_points", (F.col("points") - F.col("cohort_points")).alias("gap"))
