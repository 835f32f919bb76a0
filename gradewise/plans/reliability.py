"""How far results can be trusted: agreement on each item, and how much hangs on one grader."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.multisets import median_of
from gradewise.operators.consensus import cluster_by, median_by_counts
from gradewise.operators.joins import left_join_null_safe
from gradewise.operators.ordering import grouped_running_total
from gradewise.plans.dashboard import UNIT, dashboard_ratings, rank_totals, weighted_totals_from
from gradewise.plans.graders import scored_ratings
from gradewise.plans.inputs import Inputs
from gradewise.session import materialize

ITEM = ["event", "measure", "description"]
CASE = ["participant", "trial", "room"]


# ---------------------------------------------------------------- agreement

def interval_alpha(values: DataFrame, item=ITEM, case=CASE, value: str = "points_scored") -> DataFrame:
    """Krippendorff's alpha for interval data per item, from one value per case and grader.

    The squared differences of all pairs follow from counts, sums and sums of
    squares, so no pairs are formed and each item is added up in all tasks.
    Cases with a single value are left out; alpha is NULL if all values are equal.
    """
    x = F.col(value)
    cases = values.groupBy(*item, *case).agg(
        F.count(x).alias("m"), F.sum(x).alias("s"), F.sum(x * x).alias("q")).filter("m >= 2")
    m, s, q = F.col("m"), F.col("s"), F.col("q")
    sums = cases.groupBy(*item).agg(
        F.count(F.lit(1)).alias("cases"), F.sum(m).alias("ratings"),
        F.sum(2 * (m * q - s * s) / (m - 1)).alias("within"), F.sum(s).alias("_s"), F.sum(q).alias("_q"))
    n = F.col("ratings")
    expected = 2 * (n * F.col("_q") - F.col("_s") * F.col("_s")) / (n * (n - 1))
    return sums.select(*item, "cases", "ratings",
                       F.when(expected > 1e-12, 1 - F.col("within") / n / expected).alias("alpha"))


def interrater_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Measure per item how reliably graders of the same unit and room agree, corrected for chance.

    A grader's value is the median of their scores of the item there.
    """
    inp = Inputs(spark, base)
    scored = cluster_by(scored_ratings(inp), [*ITEM, *CASE], inp.rating_rows)
    return interval_alpha(median_by_counts(scored, [*ITEM, *CASE, "grader_name"]))


# ---------------------------------------------------------------- influence of single graders

def _mean(values: Column) -> Column:
    """The mean of an array's non-NULL values; NULL without any."""
    there = F.array_compact(values)
    return F.when(F.size(there) > 0, F.aggregate(there, F.lit(0.0), lambda total, v: total + v) / F.size(there))


def parts_without_each_grader(ratings: DataFrame, inp: Inputs) -> DataFrame:
    """Per unit and part of a total, its value and, for each grader with a score there, the value without them.

    Parts are the items of Task and the categories of Performance. A part that
    would lose its last score keeps its value. One row per part and grader,
    with the number of their scores, and `parts`, how many parts have a value.
    """
    cfg = inp.cfg
    task = F.col("measure") == cfg.task_measure
    unit = [*UNIT, "measure"]
    scores = ratings.filter(F.col("points_scored").isNotNull() & F.col("measure").isin(
        cfg.task_measure, cfg.performance_measure)).select(
        *unit, F.when(task, F.col("description")).otherwise(F.col("category")).alias("part"),
        F.when(task, F.col("room")).alias("room"), "grader_name", "points_scored")
    counts = cluster_by(scores, unit, inp.rating_rows).groupBy(
        *unit, "part", "room", "grader_name", "points_scored").agg(F.count(F.lit(1)).alias("n"))
    rooms = counts.groupBy(*unit, "part", "room").agg(F.array_sort(F.collect_list(F.struct(
        F.col("points_scored").alias("v"), F.col("grader_name").alias("g"), "n"))).alias("tally"))
    graders = F.array_distinct(F.transform("tally", lambda x: x["g"]))
    medians = rooms.select(*unit, "part", median_of(F.col("tally")).alias("median"), F.transform(graders, lambda g: F.struct(
        g.alias("g"), F.aggregate(F.filter("tally", lambda x: x["g"] == g), F.lit(0).cast("long"),
                                  lambda total, x: total + x["n"]).alias("n"),
        median_of(F.filter("tally", lambda x: x["g"] != g)).alias("median"))).alias("without"))
    parts = medians.groupBy(*unit, "part").agg(F.collect_list(F.struct("median", "without")).alias("rooms"))
    counted = parts.withColumn("parts", F.count(F.lit(1)).over(Window.partitionBy(*unit)))
    everyone = F.array_distinct(F.flatten(F.transform("rooms", lambda r: F.transform(r["without"], lambda w: w["g"]))))
    each = counted.select(*unit, "part", "parts", "rooms", F.explode(everyone).alias("grader_name"))

    def own(room: Column) -> Column:
        """What the room's graders list says of this grader; NULL if they did not score there."""
        return F.get(F.filter(room["without"], lambda w: w["g"] == F.col("grader_name")), 0)

    value = _mean(F.transform("rooms", lambda r: r["median"]))
    without = _mean(F.transform("rooms", lambda r: F.when(own(r).isNull(), r["median"]).otherwise(own(r)["median"])))
    n = F.aggregate("rooms", F.lit(0).cast("long"), lambda total, r: total + F.coalesce(own(r)["n"], F.lit(0)))
    return each.select(*unit, "part", "parts", "grader_name", n.alias("ratings"), value.alias("value"),
                       F.coalesce(without, value).alias("without"))


def place_among(rows: DataFrame, totals: DataFrame, group, value: str, own: str, decimals: int) -> DataFrame:
    """Add `place`: the average rank that `value` would take among its group's totals, in place of the row's `own` total.

    Values and totals are put in one order per group, in which a running count says how many totals are higher.
    """
    key = F.round(F.col(value), decimals)
    known = totals.filter("point_total is not null").groupBy(*group, F.round("point_total", decimals).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"))
    asked = rows.select(*group, key.alias("_key")).distinct().withColumn("_n", F.lit(0).cast("long"))
    merged = materialize(known.unionByName(asked).groupBy(*group, "_key").agg(F.sum("_n").alias("_n")))
    ordered = grouped_running_total(merged, group, [F.col("_key").desc()], "_n", "_above")
    placed = left_join_null_safe(rows.withColumn("_key", key), ordered, [*group, "_key"])
    before = F.round(F.col(own), decimals)
    above = F.col("_above") - (before > F.col("_key")).cast("long")
    level = F.col("_n") - (before == F.col("_key")).cast("long")
    return placed.withColumn("place", above + 1 + level / 2.0).drop("_key", "_n", "_above")


def grader_influence(spark: SparkSession, base: str) -> DataFrame:
    """Show how each unit's default-scheme total and rank would change without each of its graders."""
    inp = Inputs(spark, base)
    cfg = inp.cfg
    cohort = ["event", "measure", "trial"]
    unit = [*UNIT, "measure"]
    totals = weighted_totals_from(dashboard_ratings(inp), inp).filter(F.col("scheme") == cfg.default_scheme).drop("scheme")
    board = materialize(rank_totals(totals, inp, cohort).select(*unit, "point_total", "rank"))
    parts = parts_without_each_grader(dashboard_ratings(inp), inp)
    weights = inp.item_weights.select(F.col("description").alias("part"), F.col(cfg.default_scheme).alias("weight"))
    weighted = left_join_null_safe(parts, weights, ["part"])
    share = F.when(F.col("measure") == cfg.task_measure, F.col("weight") / cfg.task_divisor).otherwise(
        1 / F.col("parts") / cfg.performance_divisor)
    shifts = weighted.groupBy(*unit, "grader_name").agg(
        F.sum("ratings").alias("ratings"), F.sum((F.col("value") - F.col("without")) * share).alias("shift"))
    rows = left_join_null_safe(shifts, board.filter("point_total is not null"), unit, "inner").withColumn(
        "total_without", F.col("point_total") - F.col("shift"))
    placed = place_among(materialize(rows), board, cohort, "total_without", "point_total", cfg.tie_decimals)
    return placed.select(*unit, "grader_name", "ratings", "point_total", "total_without", "shift", "rank",
                         F.col("place").alias("rank_without"))
