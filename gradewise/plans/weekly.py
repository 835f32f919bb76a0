"""The leaderboard as it stood at the end of every week.

Ratings are read once. A table of changes holds each cell's median only for
the weeks in which it changes; totals are formed for the weeks in which a unit
changes, and carried forward to the weeks in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.multisets import median_of
from gradewise.operators.consensus import cluster_by
from gradewise.plans.dashboard import UNIT, dashboard_ratings, rank_totals, weighted_totals_from
from gradewise.plans.inputs import Inputs

WEEK = 7 * 86400
#: Weeks start on Mondays at 00:00 UTC; this one is the first after 1970 began.
FIRST_MONDAY = 4 * 86400
CELL = [*UNIT, "measure", "description", "room", "category"]


def week_end(moment: Column) -> Column:
    """The first Monday, 00:00 UTC, after a moment; one of these starts a week of its own."""
    week = F.floor((F.unix_seconds(moment) - FIRST_MONDAY) / WEEK) + 1
    return F.timestamp_seconds(week * WEEK + FIRST_MONDAY)


def median_changes(ratings: DataFrame, inp: Inputs) -> DataFrame:
    """Each median that totals are made of, with `changes`: the weeks in which it changes and its new values.

    Tasks have one median per item and room, Performance one per category. The
    first week counts as a change, also if it brings no score.
    """
    cfg = inp.cfg
    task = F.col("measure") == cfg.task_measure
    cells = ratings.filter(F.col("measure").isin(cfg.task_measure, cfg.performance_measure)).select(
        *UNIT, "measure", F.when(task, F.col("description")).alias("description"), F.when(task, F.col("room")).alias("room"),
        F.when(~task, F.col("category")).alias("category"), "points_scored", "week_end")
    # All of a unit's work below stays where this puts its ratings.
    counts = cluster_by(cells, [*UNIT, "measure"], inp.rating_rows).groupBy(
        *CELL, "points_scored", "week_end").agg(F.count(F.lit(1)).alias("n"))
    tallies = counts.groupBy(*CELL).agg(F.array_sort(F.collect_list(F.struct(
        F.col("points_scored").alias("v"), F.col("week_end").alias("week"), "n"))).alias("tally"))
    scored = F.filter("tally", lambda x: x["v"].isNotNull())
    weeks = F.array_sort(F.array_distinct(F.transform("tally", lambda x: x["week"])))
    medians = tallies.select(*CELL, F.transform(weeks, lambda w: F.struct(
        w.alias("week"), median_of(F.filter(scored, lambda x: x["week"] <= w)).alias("median"))).alias("medians"))
    return medians.select(*CELL, F.filter("medians", lambda m, i: (i == 0) | ~m["median"].eqNullSafe(
        F.get("medians", i - 1)["median"])).alias("changes"))


def weekly_totals(ratings: DataFrame, inp: Inputs) -> DataFrame:
    """Default-scheme totals for every week in which one of the unit's medians changes."""
    changes = median_changes(ratings, inp)
    own = Window.partitionBy(*UNIT, "measure")
    weeks = changes.withColumn("weeks", F.array_distinct(F.flatten(F.collect_list(
        F.transform("changes", lambda c: c["week"])).over(own))))
    standing = weeks.select(*CELL, "changes", F.explode("weeks").alias("week_end")).withColumn(
        "now", F.try_element_at(F.filter("changes", lambda c: c["week"] <= F.col("week_end")), F.lit(-1)))
    medians = standing.filter("now is not null").select(*CELL, "week_end", F.col("now.median").alias("points_scored"))
    return weighted_totals_from(medians, inp, by=("week_end",)).filter(F.col("scheme") == inp.cfg.default_scheme)


def weekly_standings(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the default-scheme leaderboard as it stood at the end of every week with a rating.

    Ratings without an entry time count from the first week on.
    """
    inp = Inputs(spark, base)
    entered = inp.grader_ratings.select("entered_at").unionByName(inp.cohort_ratings.select("entered_at"))
    # One value per week of the season.
    season = [r[0] for r in entered.filter("entered_at is not null").select(
        F.unix_seconds(week_end(F.col("entered_at"))).alias("s")).distinct().orderBy("s").collect()]
    weeks = F.transform(F.array(*map(F.lit, season)).cast("array<long>"), F.timestamp_seconds)
    ratings = dashboard_ratings(inp, ("entered_at",)).withColumn(
        "week_end", F.coalesce(week_end(F.col("entered_at")), F.get(weeks, 0)))
    totals = weekly_totals(ratings, inp)
    following = F.lead("week_end").over(Window.partitionBy(*UNIT, "measure").orderBy("week_end"))
    carried = totals.withColumn("until", following).withColumn("week_end", F.explode(F.filter(
        weeks, lambda w: (w >= F.col("week_end")) & (F.col("until").isNull() | (w < F.col("until"))))))
    ranked = rank_totals(carried.drop("until"), inp, ("week_end", "event", "measure", "trial"))
    return ranked.select("week_end", *UNIT, "measure", "point_total", "rank", "cohort_size", "is_leader")
