"""The dashboard's full report for a selection of squads: standings, cohort means, profile and scorecard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.config import DEFAULT_CONFIG
from gradewise.functions.scores import strict_avg
from gradewise.operators.joins import left_join_null_safe
from gradewise.plans.dashboard import leaderboard_all, profile_rows, scorecard_rows, standardized
from gradewise.plans.inputs import Inputs
from gradewise.session import materialize

REPORT = ["participant", "event", "measure"]
BANDS = ["trial1", "trial2", "trial3", "overall"]
LINE = [*REPORT, "panel", "line", "trial", "category", "description", "value", *BANDS]


def _panel(rows: DataFrame, name: str, order: Sequence) -> DataFrame:
    """One panel's lines, numbered within each report; columns it lacks are NULL."""
    numbered = rows.withColumn("line", F.row_number().over(Window.partitionBy(*REPORT).orderBy(*order)).cast("long"))
    return numbered.select(*REPORT, F.lit(name).alias("panel"), "line", *[
        F.col(c) if c in rows.columns else F.lit(None).cast("double" if c == "value" else "string").alias(c)
        for c in LINE[5:]])


def squad_report(spark: SparkSession, base: str, participants: Sequence[str] | None = None,
                 events: Sequence[str] = DEFAULT_CONFIG.scored_events, measures: Sequence[str] = DEFAULT_CONFIG.measures,
                 trials: Sequence[str] = DEFAULT_CONFIG.trials, scheme: str = DEFAULT_CONFIG.default_scheme) -> DataFrame:
    """Build the report of every selected squad on the roster, event and measure, in display order.

    Selections pick finished results: ranks, means and z-scores still cover
    everyone. An empty selection gives no rows.
    """
    inp = Inputs(spark, base)
    squads = inp.roster.select("participant").distinct()
    if participants is not None:
        squads = squads.filter(F.col("participant").isin(*participants))
    chosen = F.col("event").isin(*events) & F.col("measure").isin(*measures)
    run = F.col("trial").isin(*trials)
    board = materialize(leaderboard_all(inp).filter((F.col("scheme") == scheme) & chosen))
    reports = materialize(board.select(*REPORT).distinct().join(squads, "participant", "left_semi"))
    z = materialize(standardized(inp).filter(chosen))

    def selected(rows: DataFrame) -> DataFrame:
        return left_join_null_safe(rows, reports, REPORT, "left_semi")

    standing = selected(board.filter(run))
    panels = [_panel(standing.withColumn("value", F.col(column).cast("double")), name, ["trial"])
              for name, column in (("total", "point_total"), ("rank", "rank"), ("cohort_size", "cohort_size"))]
    cohort = board.filter(run).groupBy("event", "measure", "trial").agg(strict_avg(F.col("point_total")).alias("value"))
    panels.append(_panel(reports.join(cohort, ["event", "measure"]), "event_ave", ["trial"]))
    profile = selected(profile_rows(z, inp).filter(run)).withColumn("value", F.col("score"))
    panels.append(_panel(profile, "profile", [F.col("category_order").asc_nulls_last(), "category", "trial"]))
    items = selected(scorecard_rows(inp, z)).withColumn("value", F.col("rank"))
    panels.append(_panel(items, "item", ["category", "rank", "description"]))
    return reduce(DataFrame.unionByName, panels)
