"""Queries that combine others: each must agree with the queries it is made of."""

from pyspark.sql import functions as F

from gradewise.plans import dashboard
from gradewise.plans.inputs import Inputs
from gradewise.plans.report import squad_report
from tests.compare import assert_same_rows


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_reports_select_finished_results(spark, tables):
    base = tables["sf0.001"]
    full = squad_report(spark, base).cache()
    one = full.filter("panel = 'total'").first()
    part = squad_report(spark, base, [one["participant"]], [one["event"]], [one["measure"]], ["Trial1", "Trial3"])
    own = full.filter((F.col("participant") == one["participant"]) & (F.col("event") == one["event"])
                      & (F.col("measure") == one["measure"]) & (F.col("trial").isNull() | (F.col("trial") != "Trial2")))
    columns = [c for c in full.columns if c != "line"]
    assert_same_rows(rows(part, *columns), rows(own, *columns))
    numbers = part.groupBy("panel").agg(F.min("line"), F.max("line"), F.countDistinct("line"), F.count("*")).collect()
    assert {r["panel"] for r in numbers} >= {"total", "rank", "cohort_size", "event_ave", "item"}
    assert all(r[1] == 1 and r[2] == r[3] == r[4] for r in numbers)
    assert squad_report(spark, base, participants=[]).isEmpty() and squad_report(spark, base, trials=[]).filter("panel != 'item'").isEmpty()
    board = dashboard.leaderboard_weight3(spark, base).filter("event in ('SH', 'STX') and trial in ('Trial1', 'Trial2', 'Trial3')")
    listed = board.join(Inputs(spark, base).squad_roster.select("participant").distinct(), "participant", "left_semi")
    assert_same_rows(rows(full.filter("panel = 'rank'"), "participant", "event", "measure", "trial", "value"),
                     rows(listed, "participant", "event", "measure", "trial", "rank"))
