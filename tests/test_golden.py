"""The hand-worked example: three squads, two Task and two Performance items."""

import pytest
from pyspark.sql import functions as F

from gradewise.plans import dashboard
from tests.fixtures import golden_rows, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("golden"), golden_rows())


def by(df, *keys, value):
    if len(keys) == 1:
        return {r[keys[0]]: r[value] for r in df.collect()}
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def approx(x):
    return pytest.approx(x, abs=1e-6)


def test_standardized_scores(spark, golden):
    z = by(dashboard.standardized_scores(spark, golden), "participant", "description", value="score")
    assert z[("Squad1", "T1")] == approx(0) and z[("Squad2", "T1")] == approx(1) and z[("Squad3", "T1")] == approx(-1)
    assert not any(d == "T2" for _, d in z)  # constant item disappears
    assert z[("Squad1", "P1")] == approx(1) and z[("Squad2", "P1")] == approx(0) and z[("Squad3", "P1")] == approx(-1)
    assert z[("Squad1", "P2")] == approx(-0.707107) and z[("Squad2", "P2")] == approx(0.707107)
    assert ("Squad3", "P2") not in z


def test_dashboard_totals_and_ranks(spark, golden):
    board = dashboard.leaderboard(spark, golden).filter(F.col("scheme") == "weight3")
    totals = by(board, "participant", "measure", value="point_total")
    ranks = by(board, "participant", "measure", value="rank")
    leaders = by(board, "participant", "measure", value="is_leader")
    assert [totals[(p, "Task")] for p in ("Squad1", "Squad2", "Squad3")] == [approx(0.625), approx(0.75), approx(0.25)]
    assert [ranks[(p, "Task")] for p in ("Squad1", "Squad2", "Squad3")] == [2.0, 1.0, 3.0]
    assert [totals[(p, "Performance")] for p in ("Squad1", "Squad2", "Squad3")] == [approx(0.5), approx(0.5), approx(0.4)]
    assert [ranks[(p, "Performance")] for p in ("Squad1", "Squad2", "Squad3")] == [1.5, 1.5, 3.0]
    assert leaders[("Squad2", "Task")] and not any(leaders[(p, "Performance")] for p in ("Squad1", "Squad2", "Squad3"))


def test_cohort_mean(spark, golden):
    comp = dashboard.cohort_comparison(spark, golden).filter(
        (F.col("scheme") == "weight3") & (F.col("participant") == "event_ave"))
    got = by(comp, "measure", value="point_total")
    assert got["Task"] == approx(0.541667) and got["Performance"] == approx(0.466667)


def test_inventory_and_distribution(spark, golden):
    inv = by(dashboard.item_inventory(spark, golden), "category", value="items")
    assert inv["Clearing"] == 1
    dist = dashboard.grader_distribution(spark, golden).filter(F.col("measure") == "Task")
    got = by(dist, "grader_name", "points_label", value="percent")
    assert got[("g1", "0")] == approx(1 / 3) and got[("g1", "2")] == approx(2 / 3)
    assert got[("g2", "2")] == approx(0.5) and got[("g2", None)] == approx(0.5)
