"""Model-based queries checked against brute-force computations and their stated laws."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.plans import approx, dashboard
from gradewise.plans.inputs import Inputs


@pytest.fixture(scope="module")
def small(tables):
    return tables["sf0.001"]


def brute_trim(scores, delta):
    kept, rounds = list(scores), 0
    while True:
        if not kept:
            return 0, len(scores), rounds, None
        m = statistics.median(kept)
        nxt = [s for s in kept if abs(s - m) <= delta]
        if len(nxt) == len(kept):
            return len(kept), len(scores) - len(kept), rounds, m
        kept, rounds = nxt, rounds + 1


def test_approximate_medians_and_distinct_counts_within_bounds(spark, small):
    inp = Inputs(spark, small)
    scored = dashboard.dashboard_ratings(inp).filter(F.col("points_scored").isNotNull()).toPandas()
    med = approx.approx_item_medians(spark, small).toPandas()
    for r in med.itertuples():
        vals = np.sort(scored[(scored.event == r.event) & (scored.description == r.description)].points_scored.values)
        n = len(vals)
        assert r.ratings == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.approx_median]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
    rows = dashboard.dashboard_ratings(inp).toPandas()
    for r in approx.approx_distinct_graders(spark, small).collect():
        ev_mask = rows.event.isna() if r["event"] is None else rows.event == r["event"]
        tr_mask = rows.trial.isna() if r["trial"] is None else rows.trial == r["trial"]
        sub = rows[ev_mask & tr_mask]
        exact = sub.grader_name.nunique()
        assert abs(r["approx_graders"] - exact) <= 0.05 * exact


def test_audit_sample_is_reproducible_and_unique(spark, small):
    a = approx.audit_sample_units(spark, small, seed=3)
    b = approx.audit_sample_units(spark, small, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == a.select("participant", "event", "trial").distinct().count()


def jobs_run(spark, work):
    """The result of `work` and the number of Spark jobs that it ran."""
    sc = spark.sparkContext
    group = f"jobs-of-{id(work)}"
    sc.setJobGroup(group, "counted")
    try:
        return work(), len(sc.statusTracker().getJobIdsForGroup(group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


SCORED = "participant string, event string, trial string, measure string, description string, grader_name string, points_scored double"
