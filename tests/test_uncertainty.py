"""Rank intervals against seasons redrawn score by score."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from gradewise.plans.dashboard import dashboard_ratings
from gradewise.plans.inputs import Inputs
from gradewise.plans.uncertainty import COHORT, KEY, drawn_totals, median_groups, rank_uncertainty


def test_medians_are_drawn_as_if_score_by_score():
    random = np.random.default_rng(1)
    for scores in ([1.0], [0, 2.0], [0, 1, 2.0], [0, 0.5, 1, 2.0], [0, 1, 1, 2, 2, 2, 7.0]):
        direct = drawn_totals([{"scores": scores, "share": 1.0}], 40_000, random)
        plain = np.median(random.choice(scores, (40_000, len(scores))), axis=1)
        for value in np.unique(plain):
            assert abs((direct <= value).mean() - (plain <= value).mean()) < 0.015


def test_groups_of_equal_scores_need_no_draws():
    random = np.random.default_rng(1)
    groups = [{"scores": [2.0, 2.0], "share": 0.5}, {"scores": [3.0], "share": 1.0}]
    assert (drawn_totals(groups, 9, random) == 4.0).all()
    assert random.random() == np.random.default_rng(1).random()


def test_intervals_hold_nine_tenths_of_redrawn_ranks(spark, tables):
    inp = Inputs(spark, tables["sf0.001"])
    rows = {tuple(r[k] for k in KEY): r for r in rank_uncertainty(spark, tables["sf0.001"]).collect()}
    cohorts = defaultdict(list)
    for r in median_groups(dashboard_ratings(inp), inp).collect():
        if tuple(r[k] for k in KEY) in rows:
            cohorts[tuple(r[k] for k in COHORT)].append(r)
    random, good = np.random.default_rng(5), 0
    for units in cohorts.values():
        totals = np.array([sum(g["share"] * np.median(random.choice(g["scores"], (1500, len(g["scores"]))), axis=1)
                               for g in u["groups"]) for u in units]).round(9)
        for u, own in zip(units, totals):
            place = 1 + (totals > own).sum(axis=0) + ((totals == own).sum(axis=0) - 1) / 2
            low, high = (rows[tuple(u[k] for k in KEY)][c] for c in ("rank_low", "rank_high"))
            good += ((place < low).mean() <= 0.09 and (place <= low).mean() >= 0.01 and low <= high
                     and (place > high).mean() <= 0.09 and (place >= high).mean() >= 0.01)
    assert good >= 0.99 * len(rows) > 0


def test_the_same_seed_gives_the_same_rows(spark, tables):
    first, again = (rank_uncertainty(spark, tables["sf0.001"], seed=3) for _ in range(2))
    assert first.exceptAll(again).isEmpty() and first.filter(F.col("rank_low") < F.col("rank_high")).count() > 0
