"""The parts of a total must add up to it."""

import pytest
from pyspark.sql import functions as F

from gradewise.plans.breakdown import total_breakdown
from gradewise.plans.dashboard import UNIT, weighted_totals


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_points_sum_to_the_total(spark, tables, folder):
    key = [*UNIT, "measure"]
    parts = total_breakdown(spark, tables[folder]).groupBy(*key).agg(
        F.sum("points").alias("points"), F.bool_or(F.col("points").isNull()).alias("lacks"))
    split = {tuple(r)[:4]: (r["points"], r["lacks"]) for r in parts.collect()}
    totals = {tuple(r[c] for c in key): r["point_total"]
              for r in weighted_totals(spark, tables[folder]).filter("scheme = 'weight3'").collect()}
    assert split.keys() == totals.keys() and any(total is not None for total in totals.values())
    for unit, total in totals.items():
        if total is not None:
            assert split[unit][0] == pytest.approx(total)
        if unit[3] == "Task":
            assert split[unit][1] == (total is None)
