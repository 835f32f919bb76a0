"""Approximate aggregates with stated error bounds, and the audit sample.

These use Spark's mergeable sketches (`percentile_approx`, HyperLogLog++
`approx_count_distinct`), which aggregate map-side and never hold a group's
values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.keys import key_ok, split_unit_key
from gradewise.plans.dashboard import dashboard_ratings
from gradewise.plans.inputs import Inputs
from gradewise.plans.totals import default_totals

# Rank error of percentile_approx is at most n / accuracy; 1/1000 is well inside
# the 1% + 1 bound the reports promise.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 1% keeps estimates
# well within 5% of the exact count.
DISTINCT_RSD = 0.01
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_item_medians(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median raw score per event and item, with the exact rating count."""
    scored = dashboard_ratings(Inputs(spark, base)).filter(F.col("points_scored").isNotNull())
    return scored.groupBy("event", "description").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx("points_scored", 0.5, QUANTILE_ACCURACY).alias("approx_median"))


def approx_distinct_graders(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct graders per event and trial, with the exact row count."""
    prepared = dashboard_ratings(Inputs(spark, base))
    return prepared.groupBy("event", "trial").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("grader_name", DISTINCT_RSD).alias("approx_graders"))


def approx_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of the default-scheme totals per event, measure and trial."""
    totals = default_totals(Inputs(spark, base)).filter(F.col("point_total").isNotNull())
    q = totals.groupBy("event", "measure", "trial").agg(
        F.count(F.lit(1)).alias("totals"),
        F.percentile_approx("point_total", DECILES, QUANTILE_ACCURACY).alias("_q"))
    levels = F.arrays_zip(F.array(*[F.lit(x) for x in DECILES]).alias("level"), F.col("_q").alias("value"))
    return q.select("event", "measure", "trial", "totals", F.explode(levels).alias("_lv")).select(
        "event", "measure", "trial", F.col("_lv.level").alias("level"), "totals",
        F.col("_lv.value").alias("value"))


def unit_draw(seed: int, *cols) -> "F.Column":
    """A uniform draw in [0, 1) per unit, fixed by the seed and the unit key.

    A hash of the key, not a per-partition random stream, so the sample does
    not change with partitioning or retries.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def audit_sample_units(spark: SparkSession, base: str, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """About `fraction` of well-keyed rated units, each drawn independently from `seed`."""
    inp = Inputs(spark, base)
    rows = split_unit_key(inp.grader_ratings.filter(key_ok(F.col("participant_name"), inp.cfg))
                          .select("participant_name"))
    units = rows.groupBy("participant", "event", "trial").agg(F.count(F.lit(1)).alias("ratings"))
    return units.filter(unit_draw(seed, F.col("participant"), F.col("event"), F.col("trial")) < fraction)
