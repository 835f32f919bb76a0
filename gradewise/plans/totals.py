"""Reports over the weighted totals: distributions, trends, rollups and blends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.joins import left_join_null_safe
from gradewise.operators.ordering import average_rank, count_below
from gradewise.operators.quantiles import exact_quantiles
from gradewise.plans.batch import batch_tables, batch_totals_from, composite_scores
from gradewise.plans.dashboard import dashboard_ratings, leaderboard_all, weighted_totals_from
from gradewise.plans.inputs import Inputs
from gradewise.plans.items import pearson
from gradewise.session import materialize

UNIT = ["participant", "event", "trial"]
GROUP = ["event", "measure", "trial"]


def default_totals(inp: Inputs) -> DataFrame:
    """Dashboard totals of the default weight scheme, without the scheme column."""
    totals = weighted_totals_from(dashboard_ratings(inp), inp)
    return totals.filter(F.col("scheme") == inp.cfg.default_scheme).drop("scheme")


def batch_recipe_totals(inp: Inputs) -> DataFrame:
    prepared, imputed = batch_tables(inp)
    return batch_totals_from(prepared, imputed, inp)


def weight_scheme_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Task totals and ranks under the three schemes side by side, with the largest rank shift."""
    inp = Inputs(spark, base)
    cfg = inp.cfg
    board = leaderboard_all(inp).filter(F.col("measure") == cfg.task_measure)
    wide = board.groupBy(*UNIT).agg(
        *[F.max(F.when(F.col("scheme") == s, F.col("point_total"))).alias(f"total_{s}") for s in cfg.schemes],
        *[F.max(F.when(F.col("scheme") == s, F.col("rank"))).alias(f"rank_{s}") for s in cfg.schemes])
    ranks = [F.col(f"rank_{s}") for s in cfg.schemes]
    complete = F.lit(True)
    for s in cfg.schemes:
        complete = complete & F.col(f"total_{s}").isNotNull()
    return wide.withColumn("rank_shift", F.when(complete, F.greatest(*ranks) - F.least(*ranks)))


def recipe_discrepancy(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard and batch totals per unit and measure, and batch minus dashboard."""
    inp = Inputs(spark, base)
    dash = default_totals(inp).withColumnRenamed("point_total", "dashboard_total")
    batch = batch_recipe_totals(inp).withColumnRenamed("point_total", "batch_total")
    joined = left_join_null_safe(dash, batch, [*UNIT, "measure"], "full")
    return joined.select(*UNIT, "measure", "dashboard_total", "batch_total",
                         (F.col("batch_total") - F.col("dashboard_total")).alias("difference"))


def company_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Default-scheme totals of each company's rostered squads per event, measure and trial."""
    inp = Inputs(spark, base)
    totals = default_totals(inp).join(inp.roster.select("participant", "company"), "participant", "inner")
    return totals.groupBy("company", *GROUP).agg(
        F.countDistinct("participant").alias("squads"),
        F.countDistinct(F.when(F.col("point_total").isNotNull(), F.col("participant"))).alias("scored"),
        F.avg("point_total").alias("mean_total"),
        F.max("point_total").alias("best_total"),
    ).select("company", "event", "measure", "trial", "squads", "scored", "mean_total", "best_total")


def event_trial_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, NULLs, mean, exact median, range and sd of default-scheme totals per group."""
    totals = materialize(default_totals(Inputs(spark, base)))
    basic = totals.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("participants"),
        F.count(F.when(F.col("point_total").isNull(), 1)).alias("null_totals"),
        F.avg("point_total").alias("mean_total"),
        F.min("point_total").alias("min_total"),
        F.max("point_total").alias("max_total"),
        F.stddev_samp("point_total").alias("sd_total"),
    )
    med = exact_quantiles(totals, GROUP, "point_total", {"median_total": 0.5}).drop("n")
    return left_join_null_safe(basic, med, GROUP).select(
        "event", "measure", "trial", "participants", "null_totals", "mean_total", "median_total",
        "min_total", "max_total", "sd_total")


def progression(inp: Inputs) -> DataFrame:
    t1, t2, t3 = inp.cfg.trials
    totals = default_totals(inp)
    wide = totals.groupBy("participant", "event", "measure").agg(
        *[F.max(F.when(F.col("trial") == t, F.col("point_total"))).alias(f"total_trial{i}")
          for i, t in enumerate((t1, t2, t3), start=1)])
    return wide.withColumn("change", F.col("total_trial3") - F.col("total_trial1"))


def trial_progression(spark: SparkSession, base: str) -> DataFrame:
    """Default-scheme totals across the three trials and the change from first to last."""
    return progression(Inputs(spark, base))


def rank_stability(spark: SparkSession, base: str) -> DataFrame:
    """How a participant's default-scheme rank moves across trials."""
    inp = Inputs(spark, base)
    board = leaderboard_all(inp).filter(
        (F.col("scheme") == inp.cfg.default_scheme) & F.col("point_total").isNotNull())
    ranks = [F.max(F.when(F.col("trial") == t, F.col("rank"))).alias(f"rank_trial{i}")
             for i, t in enumerate(inp.cfg.trials, start=1)]
    wide = board.groupBy("participant", "event", "measure").agg(*ranks)
    cols = [F.col(f"rank_trial{i}") for i in range(1, len(inp.cfg.trials) + 1)]
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols[1:]),
                  F.when(cols[0].isNotNull(), 1).otherwise(0))
    return wide.select("participant", "event", "measure", *cols,
                       F.least(*cols).alias("best_rank"), F.greatest(*cols).alias("worst_rank"),
                       present.cast("long").alias("trials"))


def total_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Each default-scheme total as the share of its cohort's other totals strictly below it."""
    inp = Inputs(spark, base)
    totals = default_totals(inp)
    below = count_below(totals, GROUP, "point_total", "_below", "_n", inp.cfg.tie_decimals)
    pct = F.when(F.col("point_total").isNull(), F.lit(None).cast("double")) \
        .when(F.col("_n") == 1, F.lit(0.0)) \
        .otherwise(F.col("_below") / (F.col("_n") - 1))
    return below.select(*UNIT, "measure", "point_total", pct.alias("percentile"))


def composite_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Units ranked within event and trial by the equal blend of batch Task and Performance."""
    inp = Inputs(spark, base)
    comp = composite_scores(batch_recipe_totals(inp), inp.cfg)
    ranked = average_rank(comp, ["event", "trial"], "composite", "rank", tiebreak=["participant"],
                          decimals=inp.cfg.tie_decimals)
    return ranked.select(*UNIT, "composite", "rank")


def composite_wide(inp: Inputs) -> DataFrame:
    from gradewise.plans.batch import composite_summary_from
    return composite_summary_from(batch_recipe_totals(inp), inp.cfg)


def cross_event_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per trial: participants with both SH and STX composites, and the correlation between them."""
    inp = Inputs(spark, base)
    cfg = inp.cfg
    wide = composite_wide(inp)
    a, b = cfg.room_event, [e for e in cfg.scored_events if e != cfg.room_event][0]
    per_trial = [wide.select(F.lit(t).alias("trial"), F.col(f"{a}_{t}").alias("_a"), F.col(f"{b}_{t}").alias("_b"))
                 for t in cfg.trials]
    long = per_trial[0]
    for df in per_trial[1:]:
        long = long.unionByName(df)
    stats = long.groupBy("trial").agg(
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).alias("pairs"),
        pearson("_a", "_b").alias("correlation"))
    trials = long.sparkSession.createDataFrame([(t,) for t in cfg.trials], "trial string")
    return left_join_null_safe(trials, stats, ["trial"]).select(
        "trial", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "correlation")


def trial3_total_forecast(spark: SparkSession, base: str, min_rows: int = 4) -> DataFrame:
    """Missing Trial3 totals predicted by least squares on Trial1 and Trial2, per event and measure.

    Means, variances and covariances per group come from one pass, and both
    slopes from them as column expressions. A group without a unique fit is left out.
    """
    inp = Inputs(spark, base)
    prog = progression(inp)
    train = prog.filter(F.col("total_trial1").isNotNull() & F.col("total_trial2").isNotNull()
                        & F.col("total_trial3").isNotNull())
    x1, x2, y = F.col("total_trial1"), F.col("total_trial2"), F.col("total_trial3")
    # Variances and covariances are centred, so neither level nor spread of the totals matters.
    s = train.groupBy("event", "measure").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("v1"), F.var_pop(x2).alias("v2"), F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("c1y"), F.covar_pop(x2, y).alias("c2y"))
    c = F.col
    # The fit is unique unless a predictor is constant or the two lie on one line.
    unexplained = 1 - F.try_divide(c("v12") * c("v12"), c("v1") * c("v2"))
    constant = (c("v1") <= 1e-18 * c("m1") * c("m1")) | (c("v2") <= 1e-18 * c("m2") * c("m2"))
    d = c("v1") * c("v2") - c("v12") * c("v12")
    slope1 = (c("c1y") * c("v2") - c("c2y") * c("v12")) / d
    slope2 = (c("c2y") * c("v1") - c("c1y") * c("v12")) / d
    coef = (s.filter((c("n") >= min_rows) & ~constant & (unexplained > 1e-9))
            .select("event", "measure", c("n").alias("training_rows"), "m1", "m2", "my",
                    slope1.alias("slope1"), slope2.alias("slope2")))
    targets = prog.filter(F.col("total_trial1").isNotNull() & F.col("total_trial2").isNotNull()
                          & F.col("total_trial3").isNull())
    joined = left_join_null_safe(targets, coef, ["event", "measure"], "inner")
    return joined.select("participant", "event", "measure",
                         (c("my") + c("slope1") * (x1 - c("m1")) + c("slope2") * (x2 - c("m2")))
                         .alias("predicted_trial3"),
                         c("training_rows").cast("long").alias("training_rows"))
