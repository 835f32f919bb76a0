"""The dashboard recipe: prepared ratings, standardized scores and weighted totals.

Every statistic pools the whole population (all participants, all trials,
the supplementary cohort included); selections of one participant, event or
trial are filters applied to the results, never before the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.config import DEFAULT_CONFIG, ScoringConfig
from gradewise.functions.columns import map_between
from gradewise.functions.keys import split_unit_key
from gradewise.functions.scores import band, number_label, row_mean, strict_avg, strict_sum
from gradewise.operators.consensus import event_consensus, room_consensus
from gradewise.operators.joins import left_join_null_safe
from gradewise.operators.ordering import average_rank
from gradewise.operators.standardize import zscore
from gradewise.plans.inputs import Inputs
from gradewise.sources.csv_export import export_csv
from gradewise.session import materialize, work_dir, written

PREPARED_COLUMNS = ["participant", "event", "trial", "room", "measure", "category",
                    "description", "points_scored", "grader_name", "feature"]
UNIT = ["participant", "event", "trial"]


# ---------------------------------------------------------------- preparation

def prepare_dashboard_ratings(grader: DataFrame, cohort: DataFrame, rubric: DataFrame,
                              cfg: ScoringConfig = DEFAULT_CONFIG,
                              keep: tuple[str, ...] = ()) -> DataFrame:
    """Split unit keys, append the cohort, attach item metadata, keep scored categorized rows.

    `keep` names extra source columns to carry along (e.g. entered_at).
    """
    source_cols = ["participant_name", "room", "description", "result", "points_scored",
                   "grader_name", *keep]
    main = split_unit_key(grader.select(*source_cols))
    extra = cohort.select(*[c for c in source_cols if c != "room"]).withColumns({
        "event": F.lit(cfg.cohort_event),
        "room": F.lit(cfg.cohort_room),
        "trial": F.lit(cfg.cohort_trial),
        "participant": F.col("participant_name"),
    })
    return attach_items(main.unionByName(extra, allowMissingColumns=True), rubric, cfg, keep)


def attach_items(ratings: DataFrame, rubric: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Add each rating's item metadata, and keep scored rows of categorized items."""
    meta = rubric.select("description", "measure", "category", "feature")
    joined = left_join_null_safe(ratings, meta, ["description"])
    kept = joined.filter((F.col("result") == cfg.scored_result) & F.col("category").isNotNull())
    return kept.select(*PREPARED_COLUMNS, *keep)


def dashboard_ratings(inp: Inputs, keep: tuple[str, ...] = ()) -> DataFrame:
    return prepare_dashboard_ratings(inp.grader_ratings, inp.cohort_ratings, inp.rubric_key,
                                     inp.cfg, keep)


# ---------------------------------------------------------------- standardization

CELL = ["participant", "event", "trial", "measure", "category", "description"]


def consensus_scores(prepared: DataFrame, inp: Inputs) -> DataFrame:
    """One consensus per unit and item, events that are standardized only.

    Room-graded events average their room medians; the others pool all ratings.
    """
    cfg = inp.cfg
    scored = prepared.filter(F.col("event").isin(*cfg.scored_events))
    return event_consensus(scored, CELL, [cfg.room_event], rows=inp.rating_rows)


def standardize_consensus(cons: DataFrame, inp: Inputs) -> DataFrame:
    # The consensus feeds both the per-item statistics and the rows they scale;
    # a checkpoint keeps the ratings from being scanned and shuffled twice.
    cons = materialize(cons)
    z = zscore(cons, ["event", "description"], "points_scored", "score",
               broadcast_stats=inp.items_are_small(len(inp.cfg.scored_events)))
    return z.filter(F.col("score").isNotNull()).select(*CELL, "score")


def standardized(inp: Inputs, prepared: DataFrame | None = None) -> DataFrame:
    prepared = prepared if prepared is not None else dashboard_ratings(inp)
    return standardize_consensus(consensus_scores(prepared, inp), inp)


# ---------------------------------------------------------------- totals

TOTAL_COLUMNS = ["scheme", "participant", "event", "trial", "measure", "point_total"]


def weighted_totals_from(prepared: DataFrame, inp: Inputs, weight: str | None = None,
                         by: tuple[str, ...] = ()) -> DataFrame:
    """Task and Performance totals for every weight scheme, in one pass over the ratings.

    Task: room medians, averaged per unit and item, times the scheme weight,
    strictly summed and halved. Performance: category medians averaged, / 10.
    The three schemes are computed as three columns of one aggregation and then
    unpivoted, so the ratings are read and shuffled once. With `weight`, each
    input row stands for that many identical ratings (pre-counted input). `by`
    names columns that split each unit's totals further.
    """
    cfg = inp.cfg
    unit = [*UNIT, *by]
    weights = inp.numbered_weights.filter(F.col(cfg.gating_scheme).isNotNull())
    # Every rating is shuffled, so it takes its item's number along instead of the text. Unweighted items make
    # a total NULL, all in one as well as each by itself.
    numbered = left_join_null_safe(prepared.filter(F.col("measure") == cfg.task_measure),
                                   weights.select("description", "item"), ["description"])
    task = room_consensus(numbered, [*unit, "item"], "room", weight=weight, rows=inp.rating_rows)
    weighted = left_join_null_safe(task, weights.select("item", *[F.col(s).alias(f"_w_{s}") for s in cfg.schemes]), ["item"])
    task_totals = weighted.groupBy(*unit).agg(*[
        (strict_sum(F.col("points_scored") * F.col(f"_w_{s}")) / cfg.task_divisor).alias(s)
        for s in cfg.schemes
    ]).withColumn("measure", F.lit(cfg.task_measure))
    task_long = task_totals.unpivot([*unit, "measure"], list(cfg.schemes), "scheme", "point_total")

    perf = room_consensus(prepared.filter(F.col("measure") == cfg.performance_measure),
                          unit, "category", out="point_total", weight=weight,
                          rows=inp.rating_rows).withColumn("measure", F.lit(cfg.performance_measure))
    perf_long = perf.withColumn("point_total", F.col("point_total") / cfg.performance_divisor) \
        .withColumn("scheme", F.explode(F.array(*[F.lit(s) for s in cfg.schemes])))
    return task_long.select(*TOTAL_COLUMNS, *by).unionByName(perf_long.select(*TOTAL_COLUMNS, *by))


def cohort_sizes(totals: DataFrame, group) -> DataFrame:
    """Distinct participants per group, a NULL participant counting as one value."""
    return totals.groupBy(*group).agg(
        (F.countDistinct("participant")
         + F.max(F.when(F.col("participant").isNull(), 1).otherwise(0))).cast("long").alias("cohort_size"))


def rank_totals(totals: DataFrame, inp: Inputs, group=("scheme", "event", "measure", "trial")) -> DataFrame:
    """Ranks, cohort sizes and leader flags; the totals are pinned once and read by both parts."""
    group = list(group)
    totals = materialize(totals)
    ranked = average_rank(totals, group, "point_total", "rank", tiebreak=["participant"],
                          decimals=inp.cfg.tie_decimals, pinned=True)
    sized = left_join_null_safe(ranked, cohort_sizes(totals, group), group)
    return sized.withColumn("is_leader", F.coalesce(F.col("rank") == 1.0, F.lit(False)))


def default_standings(prepared: DataFrame, inp: Inputs) -> DataFrame:
    """Totals and ranks under the default weight scheme, from prepared ratings."""
    totals = weighted_totals_from(prepared, inp).filter(F.col("scheme") == inp.cfg.default_scheme)
    ranked = rank_totals(totals, inp, ("event", "measure", "trial"))
    return ranked.select(*UNIT, "measure", "point_total", "rank", "cohort_size", "is_leader")


# ---------------------------------------------------------------- public queries

def dashboard_ratings_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The dashboard's prepared rating table, written as Parquet and read back."""
    inp = Inputs(spark, base)
    path = out or work_dir(spark, "dashboard_ratings")
    dashboard_ratings(inp).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def standardized_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Consensus per unit and item, z-scored per event and item over everyone; written and read back."""
    return written(standardized(Inputs(spark, base)), out or work_dir(spark, "standardized_scores"))


def weighted_totals(spark: SparkSession, base: str) -> DataFrame:
    """Task and Performance totals by the dashboard recipe, for all three weight schemes."""
    inp = Inputs(spark, base)
    return weighted_totals_from(dashboard_ratings(inp), inp)


def leaderboard_all(inp: Inputs) -> DataFrame:
    totals = weighted_totals_from(dashboard_ratings(inp), inp)
    return rank_totals(totals, inp).select(*TOTAL_COLUMNS, "rank", "cohort_size", "is_leader")


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Every unit's rank within scheme, event, measure and trial, with cohort size and leader flag."""
    return leaderboard_all(Inputs(spark, base))


def leaderboard_weight3(spark: SparkSession, base: str) -> DataFrame:
    """The default-scheme leaderboard: the dashboard's headline view."""
    return leaderboard(spark, base).filter(F.col("scheme") == DEFAULT_CONFIG.default_scheme)


def cohort_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Unit totals plus one strict cohort-mean row ('event_ave') per scheme, event, measure and trial."""
    inp = Inputs(spark, base)
    totals = materialize(weighted_totals_from(dashboard_ratings(inp), inp))
    ave = totals.groupBy("scheme", "event", "measure", "trial").agg(
        strict_avg(F.col("point_total")).alias("point_total")
    ).withColumn("participant", F.lit("event_ave"))
    return totals.unionByName(ave.select(*TOTAL_COLUMNS))


def category_levels(rubric: DataFrame) -> DataFrame:
    """Listed categories and their display position."""
    return (rubric.filter(F.col("category").isNotNull() & F.col("category_order").isNotNull())
            .groupBy("category").agg(F.min("category_order").alias("category_order")))


def category_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean z-score per participant, event, measure, category and trial, in display order.

    Categories outside the display list pool into one NULL category.
    """
    inp = Inputs(spark, base)
    return profile_rows(standardized(inp), inp)


def profile_rows(z: DataFrame, inp: Inputs) -> DataFrame:
    levels = F.broadcast(category_levels(inp.rubric_key))
    leveled = left_join_null_safe(z, levels, ["category"]).withColumn(
        "category", F.when(F.col("category_order").isNotNull(), F.col("category")))
    return (leveled.groupBy("participant", "event", "measure", "category", "trial")
            .agg(F.avg("score").alias("score"), F.min("category_order").alias("category_order"))
            .select("participant", "event", "measure", "category", "category_order", "trial", "score"))


SCORECARD_KEY = ["participant", "event", "measure", "category", "description"]
SCORECARD_COLUMNS = [*SCORECARD_KEY, "trial1", "trial2", "trial3", "overall", "rank"]


def small_group_average_rank(df: DataFrame, group, value: str, tiebreak, decimals: int = 9) -> "F.Column":
    """Average rank for groups known to be small (one participant's items).

    Descending, ties after rounding share the mean position, NULLs last by tiebreak.
    """
    key = F.round(F.col(value), decimals)
    by_value = Window.partitionBy(*group).orderBy(key.desc_nulls_last())
    by_position = Window.partitionBy(*group).orderBy(key.desc_nulls_last(), *tiebreak)
    ties = Window.partitionBy(*group, key)
    return F.when(key.isNotNull(),
                  F.rank().over(by_value) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
                  ).otherwise(F.row_number().over(by_position)).cast("double")


def scorecard_rows(inp: Inputs, z: DataFrame | None = None) -> DataFrame:
    cfg = inp.cfg
    z = z if z is not None else standardized(inp)
    rostered = z.join(inp.roster.select("participant"), "participant", "left_semi")
    t1, t2, t3 = cfg.trials
    wide = rostered.groupBy(*SCORECARD_KEY).agg(*[
        F.max(F.when(F.col("trial") == t, F.col("score"))).alias(f"_z{i}")
        for i, t in enumerate(cfg.trials, start=1)
    ])
    wide = wide.withColumn("_overall", row_mean(F.col("_z1"), F.col("_z2"), F.col("_z3")))
    wide = wide.withColumn("rank", small_group_average_rank(
        wide, ["participant", "event", "measure"], "_overall", [F.col("category"), F.col("description")],
        cfg.tie_decimals))
    numeric = wide.select(*SCORECARD_KEY, F.col("_z1").alias("trial1"), F.col("_z2").alias("trial2"),
                          F.col("_z3").alias("trial3"), F.col("_overall").alias("overall"), "rank")
    # The rank is taken on the numeric overall score; then trial1..overall become bands.
    return map_between(numeric, "trial1", "overall", lambda c: band(c, cfg))


def item_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """For roster squads: each item's band per trial and overall, ranked within participant and block."""
    return scorecard_rows(Inputs(spark, base))


def scorecard_csv_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Scorecards as one CSV folder sorted by feature phase, with a leading row number."""
    inp = Inputs(spark, base)
    rows = scorecard_rows(inp)
    feat = inp.item_weights.select("description", "feature")
    with_feature = left_join_null_safe(rows, feat, ["description"])
    order = [F.col(c).asc_nulls_last() for c in
             ("feature", "participant", "event", "category", "rank", "description")]
    path = out or work_dir(spark, "scorecard_csv")
    return export_csv(with_feature, path, order, ["row_number", *SCORECARD_COLUMNS], number_rows=True)


def item_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Distinct standardized items per event, measure and category, largest first."""
    z = standardized(Inputs(spark, base))
    counts = (z.select("event", "measure", "category", "description").distinct()
              .groupBy("event", "measure", "category").agg(F.count(F.lit(1)).alias("items")))
    return counts.orderBy(F.col("items").desc(), F.col("category").asc_nulls_last())


def grader_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Share of each raw score in each grader's ratings per event, measure and trial."""
    prepared = dashboard_ratings(Inputs(spark, base))
    keys = ["event", "measure", "trial", "grader_name"]
    counts = (prepared.withColumn("points_label", number_label(F.col("points_scored")))
              .groupBy(*keys, "points_label").agg(F.count(F.lit(1)).alias("count")))
    # After the aggregation a grader's group holds one row per score label, so this window is small.
    total = F.sum("count").over(Window.partitionBy(*keys))
    return counts.withColumn("percent", F.col("count") / total)


def totals_csv_export(spark: SparkSession, base: str, scheme: str = DEFAULT_CONFIG.default_scheme,
                      out: str | None = None) -> DataFrame:
    """One weight scheme's dashboard totals as a CSV folder with header, NA for missing."""
    inp = Inputs(spark, base)
    totals = weighted_totals_from(dashboard_ratings(inp), inp).filter(F.col("scheme") == scheme)
    cols = ["participant", "event", "trial", "measure", "point_total"]
    path = out or work_dir(spark, "totals_csv")
    return export_csv(totals.select(*cols), path, None, cols)
