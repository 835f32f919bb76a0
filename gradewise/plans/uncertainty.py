"""How far each rank could move by chance, by ranking many seasons that might as well have been.

Totals are sums of medians of small groups of scores. A median of scores drawn
anew, with replacement, is an order statistic of the group, so it is drawn
directly: by one or two random numbers, however many scores the group has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators.consensus import cluster_by
from gradewise.operators.joins import left_join_null_safe
from gradewise.plans.dashboard import UNIT, dashboard_ratings, rank_totals, weighted_totals_from
from gradewise.plans.inputs import Inputs
from gradewise.session import materialize

KEY = [*UNIT, "measure"]
COHORT = ["event", "measure", "trial"]
#: About how many redrawn totals are ranked at once.
RUN_TOTALS = 1_000_000


def median_groups(ratings: DataFrame, inp: Inputs) -> DataFrame:
    """Per unit and measure, the groups of scores whose medians its default-scheme total adds up, with their shares of it.

    Each group holds its scores in order. Tasks have one group per item and room, Performance one per category.
    """
    cfg = inp.cfg
    task = F.col("measure") == cfg.task_measure
    scores = ratings.filter(F.col("points_scored").isNotNull() & F.col("measure").isin(
        cfg.task_measure, cfg.performance_measure)).select(
        *KEY, F.when(task, F.col("description")).otherwise(F.col("category")).alias("part"),
        F.when(task, F.col("room")).alias("room"), "points_scored")
    groups = cluster_by(scores, KEY, inp.rating_rows).groupBy(*KEY, "part", "room").agg(
        F.array_sort(F.collect_list("points_scored")).alias("scores"))
    parts = Window.partitionBy(*KEY)
    counted = groups.withColumn("rooms", F.count(F.lit(1)).over(Window.partitionBy(*KEY, "part"))).withColumn(
        "parts", F.count(F.lit(1)).over(parts))
    weights = inp.item_weights.select(F.col("description").alias("part"), F.col(cfg.default_scheme).alias("weight"))
    share = F.when(task, F.col("weight") / cfg.task_divisor / F.col("rooms")).otherwise(
        1 / F.col("parts") / cfg.performance_divisor)
    shared = left_join_null_safe(counted, weights, ["part"]).select(*KEY, F.struct(
        "part", "room", share.alias("share"), "scores").alias("group"))
    return shared.groupBy(*KEY).agg(F.array_sort(F.collect_list("group")).alias("groups"))


def drawn_totals(groups: list[dict], draws: int, random: np.random.Generator) -> np.ndarray:
    """Totals of a unit after drawing each group's scores anew, `draws` times."""
    # Equal scores have the same median however they are drawn.
    settled = sum(g["share"] * g["scores"][0] for g in groups if g["scores"][0] == g["scores"][-1])
    groups = [g for g in groups if g["scores"][0] != g["scores"][-1]]
    if not groups:
        return np.full(draws, settled)
    sizes = np.array([len(g["scores"]) for g in groups])
    scores = np.concatenate([g["scores"] for g in groups])
    first = np.cumsum(sizes) - sizes
    # The lower middle of n uniform numbers, and the next one above it: the least of those that are left.
    middle = (sizes + 1) // 2
    low = random.beta(middle, sizes - middle + 1, (draws, len(groups)))
    above = low + (1 - low) * (1 - random.random((draws, len(groups))) ** (1 / np.maximum(sizes - middle, 1)))
    high = np.where(sizes % 2 == 1, low, above)
    pick = lambda u: scores[first + np.minimum((u * sizes).astype(np.int64), sizes - 1)]
    return settled + (pick(low) + pick(high)) / 2 @ np.array([g["share"] for g in groups])


def _lists(runs: list[np.ndarray], decimals: int | None = None) -> pa.ListArray:
    values = np.concatenate(runs)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                                    pa.array(values if decimals is None else np.round(values, decimals)))


def _runs(part: pa.Table, column: str) -> list[np.ndarray]:
    """Each row's array, with a line for each season and a column for each unit."""
    return [x.values.to_numpy().reshape(-1, size) for x, size in zip(part[column], part["size"].to_pylist())]


def average_places(totals: np.ndarray) -> np.ndarray:
    """Places from the highest total down; equal ones share the mean of theirs."""
    if len(totals) == 1:
        return np.ones(1)
    _, which, counts = np.unique(totals, return_inverse=True, return_counts=True)
    return (len(totals) - np.cumsum(counts) + (counts + 1) / 2)[which]


def rank_intervals(ratings: DataFrame, board: DataFrame, inp: Inputs, seed: int = 1, draws: int = 400) -> DataFrame:
    """The ranks between which 90% of the redrawn seasons place each unit of `board`, which has its actual total and rank.

    A unit's random numbers depend on the seed and its name alone. Totals and ranks travel as arrays, a row for
    each block (some units of one cohort) and run of seasons; a larger cohort has fewer seasons in a run.
    """
    units = left_join_null_safe(board.filter("point_total is not null"), median_groups(ratings, inp), KEY, "inner")
    # The row number joins results back; names seed the draws.
    units = materialize(units.withColumns({"unit": F.monotonically_increasing_id(), "name": F.xxhash64(
        F.to_json(F.struct(*KEY), {"ignoreNullFields": "false"}))}))
    decimals = inp.cfg.tie_decimals
    tasks = F.lit(units.count() * draws // RUN_TOTALS + 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks: dict[tuple, list] = {}
            cohorts = zip(*(batch[c].to_pylist() for c in (*COHORT, "cohort_size")))
            for i, (cohort, unit, name) in enumerate(zip(cohorts, batch["unit"].to_pylist(), batch["name"].to_pylist())):
                totals = drawn_totals(batch["groups"][i].as_py(), draws, np.random.default_rng([seed, name % 2**64]))
                blocks.setdefault(cohort, []).append((unit, totals))
            rows, runs = [], []
            for (*cohort, size), drawn in blocks.items():
                names, totals = zip(*drawn)
                for k, run in enumerate(np.array_split(np.column_stack(totals), min(draws, size * draws // RUN_TOTALS + 1))):
                    rows.append((*cohort, k, names[0], len(names), None if k else names))
                    runs.append(run.ravel())
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                    *[pa.string()] * 3, pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([*columns, _lists(runs, decimals)], [*COHORT, "run", "block", "size", "units", "totals"])

    def place(part: pa.Table) -> pa.Table:
        totals, sizes, seasons = _runs(part, "totals"), part["size"].to_pylist(), {}
        for i, key in enumerate(zip(*(part[c].to_pylist() for c in (*COHORT, "run")))):
            seasons.setdefault(key, []).append(i)
        for rows in seasons.values():
            places = np.array([average_places(x) for x in np.concatenate([totals[i] for i in rows], axis=1)])
            for i, own in zip(rows, np.split(places, np.cumsum([sizes[i] for i in rows])[:-1], axis=1)):
                totals[i] = own
        return part.select(["block", "size", "units"]).append_column("places", _lists([x.ravel() for x in totals]))

    def bound(part: pa.Table) -> pa.Table:
        blocks: dict[int, list] = {}
        for block, places in zip(part["block"].to_pylist(), _runs(part, "places")):
            blocks.setdefault(block, []).append(places)
        found = [(units, np.sort(np.concatenate(blocks[block]), axis=0))
                 for block, units in zip(part["block"].to_pylist(), part["units"].to_pylist()) if units is not None]
        low, high = (np.concatenate([places[-(-draws * p // 100) - 1] for _, places in found]) for p in (5, 95))
        return pa.table({"unit": np.concatenate([units for units, _ in found]), "rank_low": low, "rank_high": high})

    seasons = units.select("unit", "name", *COHORT, "cohort_size", "groups").mapInArrow(
        draw, "event string, measure string, trial string, run int, block long, size int, units array<long>, totals array<double>")
    ranked = seasons.groupBy(F.pmod(F.hash(*COHORT, "run"), tasks)).applyInArrow(
        place, "block long, size int, units array<long>, places array<double>")
    bounds = ranked.groupBy(F.pmod(F.hash("block"), tasks)).applyInArrow(bound, "unit long, rank_low double, rank_high double")
    return units.join(bounds, "unit").select(*KEY, "point_total", "rank", "rank_low", "rank_high")


def rank_uncertainty(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Give every default-scheme rank an interval that shows how far it could move by chance."""
    inp = Inputs(spark, base)
    totals = weighted_totals_from(dashboard_ratings(inp), inp).filter(F.col("scheme") == inp.cfg.default_scheme)
    return rank_intervals(dashboard_ratings(inp), rank_totals(totals, inp, COHORT), inp, seed)
