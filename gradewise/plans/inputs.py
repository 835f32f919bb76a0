"""Shared inputs of the queries: the rating tables and the checked dimensions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.config import DEFAULT_CONFIG, ScoringConfig
from gradewise.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from gradewise.session import materialize
from gradewise.sources.tables import read_table


class Inputs:
    """The six tables under `base`, read with declared schemas.

    The rubric and the weights are dimension tables: their row counts are
    checked once before they are broadcast, and the rubric size bounds every
    per-item statistic, which may then be broadcast as well.
    """

    def __init__(self, spark: SparkSession, base: str, cfg: ScoringConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.base = base
        self.cfg = cfg

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def grader_ratings(self) -> DataFrame:
        return self.table("grader_ratings")

    @property
    def cohort_ratings(self) -> DataFrame:
        return self.table("cohort_ratings")

    @property
    def squad_roster(self) -> DataFrame:
        return self.table("squad_roster")

    @property
    def trial_sessions(self) -> DataFrame:
        return self.table("trial_sessions")

    @cached_property
    def rating_rows(self) -> int:
        """The number of ratings in both tables, which their files state without being read."""
        return self.grader_ratings.count() + self.cohort_ratings.count()

    @cached_property
    def rubric_rows(self) -> int:
        return self.table("rubric_key").count()

    @cached_property
    def weight_rows(self) -> int:
        return self.table("item_weights").count()

    @property
    def rubric_key(self) -> DataFrame:
        df = self.table("rubric_key")
        return F.broadcast(df) if self.rubric_rows <= BROADCAST_ROW_LIMIT else df

    @property
    def item_weights(self) -> DataFrame:
        df = self.table("item_weights")
        return F.broadcast(df) if self.weight_rows <= BROADCAST_ROW_LIMIT else df

    @cached_property
    def numbered_weights(self) -> DataFrame:
        """The item weights with a number for each row, `item`: a short key for work on many ratings."""
        numbered = materialize(self.table("item_weights").withColumn("item", F.monotonically_increasing_id()))
        return F.broadcast(numbered) if self.weight_rows <= BROADCAST_ROW_LIMIT else numbered

    @property
    def roster(self) -> DataFrame:
        return broadcast_if_small(self.squad_roster)

    def items_are_small(self, events: int | None = None) -> bool:
        """Whether a per-(event, item) table is provably small enough to broadcast."""
        n_events = events if events is not None else len(self.cfg.known_events)
        return self.rubric_rows * max(n_events, 1) <= BROADCAST_ROW_LIMIT


class GivenTables(Inputs):
    """The same inputs from DataFrames by table name, for tables that are not in one folder."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], cfg: ScoringConfig = DEFAULT_CONFIG):
        super().__init__(spark, "", cfg)
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    @cached_property
    def rating_rows(self) -> int:
        return sum(self.tables[name].count() for name in ("grader_ratings", "cohort_ratings") if name in self.tables)
