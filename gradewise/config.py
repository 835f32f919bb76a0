"""Scoring parameters shared by every query.

Every domain value the queries depend on (events, trials, measures, weight
schemes, divisors, band limits) lives here, so a different rubric or
competition only needs a different configuration object.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringConfig:
    # Events that are standardized and imputed; other events still get totals.
    scored_events: tuple[str, ...] = ("SH", "STX")
    # Event whose items are graded per room, so consensus averages room medians.
    room_event: str = "SH"
    # All events a well-formed unit key may name.
    known_events: tuple[str, ...] = ("SH", "STX", "LFX")
    trials: tuple[str, ...] = ("Trial1", "Trial2", "Trial3")
    measures: tuple[str, ...] = ("Task", "Performance")
    task_measure: str = "Task"
    performance_measure: str = "Performance"
    # Weight schemes, as column names of the weights sheet; the batch recipe uses the default.
    schemes: tuple[str, ...] = ("weight1", "weight2", "weight3")
    default_scheme: str = "weight3"
    # Column that must be present for an item to carry any dashboard weight.
    gating_scheme: str = "weight1"
    # Totals are rescaled to a proportion: Task sums are halved, Performance means divided by 10.
    task_divisor: float = 2.0
    performance_divisor: float = 10.0
    # Maximum score per measure, for range checks and share-at-maximum.
    task_max: float = 2.0
    performance_max: float = 10.0
    # z-score bands: 'low' below band_low, 'ave' up to band_high inclusive, 'high' above.
    band_low: float = -0.5
    band_high: float = 0.5
    # Result value that marks a scored rating.
    scored_result: str = "PointsBased"
    # Supplementary cohort: its rows are stamped with this event, room and trial.
    cohort_event: str = "STX"
    cohort_room: str = ""
    cohort_trial: str = "Trial1"
    # Decimals used to decide rank ties, so summation order cannot split a true tie.
    tie_decimals: int = 9
    # Blend of Task and Performance in composite scores.
    task_share: float = 0.5

    def max_score(self):
        """Column expression for the measure's maximum score (needs a `measure` column)."""
        from pyspark.sql import functions as F

        return (F.when(F.col("measure") == self.task_measure, F.lit(self.task_max))
                .when(F.col("measure") == self.performance_measure, F.lit(self.performance_max)))


DEFAULT_CONFIG = ScoringConfig()
