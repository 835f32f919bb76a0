"""gradewise: multi-rater assessment analytics on Apache Spark.

Graders score squads against a rubric, per event and trial. This package turns
the raw rating tables into consensus scores, standardized scores, imputed
grids, weighted totals, leaderboards and quality reports, all as lazy
DataFrame plans that Catalyst optimizes and the cluster executes.
"""

from gradewise.config import ScoringConfig, DEFAULT_CONFIG

__all__ = ["ScoringConfig", "DEFAULT_CONFIG"]
