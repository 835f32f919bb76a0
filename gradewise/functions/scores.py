"""Score expressions: bands, labels, strict aggregates, rounding and rank keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewise.config import DEFAULT_CONFIG, ScoringConfig


def band(z: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """'low' below the lower limit, 'ave' up to the upper limit inclusive, 'high' above; NULL stays NULL."""
    return (F.when(z < cfg.band_low, "low")
            .when(z <= cfg.band_high, "ave")
            .when(z > cfg.band_high, "high"))


def number_label(x: Column) -> Column:
    """A score as text without a trailing '.0': 2.0 -> '2', 2.5 -> '2.5'."""
    return F.regexp_replace(x.cast("string"), r"\.0$", "")


def strict_sum(x: Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (an empty group sums to 0)."""
    return F.when(F.count(x) == F.count(F.lit(1)), F.coalesce(F.sum(x), F.lit(0.0)))


def strict_avg(x: Column) -> Column:
    """Mean that is NULL as soon as one input is NULL."""
    return F.when(F.count(x) == F.count(F.lit(1)), F.avg(x))


def row_mean(*cols: Column) -> Column:
    """Mean of the non-NULL columns of one row; NULL when all are NULL."""
    present = F.array_compact(F.array(*[c.cast("double") for c in cols]))
    total = F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(present) > 0, total / F.size(present))


def round_half_even(x: Column, digits: int) -> Column:
    """Round half to even on the decimal value, as the exported tables require."""
    return F.bround(x, digits)
