"""Apply one column function to many columns at once, in a single projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def map_numeric(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace every numeric column by fn(column); other columns are kept as they are."""
    targets = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.withColumns({c: fn(F.col(c)) for c in targets}) if targets else df


def map_between(df: DataFrame, first: str, last: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace the adjacent columns from `first` to `last` (inclusive, in schema order) by fn(column)."""
    names = df.columns
    lo, hi = names.index(first), names.index(last)
    if lo > hi:
        raise ValueError(f"{first!r} comes after {last!r}")
    return df.withColumns({c: fn(F.col(c)) for c in names[lo:hi + 1]})
