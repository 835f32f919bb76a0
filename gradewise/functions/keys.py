"""Unit keys: `<event>_<participant>_<trial>` compound names and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.config import DEFAULT_CONFIG, ScoringConfig


def key_pieces(name: Column) -> Column:
    return F.split(name, "_", -1)


def split_unit_key(df: DataFrame, source: str = "participant_name",
                   into=("event", "participant", "trial"), drop: bool = False) -> DataFrame:
    """Add event, participant and trial from a compound key split on '_'.

    Missing pieces become NULL and extra pieces are ignored; ``F.get`` returns
    NULL past the end of the array instead of raising.
    """
    staged = df.withColumn("_key_pieces", key_pieces(F.col(source)))
    out = staged.withColumns({name: F.get(F.col("_key_pieces"), i) for i, name in enumerate(into)})
    out = out.drop("_key_pieces")
    return out.drop(source) if drop else out


def key_ok(name: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """True exactly when the key has three non-empty pieces with a known event and trial."""
    pieces = key_pieces(name)
    return F.coalesce(
        name.isNotNull()
        & (F.size(pieces) == 3)
        & F.get(pieces, 0).isin(*cfg.known_events)
        & (F.length(F.get(pieces, 1)) > 0)
        & F.get(pieces, 2).isin(*cfg.trials),
        F.lit(False),
    )


def first_piece(name: Column) -> Column:
    """The event piece of a unit key, compared exactly later on."""
    return F.get(key_pieces(name), 0)


def compound_label(*cols: Column, sep: str = "_") -> Column:
    """Join pieces with '_', printing a missing piece as 'NA' (e.g. 'SH_Trial1')."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("NA")) for c in cols])
