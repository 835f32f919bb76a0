"""Shards of equal row counts along a Hilbert curve over document metadata.

Language, source and size are each cut into quantile ranges. Ordering rows by
their place on a Hilbert curve through these ranges keeps every shard to a
small box of all three, so a filter on any of them skips most files.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gradewise.session import materialize, work_dir, written

#: Each dimension has 2 ** BITS ranges at most.
BITS = 5
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def shard_documents(docs: DataFrame, path: str, shards: int = 24, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Write whole documents to a new folder as `shards` shards whose row counts differ by one at most.

    Returns the written table: the documents' columns and shard (from 0; a
    subfolder each), slot (its place in the shard, without gaps from 0), size
    (UTF-8 bytes of the text plus 8) and curve (its place on the Hilbert
    curve). A document's own column of such a name gets a trailing underscore.
    A NULL text counts as empty. NULL in a dimension sorts first. Rows that tie
    in everything, such as repeated rows, take neighbouring slots. With fewer
    rows than shards, some shards are empty.
    """
    names = _free_names(docs.columns)
    id_column, text_column = names[id_column], names[text_column]
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    whole = docs.toDF(*names.values()).withColumn("size", (F.octet_length(text) + ROW_BYTES).cast("long"))
    language, source = (F.col(names[c]).cast("string") for c in (language_column, source_column))
    rows = materialize(whole.select(language.alias("language"), source.alias("source"), "size"))
    bounds = rows.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{c}_{n}") for c in ("language", "source")
                                                      for n, f in (("min", F.min), ("max", F.max))]).first()
    measures = {"language": lambda c: _text_rank(c, bounds["language_min"], bounds["language_max"]),
                "source": lambda c: _text_rank(c, bounds["source_min"], bounds["source_max"]), "size": lambda c: c}
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = rows.agg(*[F.percentile_approx(rank(F.col(c)), shares, 10_000).alias(c) for c, rank in measures.items()]).first()
    ranges = [_range_of(rank(value), sorted(set(cuts[c] or [])))
              for (c, rank), value in zip(measures.items(), (language, source, F.col("size")))]
    order = ["curve", F.col(id_column).asc_nulls_first(), F.crc32(text)]
    # The high bits of a row's place number its part of the curve, the low 33 bits the rows within it.
    curved = written(whole.withColumn("curve", _curve_place(*ranges)).repartitionByRange(*order)
                     .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
                     work_dir(docs.sparkSession, "curve-order"))
    part = F.shiftright("place", 33)
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = curved.groupBy(part.alias("part")).count().select("part", F.coalesce(before, F.lit(0)).alias("before"))
    n = max(bounds["n"], 1)
    placed = (curved.withColumn("part", part).join(F.broadcast(parts), "part")
              .withColumn("place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1))
              .withColumn("shard", F.expr(f"(place * {shards}L) div {n}L").cast("int"))
              .withColumn("slot", F.expr(f"place - (shard * {n}L + {shards - 1}L) div {shards}L"))
              .drop("part", "before", "place"))
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def _free_names(columns: list[str]) -> dict[str, str]:
    """The columns' names in the shards, apart from each other and from the added ones."""
    taken, names = {"shard", "slot", "size", "curve", "place", "part", "before"}, {}
    for column in columns:
        name = column
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names[column] = name
    return names


def _text_rank(value: Column, low: str | None, high: str | None) -> Column:
    """A number in the order of the texts from `low` to `high`: the six bytes after the prefix that all share."""
    low, high = (low or "").encode(), (high or "").encode()
    shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    head = F.hex(F.substring(value.cast("binary"), shared + 1, 6))
    return F.coalesce(F.conv(F.rpad(head, 12, "0"), 16, 10).cast("long"), F.lit(-1).cast("long"))


def _range_of(value: Column, cuts: list) -> Column:
    """The value's place among the cuts, spread over all 2 ** BITS coordinates."""
    below = reduce(lambda total, cut: total + (value >= cut).cast("int"), cuts, F.lit(0))
    return F.floor(below * ((2**BITS - 1) / max(len(cuts), 1))).cast("int")


@F.pandas_udf(LongType())
def _curve_place(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack([a, b, c]), BITS))


def hilbert_index(point: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of points given as one row of coordinates below 2 ** bits per dimension.

    Neighbouring places differ by one in one coordinate. The coordinates are
    turned level by level into the curve's own frame, Gray-coded, and their
    bits interleaved.
    """
    x = point.astype(np.int64).copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            flip = (x[i] & level) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = top
    while level > 1:
        turn ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = (place << 1) | ((row >> bit) & 1)
    return place
