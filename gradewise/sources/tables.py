"""Read the rating tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.sources.schemas import NAN_AS_NULL, SCHEMAS


def nan_to_null(df: DataFrame, columns) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns({
        c: F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))
        for c in columns
    })


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_files(base: str, name: str) -> str:
    """A table as a stream reads it, be it one file or a folder of files: a stream takes a single file only by a pattern."""
    return f"{base.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table with its declared schema; NaN scores and weights become NULL.

    The schema is given to the reader so columns are never inferred, and the
    projection and filters a query applies later still reach the Parquet scan.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return nan_to_null(df, NAN_AS_NULL.get(name, ()))


class Tables:
    """Lazy accessors for the six rating tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
