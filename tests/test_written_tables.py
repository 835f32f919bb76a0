"""Tables that jobs write, and models on rows that once fell out of them. All rows are made up for the tests."""

import os

import pytest

from gradewise.plans import dashboard
from gradewise.sources.csv_export import export_csv


@pytest.fixture(scope="module")
def small(tables):
    return tables["sf0.001"]


@pytest.mark.parametrize("query", [dashboard.standardized_scores])
def test_reports_are_written(spark, small, tmp_path, query):
    out = str(tmp_path / "table")
    got = query(spark, small, out)
    stored = spark.read.parquet(out)
    assert got.count() == stored.count() > 0
    assert got.exceptAll(stored.select(*got.columns)).isEmpty()


def test_export_returns_the_rows_it_wrote(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a\nb"), (2, ""), (3, "NA"), (4, None)], "id int, text string")
    got = export_csv(rows, str(tmp_path / "csv"), ["id"], ["id", "text"])
    assert [tuple(r) for r in got.collect()] == [(1, "a\nb"), (2, ""), (3, "NA"), (4, None)]
