"""Jobs that write tables: streaming views equal their batch versions, reruns change nothing,
and CSV exports read back as written."""

import pytest
from pyspark.sql import functions as F
from gradewise.plans import dashboard
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(tables):
    return tables["sf0.001"]


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_totals_csv_round_trip(spark, small):
    got = dashboard.totals_csv_export(spark, small)
    totals = dashboard.weighted_totals(spark, small).filter(F.col("scheme") == "weight3").drop("scheme")
    assert_same_rows(rows(got), rows(totals, got.columns), label="totals_csv_export")


def test_scorecard_csv_is_numbered_in_sort_order(spark, small):
    got = dashboard.scorecard_csv_export(spark, small).orderBy("row_number").collect()
    assert [r["row_number"] for r in got] == list(range(1, len(got) + 1))
    card = dashboard.item_scorecard(spark, small)
    assert len(got) == card.count()


@pytest.fixture(scope="module")
def in_folders(spark, small, tmp_path_factory):
    """The same tables, each written as a folder of several files."""
    base = tmp_path_factory.mktemp("tables")
    for name in ("grader_ratings", "cohort_ratings", "rubric_key", "item_weights", "workbook_files"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(2).write.parquet(f"{base}/{name}.parquet")
    return str(base)
