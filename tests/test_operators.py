"""Operators against brute-force Python versions, on small rows built here (odd rows included)."""

import math
import random

import numpy as np
from pyspark.sql import functions as F
from gradewise.functions.keys import key_ok, split_unit_key
from gradewise.functions.scores import band, number_label, row_mean, strict_sum
from gradewise.operators.consensus import TASK_ROWS, cluster_by, median_by_counts, room_consensus
from gradewise.operators.joins import natural_left_join
from gradewise.operators.ordering import average_rank, count_below, row_numbers
from gradewise.operators.quantiles import exact_quantiles


def brute_avg_rank(values, tiebreak):
    """Descending average ranks after rounding to 9 decimals; NULLs last in tiebreak order."""
    keyed = [None if v is None else round(v, 9) for v in values]
    present = [v for v in keyed if v is not None]
    out = []
    for v in keyed:
        if v is None:
            out.append(None)
            continue
        greater = sum(1 for x in present if x > v)
        equal = sum(1 for x in present if x == v)
        out.append(greater + (equal + 1) / 2)
    nulls = sorted([i for i, v in enumerate(keyed) if v is None], key=lambda i: tiebreak[i])
    for pos, i in enumerate(nulls, start=1):
        out[i] = len(present) + pos
    return out


def test_split_unit_key_pieces(spark):
    df = spark.createDataFrame([("SH_Squad1",), ("SH_Squad1_Trial1_redo",), ("SH-Squad1-Trial1",), ("_x_",)],
                               "participant_name string")
    rows = {r["participant_name"]: (r["event"], r["participant"], r["trial"])
            for r in split_unit_key(df).collect()}
    assert rows["SH_Squad1"] == ("SH", "Squad1", None)
    assert rows["SH_Squad1_Trial1_redo"] == ("SH", "Squad1", "Trial1")
    assert rows["SH-Squad1-Trial1"] == ("SH-Squad1-Trial1", None, None)
    assert rows["_x_"] == ("", "x", "")


def test_key_ok_rule(spark):
    names = ["SH_Squad1_Trial1", "sh_Squad1_Trial1", " SH_Squad1_Trial1", "SH_Squad1", "SH_Squad1_Trial1_redo",
             "SH__Trial1", "LFX_Squad9_Trial3", "STX_Squad2_Trial4", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(key_ok(F.col("n"))).collect()]
    assert got == [True, False, False, False, False, False, True, False, False]


def test_bands_and_labels(spark):
    df = spark.createDataFrame([(-0.51,), (-0.5,), (0.5,), (0.51,), (None,)], "z double")
    assert [r[0] for r in df.select(band(F.col("z"))).collect()] == ["low", "ave", "ave", "high", None]
    df = spark.createDataFrame([(2.0,), (2.5,), (10.0,), (None,)], "x double")
    assert [r[0] for r in df.select(number_label(F.col("x"))).collect()] == ["2", "2.5", "10", None]


def test_row_mean_and_strict_sum(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(row_mean(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [2.0, None]
    df = spark.createDataFrame([("g", 1.0), ("g", None), ("h", 2.0)], "k string, x double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(strict_sum(F.col("x")).alias("s")).collect()}
    assert got == {"g": None, "h": 2.0}


def test_null_keys_match_in_natural_join(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "description string, x int")
    right = spark.createDataFrame([(None, "m"), ("a", "n"), ("a", "o")], "description string, measure string")
    got = sorted((r["x"], r["measure"]) for r in natural_left_join(left, right).collect())
    assert got == [(1, "m"), (2, "n"), (2, "o")]


def test_median_by_counts_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for g in range(40):
        n = rng.randint(0, 7)
        for _ in range(n):
            rows.append((f"g{g}", rng.choice([0.0, 0.5, 1.0, 2.0, None, 10.0])))
        if n == 0:
            rows.append((f"g{g}", None))
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: r["m"] for r in median_by_counts(df, ["k"], "x", "m").collect()}
    for k in {r[0] for r in rows}:
        vals = [x for kk, x in rows if kk == k and x is not None]
        want = float(np.median(vals)) if vals else None
        assert got[k] == want, k


def test_room_consensus_averages_room_medians(spark):
    rows = [("u", "R1", 2.0), ("u", "R1", 2.0), ("u", "R2", 0.0), ("u", None, None), ("v", "R1", None)]
    df = spark.createDataFrame(rows, "k string, room string, x double")
    got = {r["k"]: r["c"] for r in room_consensus(df, ["k"], "room", "x", "c").collect()}
    assert got == {"u": 1.0, "v": None}


def _rank_case(spark, window_limit):
    rng = random.Random(window_limit + 5)
    rows = []
    for g in ("a", "b", None):
        for i in range(60):
            v = rng.choice([None, 0.1, 0.2, 0.3, 0.1 + 0.2, rng.random()])
            rows.append((g, f"p{i:03d}", v))
    df = spark.createDataFrame(rows, "g string, participant string, v double")
    got = {(r["g"], r["participant"]): r["rank"] for r in
           average_rank(df, ["g"], "v", "rank", tiebreak=["participant"], window_limit=window_limit).collect()}
    for g in ("a", "b", None):
        sub = [(p, v) for gg, p, v in rows if gg == g]
        want = brute_avg_rank([v for _, v in sub], [p for p, _ in sub])
        for (p, _), w in zip(sub, want):
            assert got[(g, p)] == w


def test_average_rank_window_path(spark):
    _rank_case(spark, window_limit=10_000)


def test_average_rank_distributed_path(spark):
    # A limit of zero forces the range-partitioned plan used for very large groups.
    _rank_case(spark, window_limit=0)


def test_count_below_and_row_numbers(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", None), ("b", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r["g"], r["v"], r["below"], r["n"]) for r in count_below(df, ["g"], "v", "below", "n").collect()
                 if r["v"] is not None)
    assert got == [("a", 1.0, 0, 3), ("a", 1.0, 0, 3), ("a", 2.0, 2, 3), ("b", 5.0, 0, 1)]
    nums = row_numbers(spark.range(100).withColumn("k", (F.col("id") * 37) % 100), [F.col("k").desc()])
    got = {r["k"]: r["row_number"] for r in nums.collect()}
    assert got == {k: 100 - k for k in range(100)}


def test_row_numbers_across_many_range_partitions(spark):
    # Enough rows, spread over several input partitions, that the range split spans every task.
    n = 20_000
    df = spark.range(0, n, numPartitions=6).withColumn("k", (F.col("id") * 7919) % n)
    got = {r["k"]: r["row_number"] for r in row_numbers(df, [F.col("k").asc()]).collect()}
    assert got == {k: k + 1 for k in range(n)}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", float(x)) for x in rng.normal(size=3000)] + \
           [("small", float(x)) for x in [3.0, 1.0, 2.0, 4.0]] + [("one", 7.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", {"med": 0.5, "p90": 0.9}, accuracy=100).collect()}
    for g in ("hot", "small", "one"):
        vals = np.array([x for gg, x in rows if gg == g])
        assert math.isclose(got[g]["med"], float(np.quantile(vals, 0.5)), abs_tol=1e-12)
        assert math.isclose(got[g]["p90"], float(np.quantile(vals, 0.9)), abs_tol=1e-12)
        assert got[g]["n"] == len(vals)
    assert "empty" not in got


def test_map_numeric_and_map_between(spark):
    from gradewise.functions.columns import map_between, map_numeric
    df = spark.createDataFrame([("a", 1.0, 2, 3.0, "x")], "k string, p double, q int, r double, s string")
    got = map_numeric(df, lambda c: c * 10).first()
    assert (got["k"], got["p"], got["q"], got["r"], got["s"]) == ("a", 10.0, 20, 30.0, "x")
    got = map_between(df, "q", "s", lambda c: F.coalesce(c.cast("string"), F.lit("?"))).first()
    assert (got["p"], got["q"], got["r"], got["s"]) == (1.0, "2", "3.0", "x")


def test_compound_label_prints_missing_as_na(spark):
    from gradewise.functions.keys import compound_label
    df = spark.createDataFrame([("SH", "Trial1"), ("STX", None)], "e string, t string")
    assert [r[0] for r in df.select(compound_label(F.col("e"), F.col("t"))).collect()] == ["SH_Trial1", "STX_NA"]


def test_many_rows_are_clustered_into_more_tasks(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 100)
    many = cluster_by(df, ["k"], rows=40 * TASK_ROWS)
    assert many.rdd.getNumPartitions() == 40
    assert many.select("k", F.spark_partition_id().alias("p")).distinct().count() == 100


def test_a_stated_number_of_tasks_is_not_merged_into_fewer(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.range(1000).withColumn("k", F.col("id") % 100)
        assert cluster_by(df, ["k"], rows=40 * TASK_ROWS).rdd.getNumPartitions() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
