"""Global-order helpers and exact order statistics against plain windows,
NumPy and pandas, on small inputs that include ties, NULLs and hot keys."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ordering import cumulative, neighbour_window, ranks_in_group, running_total, with_position
from quarry.operators.stats import exact_quantiles, group_mode, quantile_columns


@pytest.fixture(scope="module")
def tied(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        # A hot group, tied keys and a few NULL keys and values.
        g = "hot" if i % 3 else rng.choice(["a", "b", None])
        k = rng.choice([None, 1, 2, 2, 3, 5, 8, 8, 8]) if i % 17 else None
        v = None if i % 11 == 0 else rng.randint(-5, 20)
        rows.append((i, g, k, v))
    return spark.createDataFrame(rows, "id long, g string, k int, v int")


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_position_matches_row_number(spark, tied, ranges):
    got = with_position(tied, [("k", False, False), ("id", True, True)], "pos", ranges=ranges)
    w = Window.orderBy(F.col("k").desc_nulls_last(), F.col("id"))
    want = tied.withColumn("pos", F.row_number().over(w) - 1)
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


@pytest.mark.parametrize("ranges", [1, 4, 300])
def test_running_total_matches_range_frame(spark, tied, ranges):
    got = running_total(tied, "v", "k", by=["g"], name="rt", ranges=ranges)
    w = Window.partitionBy("g").orderBy("k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = tied.withColumn("rt", F.sum("v").over(w))
    assert sorted(got.select("id", "rt").collect()) == sorted(want.select("id", "rt").collect())


def test_cumulative_carries_groups_over_ranges(spark):
    df = spark.createDataFrame([(g, k, k % 7) for g in ("a", "b", None) for k in range(200)], "g string, k int, v int").repartition(3)
    for ranges in (5, 150):
        got = {(r["g"], r["k"]): r["rt"] for r in cumulative(df, "v", "k", by=["g"], name="rt", ranges=ranges).collect()}
        assert got == {(g, k): sum(i % 7 for i in range(k + 1)) for g in ("a", "b", None) for k in range(200)}


def test_running_total_all_null_prefix(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 3, 5), (4, 3, None)], "id int, k int, v int")
    got = dict(running_total(df, "v", "k", name="rt", ranges=2).select("id", "rt").collect())
    assert got == {1: None, 2: None, 3: 5, 4: 5}


def test_ranks_in_a_hot_group_match_windows(tied):
    got = ranks_in_group(tied, "v", ["g"], "id").select("id", "rank", "dense_rank", "row").collect()
    order = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    row = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")
    assert sorted(got) == sorted(tied.select("id", F.rank().over(order), F.dense_rank().over(order), F.row_number().over(row)).collect())


@pytest.mark.parametrize("ranges", [1, 5])
def test_neighbour_window_matches_rows_frame(spark, tied, ranges):
    def build(w):
        return {"ma": F.avg("v").over(w.rowsBetween(-2, 0)), "nxt": F.lead("v", 1).over(w)}

    got = neighbour_window(tied, ["id"], 2, 1, build, block_rows=37, ranges=ranges)
    w = Window.orderBy("id")
    want = tied.withColumns({"ma": F.avg("v").over(w.rowsBetween(-2, 0)), "nxt": F.lead("v", 1).over(w)})
    g = {r["id"]: (r["ma"], r["nxt"]) for r in got.collect()}
    e = {r["id"]: (r["ma"], r["nxt"]) for r in want.collect()}
    assert g.keys() == e.keys()
    for key in e:
        a, b = g[key], e[key]
        assert (a[0] is None and b[0] is None) or math.isclose(a[0], b[0])
        assert a[1] == b[1]


@pytest.mark.parametrize("in_memory", [True, False])
def test_exact_quantiles_match_numpy(spark, tied, in_memory):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(tied, "v", probs, by=["g"], in_memory=in_memory).collect()
    pdf = tied.toPandas()
    for r in got:
        vals = pdf[(pdf["g"] == r["g"]) if r["g"] is not None else pdf["g"].isna()]["v"].dropna().to_numpy(float)
        assert r["n"] == len(vals)
        assert math.isclose(r["quantile"], float(np.quantile(vals, r["p"])), rel_tol=1e-12, abs_tol=1e-12)
    assert len(got) == len(probs) * 4


def test_quantile_columns_single_value_and_empty_group(spark):
    df = spark.createDataFrame([("x", 4.0), ("y", None)], "g string, v double")
    rows = {r["g"]: r for r in quantile_columns(df, "v", {"med": 0.5, "q3": 0.75}, ["g"]).collect()}
    assert rows["x"]["med"] == 4.0 and rows["x"]["q3"] == 4.0 and rows["x"]["n"] == 1
    assert "y" not in rows


def test_group_mode_first_seen_breaks_ties(spark):
    df = spark.createDataFrame([(5, "a", 2.0), (1, "a", 3.0), (2, "a", 2.0), (3, "a", 3.0), (4, "b", None)],
                               "rid long, g string, x double")
    got = dict(group_mode(df, "x", ["g"], first_seen="rid").collect())
    assert got == {"a": 3.0}
    lowest = dict(group_mode(df, "x", ["g"]).collect())
    assert lowest == {"a": 2.0}


def test_skewness_matches_pandas(spark):
    from quarry.operators.stats import skewness_adjusted

    vals = [1.0, 2.0, 2.0, 3.0, 10.0, 11.5, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.agg(skewness_adjusted("x")).first()[0]
    assert math.isclose(got, pd.Series(vals).dropna().skew(), rel_tol=1e-9)
