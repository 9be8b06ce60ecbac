"""Chart statistics and profiles against NumPy and pandas brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.distributions import t_ppf
from quarry.operators import charts, cleaning, profile


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        g = ["p", "q", "r"][i % 3]
        x = float(rng.normal(40, 12)) if i % 13 else None
        y = float(2.5 * (x or 0) + rng.normal(0, 5)) if i % 7 else float("nan")
        rows.append((i, g, x, y, int(rng.integers(1, 6))))
    return spark.createDataFrame(rows, "id long, g string, x double, y double, k int")


def test_histogram_matches_numpy(spark, sample):
    got = charts.histogram(sample, "x", 10, "g").collect()
    pdf = sample.toPandas()
    allx = pdf["x"].dropna().to_numpy()
    for g in "pqr":
        vals = pdf[pdf["g"] == g]["x"].dropna().to_numpy()
        counts, _ = np.histogram(vals, bins=10, range=(allx.min(), allx.max()))
        mine = [r["count"] for r in sorted((r for r in got if r["group"] == g), key=lambda r: r["bin"])]
        assert mine == list(counts)


def test_histogram_constant_widens(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = charts.histogram(df, "x", 4).collect()
    assert min(r["bin_lo"] for r in rows) == 4.5 and max(r["bin_hi"] for r in rows) == 5.5
    assert sum(r["count"] for r in rows) == 2


def test_kde_matches_brute_force(spark, sample):
    got = {(r["group"], r["point"]): r for r in charts.kde(sample, "x", "g", grid=50, cut=3).collect()}
    pdf = sample.toPandas()
    for g in "pqr":
        v = pdf[pdf["g"] == g]["x"].dropna().to_numpy()
        h = v.std(ddof=1) * len(v) ** -0.2
        grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 50)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
        for i in (0, 17, 49):
            assert math.isclose(got[(g, i)]["x"], grid[i], rel_tol=1e-9)
            assert math.isclose(got[(g, i)]["density"], dens[i], rel_tol=1e-9, abs_tol=1e-15)


def test_linear_fit_band(spark, sample):
    rows = charts.linear_fit(sample, "x", "y", "g", grid=5).collect()
    pdf = sample.toPandas().dropna()
    for g in "pqr":
        d = pdf[pdf["g"] == g]
        x, y = d["x"].to_numpy(), d["y"].to_numpy()
        slope, icpt = np.polyfit(x, y, 1)
        n = len(x)
        s = math.sqrt(((y - (icpt + slope * x)) ** 2).sum() / (n - 2))
        sxx = ((x - x.mean()) ** 2).sum()
        r = next(r for r in rows if r["group"] == g and r["point"] == 2)
        half = t_ppf(0.975, n - 2) * s * math.sqrt(1 / n + (r["x"] - x.mean()) ** 2 / sxx)
        assert math.isclose(r["slope"], slope, rel_tol=1e-9)
        assert math.isclose(r["band_high"] - r["fit"], half, rel_tol=1e-6)


def test_t_quantile_known_values():
    assert math.isclose(t_ppf(0.975, 10), 2.228138851986, rel_tol=1e-8)
    assert math.isclose(t_ppf(0.975, 1), 12.7062047361747, rel_tol=1e-8)


def test_polynomial_fit_matches_polyfit(spark, sample):
    rows = charts.polynomial_fit(sample, "x", "y", order=2, by="g").collect()
    pdf = sample.toPandas().dropna()
    for g in "pqr":
        d = pdf[pdf["g"] == g]
        want = np.polyfit(d["x"], d["y"], 2)[::-1]
        got = [r["coefficient"] for r in sorted((r for r in rows if r["group"] == g), key=lambda r: r["power"])]
        assert np.allclose(got, want, rtol=1e-6, atol=1e-8)


def test_ecdf_proportions(spark, sample):
    rows = charts.ecdf(sample, "k", "g").collect()
    pdf = sample.toPandas()
    for r in rows:
        vals = pdf[pdf["g"] == r["group"]]["k"]
        assert r["n_le"] == int((vals <= r["value"]).sum())
        assert math.isclose(r["proportion"], (vals <= r["value"]).mean())


def test_bootstrap_interval_is_repeatable_and_brackets_mean(spark, sample):
    a = charts.bootstrap_ci(sample, "k", "x", "g", n_boot=200, seed=5)
    b = charts.bootstrap_ci(sample.repartition(7), "k", "x", "g", n_boot=200, seed=5)
    ra = sorted(a.collect())
    assert ra == sorted(b.collect())
    for r in ra:
        if r["n"] > 5:
            assert r["ci_low"] <= r["mean_y"] <= r["ci_high"]


def test_bootstrap_interval_matches_resampling(spark):
    values = [1.0] * 700 + [2.0] * 250 + [40.0] * 50  # few values, many copies
    df = spark.createDataFrame([(1, v, "g") for v in values], "k int, x double, g string")
    row = charts.bootstrap_ci(df, "k", "x", "g", n_boot=2000).first()
    means = np.random.default_rng(1).choice(values, (2000, len(values))).mean(axis=1)
    assert row["n"] == 1000 and np.allclose([row["ci_low"], row["ci_high"]], np.quantile(means, [0.025, 0.975]), atol=0.1)


def test_scatter_sample_bounded_and_repeatable(spark, sample):
    a = charts.scatter_sample(sample, "x", "y", "id", "g", n=20, seed=1)
    b = charts.scatter_sample(sample.repartition(5), "x", "y", "id", "g", n=20, seed=1)
    ids = sorted(r["id"] for r in a.collect())
    assert ids == sorted(r["id"] for r in b.collect())
    counts = a.groupBy("group").count().collect()
    assert all(r["count"] == 20 for r in counts)


def test_binned_pairs_diagonal_is_one_way(spark, sample):
    rows = charts.binned_pairs(sample, ["x", "k"], bins=4).collect()
    diag = sum(r["count"] for r in rows if r["col_a"] == r["col_b"] == "x")
    assert diag == sample.filter(F.col("x").isNotNull()).count()
    both = sum(r["count"] for r in rows if (r["col_a"], r["col_b"]) == ("x", "k"))
    assert both == sample.filter(F.col("x").isNotNull() & F.col("k").isNotNull()).count()


def test_box_stats_whiskers_are_data_points(spark, sample):
    rows = charts.box_stats(sample, ["x"], "g").collect()
    pdf = sample.toPandas()
    for r in rows:
        v = pdf[pdf["g"] == r["g"]]["x"].dropna().to_numpy()
        q1, q3 = np.quantile(v, [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r["lower_whisker"] == v[v >= lo].min() and r["upper_whisker"] == v[v <= hi].max()
        assert r["outliers"] == int(((v < lo) | (v > hi)).sum())


def test_describe_and_correlation(spark, sample):
    d = {r["column_name"]: r for r in profile.describe_numeric(sample, ["x", "y"]).collect()}
    pdf = sample.toPandas()
    assert d["y"]["count"] == pdf["y"].notna().sum()
    assert math.isclose(d["x"]["q75"], pdf["x"].quantile(0.75))
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(sample, ["x", "y", "k"]).collect()}
    assert math.isclose(corr[("x", "y")], pdf[["x", "y"]].corr().loc["x", "y"], rel_tol=1e-9)
    assert corr[("x", "y")] == corr[("y", "x")] and corr[("x", "x")] == 1.0


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df).collect()}
    assert corr[("a", "b")] is None and corr[("a", "a")] is None and corr[("b", "b")] == 1.0


def test_average_linkage_order():
    r = {("a", "b"): 0.9, ("b", "a"): 0.9, ("a", "c"): 0.1, ("c", "a"): 0.1, ("b", "c"): 0.2, ("c", "b"): 0.2}
    assert profile.average_linkage_order(["c", "b", "a"], r) == ["a", "b", "c"]


def test_profile_table_counts(spark):
    # Made-up rows with a repeated row, NaN and a constant column.
    df = spark.createDataFrame([("u", 1.0, 0), ("u", 1.0, 0), ("v", float("nan"), 0), (None, 4.0, 0)],
                               "t string, x double, c int")
    rows = {r["column_name"]: r for r in profile.profile_table(df).collect()}
    assert rows["t"]["missing"] == 1 and rows["t"]["distinct"] == 2 and rows["t"]["zeros"] is None
    assert rows["x"]["missing"] == 1 and rows["x"]["distinct"] == 2
    assert rows["c"]["alerts"] == ["constant"] and rows["c"]["zeros"] == 4
    assert rows["x"]["duplicate_rows"] == 1


def test_cleaning_fills_and_names(spark):
    df = spark.createDataFrame([(1.0, "a "), (None, "\tb"), (float("nan"), " "), (4.0, None)],
                               "m double, w string").toDF("Miles Run", "Who")
    filled = cleaning.fill_median(df, ["Miles Run"]).collect()
    assert [r["Miles Run"] for r in filled] == [1.0, 2.5, 2.5, 4.0]
    assert cleaning.clean_names(df).columns == ["miles_run", "who"]
    stripped = [r["Who"] for r in cleaning.strip_whitespace(df).collect()]
    assert stripped == ["a", "b", None, None]
    assert cleaning.columns_with_missing(df) == ["Miles Run", "Who"]
    report = {r["column_name"]: r["missing"] for r in cleaning.null_report(df).collect()}
    assert report == {"Miles Run": 2, "Who": 1}


def test_scatter_sample_takes_smallest_hashes_per_group(spark):
    from pyspark.sql import Window

    # Made-up rows: a large group, a group smaller than n and a NULL group.
    rows = [(i, "big" if i < 900 else ("small" if i < 905 else None), float(i), float(-i)) for i in range(960)]
    df = spark.createDataFrame(rows, "id long, g string, x double, y double")
    got = {(r["group"], r["id"]) for r in charts.scatter_sample(df, "x", "y", "id", "g", n=30, seed=4).collect()}
    h = charts._uniform(F.lit(4), F.col("id").cast("string"))
    w = Window.partitionBy("g").orderBy("__h", "id")
    brute = (df.withColumn("__h", h).withColumn("__r", F.row_number().over(w)).filter("__r <= 30")
             .select("g", "id").collect())
    assert got == {(r["g"], r["id"]) for r in brute}
    assert sum(1 for g, _ in got if g == "small") == 5 and sum(1 for g, _ in got if g is None) == 30


def test_profile_duplicates_count_copies_beyond_the_first(spark):
    # Made-up rows: one row three times (with a NULL), one row twice, one once.
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (2, "a"), (3, "b")],
                               "k int, s string")
    assert {r["duplicate_rows"] for r in profile.profile_table(df).collect()} == {3}
    empty = spark.createDataFrame([], "k int, s string")
    assert {r["duplicate_rows"] for r in profile.profile_table(empty).collect()} <= {0}
