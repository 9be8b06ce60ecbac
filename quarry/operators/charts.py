"""The tables of numbers behind common charts.

Histograms, densities, ECDFs, box plots, error bars, bootstrap intervals,
fitted lines and binned pair counts.  Where a chart multiplies rows (a density
grid, bootstrap replicates) the copies are made and summed inside one stage,
so only partial sums are shuffled.  Per-group scalars (extremes, bandwidths)
come from one aggregate; only a handful of bin edges ever reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.distributions import t_ppf
from quarry.operators.ordering import cumulative
from quarry.operators.stats import quantile_columns
from quarry.session import stored

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _clean(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float, list[float]]:
    """Equal-width edges from ``lo`` to ``hi``; a constant widens by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    return lo, width, [lo + i * width for i in range(1, bins)]


def bin_index(x: Column, inner_edges: list[float]) -> Column:
    """Number of inner edges at or below ``x``: bins hold lo <= x < hi, and the
    maximum falls in the last bin."""
    if not inner_edges:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in inner_edges]), lambda e: e <= x))


def _extremes(df: DataFrame, col: str) -> tuple[float, float] | None:
    row = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return float(row["lo"]), float(row["hi"])


def histogram(df: DataFrame, col: str, bins: int = 10, by: str | None = None,
              stat: str = "count") -> DataFrame:
    """Equal-width histogram per group with bins shared by all groups; empty bins
    are kept.  ``density`` divides by group size times width."""
    d = _clean(df, [col])
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    d = d.select(group.alias("group"), F.col(col).cast("double").alias("x"))
    ext = _extremes(d, "x")
    if ext is None:
        return d.sparkSession.createDataFrame(
            [], "group string, bin int, bin_lo double, bin_hi double, count bigint, density double")
    lo, width, inner = bin_edges(ext[0], ext[1], bins)
    counts = d.groupBy("group", bin_index(F.col("x"), inner).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    sizes = d.groupBy("group").agg(F.count(F.lit(1)).alias("__n"))
    grid = sizes.select("group", "__n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    c = counts.select(F.col("group").alias("__g"), F.col("bin").alias("__b"), "count")
    j = grid.join(c, grid["group"].eqNullSafe(c["__g"]) & (grid["bin"] == c["__b"]), "left")
    out = j.select(
        "group", F.col("bin").cast("int").alias("bin"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("__n") * F.lit(width))).alias("density"))
    return out


def kde(df: DataFrame, col: str, by: str | None = None, grid: int = 200, cut: float = 3) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` points from min - cut*h to
    max + cut*h, with h = sample sd * n^(-1/5).  Values are counted per distinct
    value first, then every (value, grid point) kernel term is summed map-side."""
    d = _clean(df, [col])
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    d = d.select(group.alias("group"), F.col(col).cast("double").alias("x"))
    stats = (d.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"),
                                    F.min("x").alias("lo"), F.max("x").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
             .withColumn("g0", F.col("lo") - cut * F.col("h"))
             .withColumn("step", (F.col("hi") - F.col("lo") + 2 * cut * F.col("h")) / (grid - 1)))
    counts = d.groupBy("group", "x").agg(F.count(F.lit(1)).alias("c"))
    terms = (counts.join(stats.select("group", "n", "h", "g0", "step"), "group")
             .select("group", "x", "c", "n", "h", "g0", "step",
                     F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
             .withColumn("gx", F.col("g0") + F.col("point") * F.col("step"))
             .withColumn("z", (F.col("gx") - F.col("x")) / F.col("h")))
    k = F.col("c") * F.exp(-0.5 * F.col("z") * F.col("z")) / F.lit(_SQRT_2PI)
    dens = terms.groupBy("group", "point").agg(
        F.first("gx").alias("x"), (F.sum(k) / (F.first("n") * F.first("h"))).alias("density"))
    return dens.select("group", F.col("point").cast("int").alias("point"), "x", "density")


def ecdf(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Share of a group's values at or below each distinct value."""
    d = _clean(df, [col])
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    counts = stored(d.select(group.alias("group"), F.col(col).cast("double").alias("value"))
                    .groupBy("group", "value").agg(F.count(F.lit(1)).alias("c")), "value-counts")
    cum = cumulative(counts, "c", "value", by=["group"], name="n_le")
    sizes = counts.groupBy("group").agg(F.sum("c").alias("__n"))
    return cum.join(sizes, "group").select(
        "group", "value", F.col("n_le").cast("bigint").alias("n_le"),
        (F.col("n_le") / F.col("__n")).alias("proportion"))


def box_stats(df: DataFrame, cols, by: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest data points inside the fences, and
    the outlier count, per (column, group)."""
    long = df.select(F.col(by).alias("__g"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
    # Each distinct value counts once from here on, so the join moves values and not rows.
    long = stored(long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
                  .groupBy("column_name", "__g", "value").agg(F.count(F.lit(1)).alias("__c")), "value-counts")
    q = quantile_columns(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["column_name", "__g"], copies="__c")
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("__lo", F.col("q1") - whis * iqr).withColumn("__hi", F.col("q3") + whis * iqr)
    q = q.withColumnsRenamed({"column_name": "__qc", "__g": "__qg"})
    j = long.join(q, [F.col("column_name") == F.col("__qc"), F.col("__g").eqNullSafe(F.col("__qg"))]).select(
        "column_name", "__g", "value", "__c", "n", "q1", "median", "q3", "__lo", "__hi")
    v = F.col("value")
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    return j.groupBy("column_name", "__g").agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("__c"))).alias("outliers")).withColumnRenamed("__g", by)


def iqr_outliers(df: DataFrame, cols, id_col: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the Tukey fences of its column."""
    long = df.select(id_col, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    q = quantile_columns(long, "value", {"q1": 0.25, "q3": 0.75}, by=["column_name"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("column_name", (F.col("q1") - k * iqr).alias("lower_fence"),
                      (F.col("q3") + k * iqr).alias("upper_fence"))
    j = long.join(F.broadcast(fences), "column_name")  # one row per column
    return j.filter((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).select(
        "column_name", id_col, "value", "lower_fence", "upper_fence")


def group_estimate(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Mean of y at each x with a one-deviation band, per group."""
    d = _clean(df, [x, y])
    return d.groupBy(F.col(by).cast("string").alias("group"), F.col(x).alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("mean_y"),
        F.stddev_samp(F.col(y).cast("double")).alias("sd_y")).withColumns({
            "lower": F.col("mean_y") - F.col("sd_y"), "upper": F.col("mean_y") + F.col("sd_y")})


def _uniform(*cols: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(*cols)
    return (F.abs(h % F.lit(1 << 53))).cast("double") / float(1 << 53)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _draws(copies: pa.Array, seeds: pa.Array, n: pa.Array) -> pa.Array:
    """How often a value with so many copies comes in each of ``n`` resamples."""
    return pa.array([np.random.default_rng(s % (1 << 63)).poisson(c, k) for c, s, k in zip(copies.to_pylist(), seeds.to_pylist(), n.to_pylist())],
                    pa.list_(pa.int64()))


def bootstrap_ci(df: DataFrame, x: str, y: str, by: str, n_boot: int = 1000,
                 level: float = 0.95, seed: int = 42) -> DataFrame:
    """Percentile bootstrap interval of the mean of y at each x, per group.

    Poisson bootstrap: a row would enter each resample a Poisson(1) number of times,
    which matches drawing with replacement in distribution.  Equal rows share one draw
    whose mean is their number, so the work grows with the distinct values, not with the
    rows.  Draws depend on the seed and the value alone, whatever the partitions.
    """
    d = _clean(df, [x, y]).select(F.col(by).cast("string").alias("group"), F.col(x).alias("x"), F.col(y).cast("double").alias("y"))
    values = d.groupBy("group", "x", "y").agg(F.count(F.lit(1)).alias("c"))
    draws = _draws(F.col("c"), F.xxhash64(F.lit(seed), "group", "x", "y"), F.lit(n_boot))
    reps = values.select("group", "x", "y", F.posexplode(draws).alias("b", "w"))
    # Decimal sums are exact, so the result does not depend on summation order.
    sums = reps.groupBy("group", "x", "b").agg(
        F.sum((F.col("w") * F.col("y")).cast("decimal(30,8)")).alias("sw"), F.sum("w").alias("w"))
    means = sums.filter(F.col("w") > 0).withColumn("m", (F.col("sw") / F.col("w")).cast("double"))
    alpha = (1 - level) / 2
    ci = quantile_columns(means, "m", {"ci_low": alpha, "ci_high": 1 - alpha}, by=["group", "x"]).drop("n")
    base = d.groupBy("group", "x").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg(F.col("y").cast("decimal(30,8)")).cast("double").alias("mean_y"))
    return base.join(ci, ["group", "x"], "left").select("group", "x", "n", "mean_y", "ci_low", "ci_high")


def linear_fit(df: DataFrame, x: str, y: str, by: str | None = None, grid: int = 100,
               level: float = 0.95) -> DataFrame:
    """Least-squares line per group with its confidence band on a grid of x.
    The t quantile per group is computed on executors by a vectorized UDF."""
    d = _clean(df, [x, y])
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    d = d.select(group.alias("group"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    fit = d.groupBy("group").agg(
        F.regr_count("y", "x").alias("n"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.regr_avgx("y", "x").alias("mx"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    fit = fit.filter((F.col("n") >= 3) & (F.col("sxx") > 0))
    q = 1 - (1 - level) / 2

    @F.pandas_udf(T.DoubleType())
    def t_quantile(dof: pd.Series) -> pd.Series:
        return dof.map(lambda v: t_ppf(q, float(v)))

    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    fit = fit.withColumn("s", F.sqrt(sse / (F.col("n") - 2))).withColumn("t", t_quantile(F.col("n") - 2))
    pts = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    gx = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (grid - 1)
    pts = pts.withColumn("gx", gx).withColumn("fit", F.col("intercept") + F.col("slope") * F.col("gx"))
    half = F.col("t") * F.col("s") * F.sqrt(1 / F.col("n") + (F.col("gx") - F.col("mx")) ** 2 / F.col("sxx"))
    return pts.select("group", F.col("point").cast("int").alias("point"), F.col("gx").alias("x"), "slope",
                      "intercept", "fit", (F.col("fit") - half).alias("band_low"),
                      (F.col("fit") + half).alias("band_high"))


def polynomial_fit(df: DataFrame, x: str, y: str, order: int = 2, by: str | None = None) -> DataFrame:
    """Least-squares polynomial per group.  Power sums of centred x are
    aggregated in Spark; each group's small normal-equation system is solved
    on an executor and the coefficients shifted back to raw x."""
    d = _clean(df, [x, y])
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    d = d.select(group.alias("group"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    means = d.groupBy("group").agg(F.avg("x").alias("mx"), F.count_distinct("x").alias("dx"))
    c = d.join(means.filter(F.col("dx") > order + 1), "group").withColumn("cx", F.col("x") - F.col("mx"))
    sums = c.groupBy("group").agg(
        F.first("mx").alias("mx"),
        *[F.sum(F.pow("cx", k)).alias(f"sx{k}") for k in range(2 * order + 1)],
        *[F.sum(F.pow("cx", k) * F.col("y")).alias(f"sxy{k}") for k in range(order + 1)])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            a = np.array([[r[f"sx{i + j}"] for j in range(order + 1)] for i in range(order + 1)])
            b = np.array([r[f"sxy{i}"] for i in range(order + 1)])
            beta = np.linalg.lstsq(a, b, rcond=None)[0]
            m = r["mx"]
            raw = np.zeros(order + 1)
            for k, bk in enumerate(beta):
                for j in range(k + 1):
                    raw[j] += bk * math.comb(k, j) * (-m) ** (k - j)
            out += [(r["group"], p, float(v)) for p, v in enumerate(raw)]
        return pd.DataFrame(out, columns=["group", "power", "coefficient"])

    return sums.groupBy("group").applyInPandas(solve, "group string, power int, coefficient double")


def scatter_sample(df: DataFrame, x: str, y: str, id_col: str, by: str, n: int = 1000,
                   seed: int = 42) -> DataFrame:
    """At most ``n`` points per group, the ones with the smallest hash of
    (seed, id), so the choice does not depend on partitioning.

    A per-group hash threshold first keeps about 2n candidates (rounds widen it
    for any group short of n), so the final ranking window only ever sees a
    few thousand rows per group, however large the group."""
    d = _clean(df, [x, y]).select(F.col(by).cast("string").alias("group"), F.col(id_col), F.col(x).alias("x"),
                                  F.col(y).alias("y"))
    d = d.withColumn("__h", _uniform(F.lit(seed), F.col(id_col).cast("string")))
    # Per-group sampling shares live in a table (one row per group) joined to
    # the rows, so any number of groups works; it is checkpointed to the
    # shared folder between rounds to keep its lineage short.
    from quarry.session import shared_dir

    shared_dir(d.sparkSession)
    share = (d.groupBy(F.col("group").alias("__g")).agg(F.count(F.lit(1)).alias("__size"))
             .withColumn("__f", F.least(F.lit(1.0), 2.0 * n / F.col("__size") + 1e-9))).checkpoint()
    while True:
        cand = (d.join(share, F.col("group").eqNullSafe(F.col("__g")))
                .filter(F.col("__h") < F.col("__f")).drop("__g", "__size", "__f"))
        have = cand.groupBy(F.col("group").alias("__hg")).agg(F.count(F.lit(1)).alias("__have"))
        status = share.join(have, F.col("__g").eqNullSafe(F.col("__hg")), "left")
        short = ((F.coalesce(F.col("__have"), F.lit(0)) < F.least(F.lit(n), F.col("__size")))
                 & (F.col("__f") < 1.0))
        if status.filter(short).isEmpty():
            break
        share = status.select("__g", "__size", F.when(short, F.least(F.lit(1.0), F.col("__f") * 2))
                              .otherwise(F.col("__f")).alias("__f")).checkpoint()
    w = Window.partitionBy("group").orderBy("__h", id_col)
    return cand.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n).select(
        "group", id_col, "x", "y")


def binned_pairs(df: DataFrame, cols, bins: int = 10) -> DataFrame:
    """Counts per (col_a, col_b, bin_a, bin_b) for every ordered column pair on
    rows where both are present; on the diagonal the counts are one-way."""
    edges = {}
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None))  # NaN counts as missing
    row = df.agg(*[F.min(number(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(number(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    for i, c in enumerate(cols):
        if row[f"lo{i}"] is not None:
            edges[c] = bin_edges(float(row[f"lo{i}"]), float(row[f"hi{i}"]), bins)[2]
    binned = df.select(*[F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")),
                                bin_index(F.col(c).cast("double"), edges.get(c, []))).alias(f"b{i}")
                         for i, c in enumerate(cols)])
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            entries.append(F.when(F.col(f"b{i}").isNotNull() & F.col(f"b{j}").isNotNull(), F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"b{i}").cast("int").alias("bin_a"),
                F.col(f"b{j}").cast("int").alias("bin_b"))))
    exploded = binned.select(F.explode(F.filter(F.array(*entries), lambda s: s.isNotNull())).alias("e"))
    return exploded.groupBy("e.col_a", "e.col_b", "e.bin_a", "e.bin_b").agg(F.count(F.lit(1)).alias("count"))


def joint_stats(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Joint binned counts of two columns on rows where both are present, every
    cell kept, with both margins and the least-squares line of y on x."""
    d = _clean(df, [x, y]).select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    row = d.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.regr_slope("y", "x"),
                F.regr_intercept("y", "x")).first()
    spark = d.sparkSession
    if row is None or row[0] is None:
        return spark.createDataFrame([], "bin_x int, bin_y int, count bigint, margin_x bigint, margin_y bigint, "
                                         "slope double, intercept double")
    ex = bin_edges(float(row[0]), float(row[1]), bins)[2]
    ey = bin_edges(float(row[2]), float(row[3]), bins)[2]
    cells = d.groupBy(bin_index(F.col("x"), ex).alias("bin_x"), bin_index(F.col("y"), ey).alias("bin_y")).agg(
        F.count(F.lit(1)).alias("c"))
    grid = spark.range(bins * bins).select((F.col("id") / bins).cast("int").alias("bin_x"),
                                           (F.col("id") % bins).cast("int").alias("bin_y"))
    full = grid.join(cells, ["bin_x", "bin_y"], "left").withColumn("count", F.coalesce("c", F.lit(0)).cast("bigint"))
    # The grid has bins * bins rows, so these windows stay tiny.
    return full.select(
        "bin_x", "bin_y", "count",
        F.sum("count").over(Window.partitionBy("bin_x")).cast("bigint").alias("margin_x"),
        F.sum("count").over(Window.partitionBy("bin_y")).cast("bigint").alias("margin_y"),
        F.lit(row[4]).cast("double").alias("slope"), F.lit(row[5]).cast("double").alias("intercept"))
