"""Running a user's own function: per value (vectorized) or per group.

Built-in Column expressions are preferred everywhere; these are for logic a
user brings, kept vectorized with Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_scalar(fn, return_type: str):
    """Wrap a function of one value as a vectorized UDF (NULL in, NULL out)."""
    @F.pandas_udf(return_type)
    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else fn(v))
    return run


def grade_of_rating(rating) -> str:
    """A user's grading rule: 5 and above is A, 4 is B, 3 is C, lower is D."""
    if rating >= 5:
        return "A"
    if rating >= 4:
        return "B"
    if rating >= 3:
        return "C"
    return "D"


def apply_elements(col: str, fn) -> Column:
    """Apply a Column lambda to each element of an array column."""
    return F.transform(F.col(col), fn)


def apply_grouped(df: DataFrame, by: str, value: str) -> DataFrame:
    """A user's several-result aggregate per group (count, mean, median,
    sample deviation, extremes) run with ``applyInPandas``.  Each group is
    first cut into slices of up to about a million rows, summed separately (count, sums,
    extremes), so no task holds a whole hot group; only the median needs the values and is found by
    the distributed exact-quantile operator."""
    from quarry.operators.stats import quantile_columns

    clean = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    slices = clean.withColumn("__slice", F.shiftright(F.monotonically_increasing_id(), 20))

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        v = pdf[value].astype("float64")
        m = v.mean()
        return pd.DataFrame({by: [pdf[by].iloc[0]], "n": [len(v)], "m": [m], "m2": [((v - m) ** 2).sum()],
                             "lo": [v.min()], "hi": [v.max()]})

    parts = slices.groupBy(by, "__slice").applyInPandas(
        partial, f"{by} string, n long, m double, m2 double, lo double, hi double")
    stats = parts.groupBy(by).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("m")).alias("__s"),
                                  F.sum(F.col("n") * F.col("m") * F.col("m")).alias("__sm2"),
                                  F.sum("m2").alias("__m2"), F.min("lo").alias("min"), F.max("hi").alias("max"))
    n = F.col("n")
    mean = F.col("__s") / n
    m2 = F.col("__m2") + F.col("__sm2") - n * mean * mean
    sd = F.when(n > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
    stats = stats.withColumn("mean", mean).withColumn("sd", sd)
    med = quantile_columns(clean, value, {"median": 0.5}, by=[by]).drop("n").withColumnRenamed(by, "__mk")
    j = stats.join(med, F.col(by).eqNullSafe(F.col("__mk")), "left")
    return j.select(by, "n", "mean", "median", "sd", "min", "max")
