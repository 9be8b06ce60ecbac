"""Table profiles: shape, per-column summaries, correlations.

Each summary is a fixed number of aggregate passes whatever the row count;
columns are stacked into a long ``(column_name, value)`` form where one
grouped aggregate can serve all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.cleaning import missing
from quarry.operators.stats import quantile_columns, skewness_adjusted

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def stack_columns(df: DataFrame, cols, value_type: str = "double", keep=()) -> DataFrame:
    """Long form ``(*keep, column_name, value)``, one row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                      for c in cols])
    return df.select(*keep, F.inline(pairs))


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-null count of each column (NaN counts
    as present), with the row count; one aggregate pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"__n{i}").alias("non_null"))
                     for i, f in enumerate(df.schema.fields)])
    return counts.select("__rows", F.inline(rows)).select(
        "position", "column_name", "data_type", "non_null", F.col("__rows").alias("rows"))


def describe_numeric(df: DataFrame, cols=None) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per column."""
    cols = cols or numeric_columns(df)
    long = stack_columns(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = quantile_columns(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=["column_name"])
    return moments.join(quarts.drop("n"), "column_name").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_categorical(df: DataFrame, cols=None) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its
    frequency per text column, from one count per (column, value)."""
    cols = cols or text_columns(df)
    long = stack_columns(df, cols, "string").filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("c"), F.col("value"))).alias("top"),
        F.max("c").alias("freq"))


def correlation_matrix(df: DataFrame, cols=None) -> DataFrame:
    """Pearson r and pair count for every ordered column pair, on rows where
    both are present; NULL when fewer than 2 rows or either side is constant.
    All pairs come from one aggregate pass of co-moments."""
    cols = cols or numeric_columns(df)
    d = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for k, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(b, a).alias(f"n{k}"), F.regr_sxy(b, a).alias(f"sxy{k}"),
                 F.regr_sxx(b, a).alias(f"sxx{k}"), F.regr_syy(b, a).alias(f"syy{k}")]
    stats = d.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{p}{k}") for p in ("n", "sxy", "sxx", "syy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        r = F.when(F.lit(a == b) & r.isNotNull(), F.lit(1.0)).otherwise(r)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"),
                             n.cast("bigint").alias("n")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r"),
                                 n.cast("bigint").alias("n")))
    return stats.select(F.inline(F.array(*rows)))


def average_linkage_order(names: list[str], r: dict) -> list[str]:
    """Leaf order of average-linkage clustering on distance 1 - r (a missing r
    counts as distance 1).  The closer pair merges first; in each merge the
    cluster whose first leaf name is smaller goes left.  Works on the k-by-k
    correlation result only."""
    def dist(a, b):
        v = r.get((a, b))
        return 1.0 if v is None else 1.0 - v

    clusters = [[n] for n in sorted(names)]
    while len(clusters) > 1:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                d = sum(dist(a, b) for a in clusters[i] for b in clusters[j]) / (
                    len(clusters[i]) * len(clusters[j]))
                key = (d, min(clusters[i][0], clusters[j][0]), max(clusters[i][0], clusters[j][0]))
                if best is None or key < best[0]:
                    best = (key, i, j)
        _, i, j = best
        left, right = sorted([clusters[i], clusters[j]], key=lambda c: c[0])
        merged = left + right
        clusters = [c for k, c in enumerate(clusters) if k not in (i, j)] + [merged]
    return clusters[0]


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type, missing (NULL or NaN), distinct present values, zeros,
    mean, sample deviation, adjusted skewness and alerts; plus the number of
    repeated whole rows.  A fixed number of passes: one for counts and moments,
    one stacked distinct count, one whole-row distinct."""
    fields = df.schema.fields
    nums = [f.name for f in fields if isinstance(f.dataType, NUMERIC)]
    clean = df.select(*[
        F.nanvl(F.col(f.name).cast("double"), F.lit(None).cast("double")).alias(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f.name) for f in fields])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(missing(df, f.name)).alias(f"m{i}"))
        if f.name in nums:
            x = F.col(f.name).cast("double")
            aggs += [F.count_if(x == 0).alias(f"z{i}"), F.avg(x).alias(f"mu{i}"),
                     F.stddev_samp(x).alias(f"sd{i}"), skewness_adjusted(f.name).alias(f"sk{i}")]
    moments = clean.agg(*aggs)
    long = stack_columns(clean, [f.name for f in fields], "string").filter(F.col("value").isNotNull())
    distinct = long.groupBy("column_name", "value").count().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct"))
    # Repeated rows: copies beyond the first of each distinct row, from one
    # grouped count (repeated rows collapse map-side before the shuffle).
    dup = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
           .agg(F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0))).scalar())
    none = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(fields):
        is_num = f.name in nums
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"m{i}").alias("missing"),
            (F.col(f"z{i}") if is_num else F.lit(None).cast("bigint")).alias("zeros"),
            (F.col(f"mu{i}") if is_num else none).alias("mean"),
            (F.col(f"sd{i}") if is_num else none).alias("std"),
            (F.col(f"sk{i}") if is_num else none).alias("skewness")))
    per_col = moments.select("__rows", F.inline(F.array(*rows)))
    j = per_col.join(distinct, "column_name", "left").withColumn(
        "distinct", F.coalesce("distinct", F.lit(0)).cast("bigint"))
    none_s = F.lit(None).cast("string")
    alerts = F.array_sort(F.filter(F.array(
        F.when(F.col("distinct") == 1, F.lit("constant")).otherwise(none_s),
        F.when(F.col("distinct") == F.col("__rows"), F.lit("unique")).otherwise(none_s),
        F.when(F.abs(F.col("skewness")) > 1, F.lit("skewed")).otherwise(none_s),
        F.when(F.col("missing") > 0, F.lit("missing")).otherwise(none_s)), lambda x: x.isNotNull()))
    return j.select("column_name", "data_type", "missing", "distinct", "zeros", "mean", "std", "skewness",
                    alerts.alias("alerts"), F.lit(dup).cast("bigint").alias("duplicate_rows"))
