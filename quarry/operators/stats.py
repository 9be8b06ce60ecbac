"""Exact order statistics, modes and moments that scale past one task.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in
one task's memory.  ``exact_quantiles`` instead counts each (group, value),
runs a cumulative count range by range (see ``ordering.cumulative``) and keeps
the values that cover a wanted rank, so no group is ever held whole by one task.
Quantiles interpolate linearly between the values at ranks ``floor((n-1)p)`` and
the next one, as NumPy's default and R's type 7 do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import cumulative
from quarry.session import stored


def _quantiles(df: DataFrame, value: str, probs: list[float], by: list[str], in_memory: bool, copies: str | None) -> DataFrame:
    """``(*by, n, __q0, __q1, ...)``: one column for each of ``probs``."""
    times = F.col(copies) if copies else F.lit(1)
    vals = df.select(*by, F.col(value).cast("double").alias("__x"), times.cast("long").alias("__n")).filter(F.col("__x").isNotNull())
    vals = vals.filter(~F.isnan("__x"))
    if in_memory:
        all_probs = F.array(*[F.lit(float(p)) for p in probs])
        found = vals.groupBy(*by).agg(F.percentile("__x", all_probs, F.col("__n")).alias("__q"), F.sum("__n").alias("n"))
        return found.select(*by, "n", *[F.col("__q")[i].alias(f"__q{i}") for i in range(len(probs))])

    counts = stored(vals.groupBy(*by, "__x").agg(F.sum("__n").alias("__c")), "value-counts")
    cum = cumulative(counts, "__c", "__x", by=by, name="__cum")
    keys = [F.col(c).alias(f"__s{i}") for i, c in enumerate(by)]
    sizes = counts.groupBy(*keys).agg(F.sum("__c").alias("n"))
    if by:
        placed = cum.join(sizes, [F.col(c).eqNullSafe(F.col(f"__s{i}")) for i, c in enumerate(by)])
    else:
        placed = cum.withColumn("n", sizes.scalar())
    # A value covers the ranks from __cum - __c to __cum - 1.
    at = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    holds = lambda rank: (F.col("__cum") - F.col("__c") <= rank) & (rank < F.col("__cum"))
    low, high = [F.floor(x) for x in at], [F.ceil(x) for x in at]
    wanted = F.lit(False)
    for rank in low + high:
        wanted |= holds(rank)
    picks = [F.max(F.when(holds(rank), F.col("__x"))).alias(f"__{side}{i}") for side, ranks in (("l", low), ("h", high)) for i, rank in enumerate(ranks)]
    found = placed.filter(wanted).groupBy(*by).agg(F.max("n").alias("n"), *picks)
    between = lambda i: F.col(f"__l{i}") + (F.col(f"__h{i}") - F.col(f"__l{i}")) * (at[i] - low[i])
    return found.select(*by, "n", *[between(i).alias(f"__q{i}") for i in range(len(probs))])


def exact_quantiles(df: DataFrame, value: str, probs, by=(), in_memory: bool = False, copies: str | None = None) -> DataFrame:
    """Long table ``(*by, p, quantile, n)`` of exact quantiles of non-null ``value``.

    Groups without any non-null value give no rows.  ``copies`` names a column that says
    how many times a row counts.  ``in_memory`` is for callers who know that every group
    is small: one pass holds a group's values in memory.
    """
    wide = _quantiles(df, value, list(probs), list(by), in_memory, copies)
    rows = [F.struct(F.lit(float(p)).alias("p"), F.col(f"__q{i}").alias("quantile")) for i, p in enumerate(probs)]
    return wide.select(*by, "n", F.inline(F.array(*rows))).select(*by, "p", "quantile", "n")


def quantile_columns(df: DataFrame, value: str, named_probs: dict[str, float], by=(),
                     in_memory: bool = False, copies: str | None = None) -> DataFrame:
    """Wide table ``(*by, n, <name>...)`` with one column per named quantile."""
    wide = _quantiles(df, value, list(named_probs.values()), list(by), in_memory, copies)
    return wide.select(*by, "n", *[F.col(f"__q{i}").alias(name) for i, name in enumerate(named_probs)])


def group_mode(df: DataFrame, value: str, by=(), first_seen: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group as ``(*by, mode)``.

    Ties go to the value whose first occurrence (smallest ``first_seen``) comes
    first, or to the smallest value when no such column is given.  Both steps
    are ordinary aggregates with map-side partial aggregation.
    """
    by = list(by)
    base = df.filter(F.col(value).isNotNull())
    if first_seen:
        counted = base.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"),
                                                F.min(first_seen).alias("__first"))
        pick = F.max_by(value, F.struct(F.col("__c"), -F.col("__first")))
    else:
        counted = base.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
        pick = F.min_by(value, F.struct(-F.col("__c"), F.col(value)))
    return counted.groupBy(*by).agg(pick.alias("mode"))


def skewness_adjusted(c: str) -> Column:
    """Adjusted Fisher-Pearson skewness (pandas' ``skew``); NULL for fewer than 3 values."""
    n = F.count(c)
    g1 = F.skewness(c)
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
