"""Generic cleaning operators on any DataFrame.

Whole-table statistics (null counts, means, medians) are computed in one
aggregate pass and applied as literals or scalar subqueries, never by pulling
rows to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import strip_to_null, strip_ws
from quarry.operators.stats import exact_quantiles

_FLOATING = (T.DoubleType, T.FloatType)


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Turn NaN into NULL in the floating columns (all of them by default)."""
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATING)]
    return df.withColumns({n: F.nanvl(F.col(n), F.lit(None).cast(df.schema[n].dataType)) for n in names})


def null_report(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """``(column_name, missing, missing_pct)`` for every column, from one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing"))
                     for i, c in enumerate(df.columns)])
    out = counts.select("__rows", F.inline(rows)).select(
        "column_name", "missing",
        F.try_divide(F.col("missing") * 100.0, F.col("__rows")).alias("missing_pct"))
    return out.filter(F.col("missing") > 0) if only_missing else out


def columns_with_missing(df: DataFrame) -> list[str]:
    """Names of columns holding at least one missing value (one aggregate row)."""
    row = df.agg(*[F.max(missing(df, c).cast("int")).alias(f"m{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if row and row[f"m{i}"]]


def drop_null_rows(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with any missing value (NaN counts as missing)."""
    cols = subset or df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | missing(df, c)
    return df.filter(~cond)


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds a missing value."""
    return df.drop(*columns_with_missing(df))


def strip_whitespace(df: DataFrame, cols=None, empty_to_null: bool = True) -> DataFrame:
    """Strip white space of any kind from text columns (all by default)."""
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fn = strip_to_null if empty_to_null else strip_ws
    return df.withColumns({n: fn(n) for n in names})


def clean_names(df: DataFrame) -> DataFrame:
    """Unique snake_case column names ("Miles Run/Week" -> "miles_run_week")."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", c.strip())
        s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower() or "x"
        if s[0].isdigit():
            s = "x" + s
        if s in seen:
            seen[s] += 1
            s = f"{s}_{seen[s]}"
        else:
            seen[s] = 1
        names.append(s)
    return df.toDF(*names)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Fill missing values (NULL or NaN) with a constant per column."""
    return df.withColumns({c: F.when(missing(df, c), F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})


def fill_mean(df: DataFrame, cols) -> DataFrame:
    """Fill missing values with the column mean of the present ones."""
    clean = nan_to_null(df.select(*cols))
    row = clean.agg(*[F.avg(F.col(c).cast("double")).alias(f"__m{i}") for i, c in enumerate(cols)]).first()
    means = {c: row[f"__m{i}"] for i, c in enumerate(cols)}
    return df.withColumns({c: F.when(missing(df, c), means[c]).otherwise(F.col(c).cast("double"))
                           for c in cols})


def fill_median(df: DataFrame, cols) -> DataFrame:
    """Fill missing values with the exact median of the present ones."""
    # All columns in one pass: a long (column, value) table, medians by column.
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("__column"), F.col(c).cast("double").alias("__v")) for c in cols])))
    meds = {r["__column"]: r["quantile"] for r in exact_quantiles(long, "__v", [0.5], by=["__column"]).collect()}
    return df.withColumns({c: F.when(missing(df, c), F.lit(meds.get(c)).cast("double"))
                           .otherwise(F.col(c).cast("double")) for c in cols})


def recode(col: str, mapping: dict) -> Column:
    """Replace whole values found in ``mapping``; others pass through."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(F.col(col) == F.lit(old), F.lit(new)) if expr is None
                else expr.when(F.col(col) == F.lit(old), F.lit(new)))
    return F.col(col) if expr is None else expr.otherwise(F.col(col))


def coerce_numeric(col: str, to: str = "double") -> Column:
    """Text to number after stripping; unparsable or blank text gives NULL."""
    v = strip_ws(col).try_cast(to)
    return F.nanvl(v, F.lit(None).cast(to)) if to in ("double", "float") else v
