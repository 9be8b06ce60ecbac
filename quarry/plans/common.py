"""Inputs shared by the jobs: de-duplicated facts and default parameters."""

from __future__ import annotations



import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.catalog import read_table

# Reference date for recency and "future" checks when the caller gives none.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def distinct_on(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``.  Rows sharing a key are exact copies, so any one
    will do; the partial aggregate behind ``dropDuplicates`` collapses copies
    before the shuffle."""
    return df.dropDuplicates([key])


def orders(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Purchases with repeated copies of an order removed."""
    cols = columns or ()
    if cols and "order_id" not in cols:
        cols = ("order_id", *cols)
    return distinct_on(read_table(spark, base, "purchases", *cols), "order_id")


def order_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Purchase lines with repeated copies of a line removed."""
    cols = columns or ()
    if cols and "order_item_id" not in cols:
        cols = ("order_item_id", *cols)
    return distinct_on(read_table(spark, base, "purchase_lines", *cols), "order_item_id")


def receipts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    cols = columns or ()
    if cols and "receipt_id" not in cols:
        cols = ("receipt_id", *cols)
    return distinct_on(read_table(spark, base, "store_receipts", *cols), "receipt_id")


def responses(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    cols = columns or ()
    if cols and "response_id" not in cols:
        cols = ("response_id", *cols)
    return distinct_on(read_table(spark, base, "survey_responses", *cols), "response_id")


def subscribers(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    cols = columns or ()
    if cols and "customerID" not in cols:
        cols = ("customerID", *cols)
    return distinct_on(read_table(spark, base, "subscribers", *cols), "customerID")


def ratio_pct(num: Column, den: Column, places: int | None = None) -> Column:
    """``num * 100 / den`` as a double; NULL on a zero divisor.  With ``places``
    it is rounded half up in decimal arithmetic, so 0.125 gives 0.13."""
    if places is None:
        return F.try_divide(num.cast("double") * 100, den.cast("double"))
    exact = F.try_divide(num.cast("decimal(38,0)") * 100, den.cast("decimal(38,0)"))
    return F.round(exact, places).cast("double")


def stacked_rows(names: list[str], rows: list[list[Column]]) -> Column:
    """A generator expression giving one output row per entry of ``rows``."""
    return F.inline(F.array(*[F.struct(*[v.alias(n) for n, v in zip(names, r)]) for r in rows]))
