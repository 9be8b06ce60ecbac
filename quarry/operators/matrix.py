"""Matrices as coordinate tables ``(i, j, value)``.

A dense in-memory matrix does not scale; a coordinate table does.  Element-wise
operations are joins on ``(i, j)`` and the product is a join on the inner
index followed by a grouped sum, so each step is an ordinary shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def from_sequence(df: DataFrame, pos_col: str, value_col: str, nrow: int, ncol: int,
                  by_row: bool = False) -> DataFrame:
    """Lay a 1-based sequence out as an ``nrow`` x ``ncol`` matrix, filled by
    column (R's default) or by row."""
    p = F.col(pos_col) - 1
    if by_row:
        i, j = (p / ncol).cast("int") + 1, F.pmod(p, F.lit(ncol)) + 1
    else:
        i, j = F.pmod(p, F.lit(nrow)) + 1, (p / nrow).cast("int") + 1
    return df.filter(F.col(pos_col) <= nrow * ncol).select(i.alias("i"), j.alias("j"),
                                                            F.col(value_col).alias("value"))


def transpose(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def elementwise(a: DataFrame, b: DataFrame, op: str) -> DataFrame:
    """Cell-wise ``+`` (absent cells count as 0) or ``*`` (absent cells give 0)."""
    x, y = a.alias("a"), b.alias("b")
    if op == "+":
        j = x.join(y, ["i", "j"], "full")
        return j.select("i", "j", (F.coalesce(F.col("a.value"), F.lit(0)) +
                                   F.coalesce(F.col("b.value"), F.lit(0))).alias("value"))
    if op == "*":
        return x.join(y, ["i", "j"]).select("i", "j", (F.col("a.value") * F.col("b.value")).alias("value"))
    raise ValueError(f"unsupported operation {op}")


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Matrix product: join on the inner index, sum per (i, j)."""
    x = a.select(F.col("i"), F.col("j").alias("k"), F.col("value").alias("av"))
    y = b.select(F.col("i").alias("k"), F.col("j"), F.col("value").alias("bv"))
    return x.join(y, "k").groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("value"))


def shape(a: DataFrame) -> DataFrame:
    return a.agg(F.max("i").alias("rows"), F.max("j").alias("cols"))


def reshape(df: DataFrame, pos_col: str, shape: dict[str, int]) -> DataFrame:
    """Replace a 1-based position by 1-based coordinates in an array of any number of
    dimensions.  ``shape`` gives their names and lengths; the first varies fastest, as in
    R.  Positions beyond the array are left out."""
    at, step = {}, 1
    for axis, length in shape.items():
        at[axis] = (F.pmod(F.floor((F.col(pos_col) - 1) / step), F.lit(length)) + 1).cast("int")
        step *= length
    return df.filter(F.col(pos_col).between(1, step)).select(*[c.alias(a) for a, c in at.items()], *[c for c in df.columns if c != pos_col])


def dense_slice(cells: DataFrame, ranges: dict[str, tuple[int, int]], absent: dict) -> DataFrame:
    """The part of an array inside inclusive ``ranges`` of its coordinates, with every
    cell; those without a row take the values in ``absent``."""
    inside = reduce(lambda a, b: a & b, [F.col(axis).between(*r) for axis, r in ranges.items()])
    grid = cells.sparkSession.range(1).select()
    for axis, (low, high) in ranges.items():
        steps = F.sequence(F.lit(low), F.lit(high)) if low <= high else F.array().cast("array<int>")
        grid = grid.select("*", F.explode(steps).alias(axis))
    return grid.join(cells.filter(inside), [*ranges], "left").fillna(absent)
