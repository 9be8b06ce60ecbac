"""Global order without a one-task window.

A window with no ``PARTITION BY`` moves every row into one task.  These helpers
cut the sort key into ranges whose bounds are fixed once, as literals, from a
bounded sample.  The range a row belongs to is then a pure function of its key,
so ties share a range and a recomputed task lands rows in the same place.  Each
range is numbered or summed on its own; a tiny table of range totals (one row
per range, so its size is bounded by the range count) gives every range the
offset of the ranges before it.

Order specifications are lists of ``(column, ascending, nulls_first)`` or plain
column names (ascending, NULLs first).  Descending keys must be numeric, dates
or timestamps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import stored

_SAMPLE_PER_RANGE = 40
_COMPILED_BOUNDS = 64


def _spec(order) -> list[tuple[str, bool, bool]]:
    out = []
    for item in order:
        if isinstance(item, str):
            out.append((item, True, True))
        else:
            name, asc = item[0], item[1]
            nulls_first = item[2] if len(item) > 2 else asc
            out.append((name, asc, nulls_first))
    return out


def _numeric(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.BooleanType):
        return c.cast("int")
    return c


def sort_key_columns(df: DataFrame, order) -> list[Column]:
    """Rewrite an order into non-null ascending key columns with the same order."""
    keys: list[Column] = []
    for name, asc, nulls_first in _spec(order):
        c = F.col(name)
        dtype = df.schema[name].dataType
        keys.append((c.isNotNull() if nulls_first else c.isNull()).cast("int"))
        if isinstance(dtype, T.StringType):
            if not asc:
                raise ValueError(f"descending order on text column {name} is not supported")
            keys.append(F.coalesce(c, F.lit("")))
        else:
            v = _numeric(df, name)
            v = F.coalesce(v, F.lit(0).cast(df.select(v).schema[0].dataType))
            keys.append(v if asc else -v)
    return keys


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return max(1, int(ranges))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _bounds(keyed: DataFrame, ranges: int, seed: int) -> list[tuple]:
    """Up to ``ranges - 1`` ascending, distinct bounds of the ``__key`` struct."""
    if ranges <= 1:
        return []
    total = keyed.count()
    if total == 0:
        return []
    cap = ranges * _SAMPLE_PER_RANGE
    fraction = min(1.0, 1.5 * cap / total)
    # About 1.5 * cap rows, drawn from every partition alike.
    rows = keyed.select("__key").sample(fraction=fraction, seed=seed).repartition(1).sortWithinPartitions("__key").collect()
    if not rows:
        return []
    step = len(rows) / ranges
    picked: list[tuple] = []
    for i in range(1, ranges):
        b = tuple(rows[min(len(rows) - 1, int(i * step))]["__key"])
        if not picked or picked[-1] != b:
            picked.append(b)
    return picked


def _literal_structs(bounds: list[tuple], key_type: T.StructType) -> list[Column]:
    out = []
    for b in bounds:
        fields = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(b, key_type.fields)]
        out.append(F.struct(*fields))
    return out


def range_of(keyed: DataFrame, bounds: list[tuple]) -> Column:
    """Index of the range holding ``__key``: the number of bounds at or below it.

    Up to ``_COMPILED_BOUNDS`` bounds are searched by nested conditions, which Spark
    compiles.  More would make too much code, so they are searched as arrays in two
    steps of about the square root of their number.
    """
    if not bounds:
        return F.lit(0)
    key_type = keyed.schema["__key"].dataType
    if len(bounds) <= _COMPILED_BOUNDS:
        limits = _literal_structs(bounds, key_type)

        def search(low: int, high: int) -> Column:
            if low == high:
                return F.lit(low)
            middle = (low + high) // 2
            return F.when(F.col("__key") < limits[middle], search(low, middle)).otherwise(search(middle + 1, high))

        return search(0, len(bounds))
    group = max(1, int(math.ceil(math.sqrt(len(bounds)))))
    chunks = [bounds[i:i + group] for i in range(0, len(bounds), group)]
    coarse = F.array(*_literal_structs([c[0] for c in chunks], key_type))
    fine = F.array(*[F.array(*_literal_structs(c, key_type)) for c in chunks])
    key = F.col("__key")
    above = F.size(F.filter(coarse, lambda b: b <= key))
    inner = F.size(F.filter(F.element_at(fine, above), lambda b: b <= key))
    return F.when(above == 0, F.lit(0)).otherwise((above - 1) * group + inner)


def with_ranges(df: DataFrame, order, ranges: int | None = None, seed: int = 17) -> DataFrame:
    """Add ``__key`` (struct of ascending keys) and ``__range`` (its range index)."""
    keys = sort_key_columns(df, order)
    keyed = df.withColumn("__key", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    bounds = _bounds(keyed, _range_count(df, ranges), seed)
    return keyed.withColumn("__range", range_of(keyed, bounds))


def _offsets(totals: DataFrame, value: str, out: str) -> DataFrame:
    """Running sum of ``value`` over the earlier ranges (one row per range)."""
    w = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))


def with_position(df: DataFrame, order, name: str = "position", ranges: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order``; ties are broken arbitrarily unless
    the order is total, so pass a unique last key for a repeatable numbering."""
    keyed = with_ranges(df, order, ranges)
    w = Window.partitionBy("__range").orderBy("__key")
    counts = keyed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = _offsets(counts, "__n", "__offset").select("__range", "__offset")
    numbered = keyed.withColumn("__rn", F.row_number().over(w))
    out = (numbered.join(F.broadcast(offsets), "__range")
           .withColumn(name, (F.col("__offset") + F.col("__rn") - 1).cast("long"))
           .drop("__key", "__range", "__rn", "__offset"))
    return out


def cumulative(per_key: DataFrame, value, order_col, by: list[str] | None = None,
               name="running_total", ranges: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over this and the lower keys of the group to a table with
    one row per group ``by`` and ``order_col``, a column or an order specification.
    ``value`` and ``name`` may be lists.

    Each range of keys is summed on its own.  As groups lie one after the other in the
    order, only the last group of a range can go on in the next one, so the totals that
    are carried over take one row per range.  ``per_key`` is read several times; pass a
    table that was written, not a long computation.
    """
    by = list(by or [])
    values, names = ([v] if isinstance(v, str) else list(v) for v in (value, name))
    keyed = with_ranges(per_key, [*by, order_col], ranges)
    within = Window.partitionBy("__range", *by).orderBy("__key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumns({f"__l{i}": F.sum(v).over(within) for i, v in enumerate(values)})

    groups = [F.col(c).alias(f"__g{i}") for i, c in enumerate(by)]
    sums = keyed.groupBy("__range", *groups).agg(F.max("__key").alias("__k"), *[F.sum(v).alias(f"__t{i}") for i, v in enumerate(values)])
    fields = [*[f"__g{i}" for i in range(len(by))], *[f"__t{i}" for i in range(len(values))]]
    last = sums.groupBy("__range").agg(F.max_by(F.struct(*fields), "__k").alias("__last")).select("__range", "__last.*")
    so_far = Window.partitionBy(*fields[:len(by)]).orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = last.select(F.lead("__range").over(Window.orderBy("__range")).alias("__r"), *fields[:len(by)],
                          *[F.sum(f"__t{i}").over(so_far).alias(f"__o{i}") for i in range(len(values))])

    same = [F.col("__range") == F.col("__r")] + [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(by)]
    joined = local.join(F.broadcast(carried.filter("__r IS NOT NULL")), same, "left")
    totals = {n: F.when(F.col(f"__o{i}").isNotNull() | F.col(f"__l{i}").isNotNull(),
                        F.coalesce(f"__o{i}", F.lit(0)) + F.coalesce(f"__l{i}", F.lit(0))) for i, n in enumerate(names)}
    return joined.select(*per_key.columns, *[t.alias(n) for n, t in totals.items()])


def running_total(df: DataFrame, value, order_col: str, by: list[str] | None = None,
                  name="running_total", ranges: int | None = None) -> DataFrame:
    """Sum of ``value`` over rows with ``order_col`` at or below this row's, within
    groups ``by`` (NULL is a group); tied keys share one total (a RANGE frame).
    ``value`` and ``name`` may be lists, to run several totals in one pass.

    Rows are first summed per (group, key) with a map-side partial aggregate, so a hot
    key or group shrinks before any shuffle; the running sum is joined back on (group, key).
    """
    by = list(by or [])
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    keys = [f"__j{i}" for i in range(len(by) + 1)]
    sums = [f"__v{i}" for i in range(len(values))]
    per_key = df.groupBy(*[F.col(c).alias(k) for c, k in zip([*by, order_col], keys)]).agg(*[F.sum(v).alias(s) for v, s in zip(values, sums)])
    cum = cumulative(stored(per_key, "key-sums"), sums, keys[-1], keys[:-1], names, ranges).drop(*sums)
    return df.join(cum, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip([*by, order_col], keys)], "left").drop(*keys)


def ranks_in_group(df: DataFrame, value: str, by: list[str], tie: str) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row`` of each row in its group, the highest
    ``value`` first and NULL last; ``row`` numbers ties by ``tie``.

    The ranks follow from counts of the group's values, summed range by range, so a
    group that holds most rows is spread over the tasks."""
    keys = [*by, value]
    counts = stored(df.groupBy(*[F.col(c).alias(f"__j{i}") for i, c in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("__c"), F.lit(1).alias("__one")), "value-counts")
    names = [f"__j{i}" for i in range(len(keys))]
    cum = cumulative(counts, ["__c", "__one"], (names[-1], False, False), names[:-1], ["__upto", "dense_rank"])
    places = cum.select(*names, (F.col("__upto") - F.col("__c") + 1).alias("rank"), "dense_rank")
    ranked = df.join(places, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(keys, names)]).drop(*names)
    return ranked.withColumn("row", F.col("rank") + F.row_number().over(Window.partitionBy(*keys).orderBy(tie)) - 1)


def neighbour_window(df: DataFrame, order, before: int, after: int, build,
                     block_rows: int = 1_000_000, ranges: int | None = None) -> DataFrame:
    """Evaluate a short ROWS frame (``before`` rows back, ``after`` ahead) in a
    global order without a one-task window.

    Rows get a global position, are grouped into blocks of ``block_rows``, and
    each block also receives copies of the rows just outside its edges.  ``build``
    receives the frame-local ``Window`` (ordered by position, partitioned by
    block) and returns a dict of new columns; copies are dropped afterwards.
    """
    positioned = with_position(df, order, "__pos", ranges)
    blk = F.floor(F.col("__pos") / block_rows)
    offset_in = F.col("__pos") - blk * block_rows
    targets = [F.array(blk.cast("long"))]
    if after:
        targets.append(F.when(offset_in < after, F.array(blk.cast("long") - 1))
                       .otherwise(F.array().cast("array<long>")))
    if before:
        targets.append(F.when(offset_in >= block_rows - before, F.array(blk.cast("long") + 1))
                       .otherwise(F.array().cast("array<long>")))
    spread = (positioned.withColumn("__home", blk.cast("long"))
              .withColumn("__block", F.explode(F.array_distinct(F.concat(*targets)))))
    w = Window.partitionBy("__block").orderBy("__pos")
    cols = build(w)
    result = spread.withColumns(cols).filter(F.col("__block") == F.col("__home"))
    return result.drop("__block", "__home")
