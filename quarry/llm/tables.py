"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = f"{stem}_{uuid.uuid4().hex[:6]}"
    return stem


def with_results(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with result columns at its end; an input column of the same name,
    in any case, gives way to the result."""
    new = {c.lower() for c in columns}
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in new]
    return df.select(*kept, *[v.alias(k) for k, v in columns.items()])


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pc.fill_null(column.cast(pa.large_string()), "")
    return wide.cast(pa.large_binary()).to_pylist()


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Pack a stream of tuples into record batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def slices(batches: Iterator[pa.RecordBatch], column: int = 0, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of ``column`` take about ``size`` bytes each
    time; a longer text comes alone.  What a task holds then doesn't depend on how
    many rows Spark packs together."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
