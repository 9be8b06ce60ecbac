"""Near-duplicate embeddings by spherical k-means cells.

Centroids are fitted on a bounded, repeatable sample and every vector is assigned to
its nearest one.  A vector also visits every cell whose border is near enough for a
partner to lie behind it, so no link is missed; of two cells, only one takes the other's
vectors.  Inside a cell, blocks of vectors are compared by matrix products.

Where vectors spread evenly in many directions, most visit most cells, and the products
grow with the square of their number.  So that copies of vectors don't, there are few
cells up to ``FEW_CELLS * BLOCK_ROWS`` vectors, and blocks as large as a task can hold.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.links import Groups, judge
from quarry.llm.tables import written

SAMPLE_ROWS = 16_384
CELL_ROWS = 8_192
FEW_CELLS = 8
MAX_CELLS = 1_024
BLOCK_ROWS = 65_536
BLOCK_BYTES = 1 << 25
TILE = 1 << 22
ROUNDING = 1e-7


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors; starts from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        size = np.linalg.norm(sums, axis=1)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest cell of each row, and a table of the cells that each row belongs
    to or lies within ``margin`` of, measured from the plane between two centres."""
    near = rows @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    return home, near.max(axis=1)[:, None] - near <= margin * apart + ROUNDING


def takes_guests(cell: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Whether ``cell`` takes the vectors of the cell ``home``: its own, and those of every
    second cell on either side, so that of two cells one takes the other's."""
    return (cell == home) | (((cell + home) % 2 == 1) == (cell < home))


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """Links between the row vectors of a block and its column vectors.  A link counts for
    the row, and for the column too if that is a guest from another cell.

    Single precision settles all pairs but those next to the limit, which are
    compared again in double precision.
    """
    coded = group.column("key").combine_chunks().dictionary_encode()
    names, code = coded.dictionary, coded.indices.to_numpy()
    is_row, guest = (group.column(c).to_numpy() for c in ("is_row", "guest"))
    copies = group.column("copies").to_numpy()
    unit = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(code), -1)
    rows, cols = np.flatnonzero(is_row), np.flatnonzero(~is_row)
    short = unit.astype(np.float32)
    across = short[cols].T
    slack = (unit.shape[1] + 4) * 2.0 ** -23  # above the rounding of a single-precision product
    groups, count = Groups(len(names)), np.zeros(len(names), np.int64)
    step = max(1, TILE // max(1, cols.size))
    for at in range(0, rows.size, step):
        near = short[rows[at:at + step]] @ across
        i, j = np.divmod(np.flatnonzero(near >= np.float32(similarity - slack)), cols.size)
        a, b = rows[at + i], cols[j]
        linked = code[a] != code[b]
        unsure = np.flatnonzero(linked & (near[i, j] <= similarity + slack))
        for k in range(0, unsure.size, 16_384):
            few = unsure[k:k + 16_384]
            linked[few] = np.einsum("ij,ij->i", unit[a[few]], unit[b[few]]) >= similarity
        a, b = a[linked], b[linked]
        np.add.at(count, code[a], copies[b])
        np.add.at(count, code[b[guest[b]]], copies[a[guest[b]]])
        groups.join_pairs(code[a], code[b])
    found = np.flatnonzero((count > 0) | (groups.hub != np.arange(len(names))))
    return pa.table({"a": names.take(pa.array(found)), "b": names.take(pa.array(groups.hub[found])), "n_links": pa.array(count[found])})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.9,
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``similarity``.
    One row per vector: ``id``; ``n_links``, the other vectors linked with it, copies
    included; ``group_id``, the least id that links lead to.

    Vectors that are null, empty or zero, or that hold a null, NaN or infinity, link
    with nothing.  A shorter vector counts as filled up with zeros.  Rows that share
    an id count as separate vectors.  ``sample_rows`` bounds the vectors that the
    centroids are fitted on.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    width = given.agg(F.max(F.size("vector"))).first()[0] or 0

    def prepare(batches):
        for batch in batches:
            keys, units = [], []
            for v in batch.column(1).to_pylist():
                v = np.array([np.nan if x is None else x for x in v or ()], float)
                scale = np.abs(v).max(initial=0)
                if not scale or not np.isfinite(v).all():
                    keys.append(None)
                    units.append(None)
                    continue
                v = np.append(v, np.zeros(width - v.size))
                keys.append(hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest())
                units.append((v / scale / np.linalg.norm(v / scale)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(units, pa.binary())], names=["id", "key", "unit"])

    ready = written(given.mapInArrow(prepare, f"id {id_type}, key binary, unit binary"), "vectors")
    classes = written(ready.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.max("unit").alias("unit")), "vector-classes")
    n = classes.count()
    block_rows = min(BLOCK_ROWS, max(1, BLOCK_BYTES // (8 * max(1, width))))
    sample = classes.select("unit").orderBy(F.xxhash64("key")).limit(sample_rows).collect()
    rows = np.frombuffer(b"".join(r["unit"] for r in sample)).reshape(len(sample), -1) if sample else np.zeros((1, 1))
    cells = max(1, math.ceil(n / block_rows), min(FEW_CELLS, math.ceil(n / CELL_ROWS)))
    centres = spherical_kmeans(rows, min(MAX_CELLS, len(rows), cells))
    # The sine of the widest angle between partners: none reaches further over a border.
    margin = math.sqrt(1 - min(1, max(0, similarity)) ** 2)
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                unit = np.frombuffer(b"".join(batch.column(2).to_pylist())).reshape(batch.num_rows, -1)
                home, visits = cells_of(unit, shared.value, margin)
                visits &= takes_guests(np.arange(len(shared.value)), home[:, None])
                row, cell = np.nonzero(visits)
                cells = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(visits.sum(axis=1))), pa.int32()), pa.array(cell, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(home, pa.int32()), cells, *batch.columns],
                                                 names=["home", "cells", "key", "copies", "unit"])

    placed = written(classes.select("key", "copies", "unit").mapInArrow(
        place, "home int, cells array<int>, key binary, copies bigint, unit binary"), "cells")
    # At most MAX_CELLS rows.
    sizes = placed.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / block_rows).cast("int").alias("row_parts"),
        F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("col_parts")).filter("row_parts > 0")
    own = lambda parts: F.pmod(F.xxhash64("key"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    as_rows = placed.withColumn("cell", F.col("home")).join(F.broadcast(sizes), "cell").select(
        "cell", own("row_parts").alias("x"), every("col_parts").alias("y"), F.lit(True).alias("is_row"), F.lit(False).alias("guest"), "key", "copies", "unit")
    as_cols = placed.withColumn("cell", F.explode("cells")).join(F.broadcast(sizes), "cell").select(
        "cell", every("row_parts").alias("x"), own("col_parts").alias("y"), F.lit(False).alias("is_row"),
        (F.col("home") != F.col("cell")).alias("guest"), "key", "copies", "unit")
    compared = written(as_rows.union(as_cols).groupBy("cell", "x", "y").applyInArrow(
        lambda group: _compare(group, similarity), "a binary, b binary, n_links bigint"), "compared")
    return ready.join(judge(classes, compared), "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group_id", "id").alias("group_id"))
