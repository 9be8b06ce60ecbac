"""Links between vectors against all cosines, on made-up vectors."""

import numpy as np
import pytest

from quarry.llm import vectors


def plain(rows, similarity=0.9):
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or [0]], float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else np.full(v.size, np.nan)

    units = [np.append(u, np.zeros(32 - u.size)) for u in map(unit, (v for _, v in rows))]
    near = np.nan_to_num(np.array(units) @ np.array(units).T, nan=-1) >= similarity
    np.fill_diagonal(near, False)
    ids = np.array([i for i, _ in rows])
    group = ids.copy()
    while True:
        new = np.array([min([g, *group[m]]) for g, m in zip(group, near)])
        if (new == group).all():
            return sorted(zip(ids.tolist(), near.sum(axis=1).tolist(), group.tolist()))
        group = new


def made_up_rows(rng):
    base = rng.normal(size=(300, 32))
    rows = [b + rng.normal(size=32) * rng.choice([0.05, 0.3]) for b in base for _ in range(rng.integers(1, 5))]
    rows += [rows[0] * 2] * 40 + [base[1] + rng.normal(size=32) * 0.2 for _ in range(200)]
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1.0], [2.0, 0.1], None]
    return list(enumerate([list(map(float, r)) for r in rows] + odd))


@pytest.mark.parametrize("cell_rows,block_rows", [(8_192, 4_096), (8_192, 150), (100, 4_096), (100, 60)])
def test_matches_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rows = made_up_rows(np.random.default_rng(2))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cell string")
    assert sorted(map(tuple, vectors.near_vectors(df).collect())) == plain(rows)


def test_partners_that_differ_in_few_directions_meet_across_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 100)
    rng = np.random.default_rng(3)
    flat = np.zeros((800, 32))
    flat[:, :3] = rng.normal(size=(800, 3))
    rows = list(enumerate(flat.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vectors.near_vectors(df).collect())) == plain(rows)


def test_vectors_are_sent_to_few_blocks(spark, monkeypatch):
    rows = np.random.default_rng(5).normal(size=(3_000, 32))
    compared, sent = vectors._compare, spark.sparkContext.accumulator(0)

    def count(group, similarity):
        sent.add(len(group))
        return compared(group, similarity)

    monkeypatch.setattr(vectors, "_compare", count)
    monkeypatch.setattr(vectors, "CELL_ROWS", 30)
    df = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    assert vectors.near_vectors(df).count() == 3_000
    assert 0 < sent.value < 8 * 3_000


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    nulls = spark.createDataFrame([(1, None), (2, None)], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vectors.near_vectors(nulls).collect())) == [(1, 0, 1), (2, 0, 2)]
