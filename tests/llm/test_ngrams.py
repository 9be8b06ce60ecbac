"""Near-duplicate links against all pairs compared, on made-up texts."""

import random

import pytest

from quarry.llm import ngrams
from quarry.llm.links import connected


def shingles(text):
    words = (text or "").lower().split()
    n = min(5, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else frozenset([()])


def plain(rows, similarity=0.8):
    sets = [shingles(t) for _, t in rows]
    words = [(t or "").lower().split() for _, t in rows]
    near = [[j for j, b in enumerate(sets) if j != i and len(a & b) / len(a | b) >= similarity] for i, a in enumerate(sets)]
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            least = min([group[i], *(group[j] for j in others)])
            changed |= least != group[i]
            group[i] = least
    return sorted((r[0], min(q[0] for q, v in zip(rows, words) if v == w), len(o), g)
                  for r, w, o, g in zip(rows, words, near, group))


def made_up_rows():
    rng = random.Random(9)
    rows = []
    for _ in range(25):
        base = [f"w{rng.randrange(5_000)}" for _ in range(rng.choice([3, 6, 60, 400]))]
        for _ in range(rng.choice([1, 2, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(99)
            rows.append(rng.choice([" ", "\n"]).join(copy))
    rows += ["", None, " \n", "One two", "one TWO", "x " * 50_000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("chunk", [1 << 20, 9_000])
def test_matches_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(ngrams, "CHUNK_GRAMS", chunk)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, key long").repartition(4)
    got = ngrams.near_duplicates(docs, recall=0.99999 if chunk > 1 << 19 else 0.999)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngrams.near_duplicates(none).collect() == []
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "z")]
    got = ngrams.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 2, 1), (1, 1, 2, 1), (2, 2, 0, 2), (None, 1, 2, 1)]


def test_band_counts_follow_the_recall():
    for similarity, recall in ((0.8, 0.99), (0.8, 0.999), (0.5, 0.95)):
        bands, rows = ngrams.bands_for(similarity, recall)
        assert bands * rows <= ngrams.SIGNATURE and 1 - (1 - similarity ** rows) ** bands >= recall


def test_connected_groups_of_every_shape(spark):
    path = [(i, i + 1) for i in range(100, 400)]
    star = [(1_000, i) for i in range(1_001, 1_400)]
    links = spark.createDataFrame([*path, *star, (5, 5), (7, 8), (8, 7)], "a long, b long")
    groups = {}
    for r in connected(links).collect():
        groups.setdefault(r["root"], set()).add(r["item"])
    assert sorted(map(sorted, groups.values())) == [[7, 8], list(range(100, 401)), list(range(1_000, 1_400))]
