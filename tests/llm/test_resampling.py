"""The draw towards a target against a plain count of every run of words."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from conftest import data_dir
from quarry.llm import jobs
from quarry.llm.resampling import draw_like
from quarry.sources.catalog import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, target, percent=25, min_words=20):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in words + [" ".join(p) for p in zip(words, words[1:])]]

    found = {i: runs(text) for i, text in docs}
    s, t = Counter(b for _, own in found.values() for b in own), Counter(b for text in target for b in runs(text)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in s}
    rows = {}
    for i, (n_words, own) in found.items():
        weight = sum(gain[b] for b in own) // max(1, len(own))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words)
    able = sorted((-score, i) for i, (_, _, score, n) in rows.items() if n >= min_words)
    rank = {i: place for place, (_, i) in enumerate(able[:percent * len(able) // 100], 1)}
    return {(i, *row[:3], rank.get(i), row[3]) for i, row in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_draw_towards_the_benchmark(spark, scale):
    docs = [tuple(r) for r in read_table(spark, data_dir(scale), "documents", "doc_id", "text").collect()]
    target = [r[0] for r in read_table(spark, data_dir(scale), "benchmark", "text").collect()]
    rows = [tuple(r) for r in jobs.benchmark_like_sample(spark, data_dir(scale)).collect()]
    assert len(rows) == len(docs) and set(rows) == plain(docs, target)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " ,;"), (4, "One"), (5, "a b a b A"), (6, "É é x9 \x00 z" * 20_000), (7, "a b a b a"), (8, "word")]
    table = spark.createDataFrame([(*d, 0, "no") for d in docs], "doc_id long, text string, weight int, rank string")
    columns = ["id", "n_features", "weight", "score", "rank", "n_words"]
    for target in [["a b", None, ""], []]:
        wanted = spark.createDataFrame([(t,) for t in target], "text string")
        rows = draw_like(table, wanted, percent=50, min_words=1).select(columns).collect()
        assert {tuple(r) for r in rows} == plain(docs, target, 50, 1)
    assert draw_like(table.limit(0), wanted).collect() == []


def test_large_texts_that_reach_a_task_together(spark):
    docs = [(i, f"Word{i} x, Y{i % 3} " * 100_000) for i in range(8)]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    rows = draw_like(table, spark.createDataFrame([("x y1",)], "text string")).select("id", "n_features", "weight", "score", "rank", "n_words")
    assert {tuple(r) for r in rows.collect()} == plain(docs, ["x y1"])


def test_documents_like_the_target_come_first(spark):
    docs = spark.createDataFrame([(i, ("sun moon star " if i % 4 == 0 else "dust rust must ") * 20) for i in range(400)], "doc_id long, text string")
    drawn = draw_like(docs, spark.createDataFrame([("star sun moon sun moon star",)] * 50, "text string")).filter("rank IS NOT NULL")
    ids = [r["id"] for r in drawn.collect()]
    assert len(ids) == 100 and sum(i % 4 == 0 for i in ids) > 90
