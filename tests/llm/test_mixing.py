"""Mixing against targets worked out in plain Python, on made-up rows."""

import collections
import random
import re

from quarry.llm.mixing import mix


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if repeats * sizes[s] <= weight[s] * level}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        for s in full:
            out[s] = repeats * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    rows = [(i, " \x0b".join(["w\xa0v"] * rng.randrange(60)), rng.choice(["b", "a", "é", "", None] + ["hot"] * 5), "x") for i in range(4_000)]
    rows += [(5_000, None, "a", "x"), (5_001, "one  two\n", "a", "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, TARGET string").repartition(5)
    got = mix(docs).collect()
    again = mix(docs.repartition(3)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in got) == sorted((r["doc_id"], r["taken"]) for r in again)
    sizes, taken, size_of = collections.Counter(), collections.Counter(), {}
    for i, text, source, _ in rows:
        size_of[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += size_of[i]
    want = plain_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r["size"] == size_of[r["doc_id"]] and r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - want[r["source"]]) < 1e-6 and r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)


def test_sources_alternate_in_the_order_of_finish_times(spark):
    from corpus_pipeline import mix_sources

    docs = spark.createDataFrame([(i, "w " * 5, "abc"[i // 400]) for i in range(1_200)], "doc_id long, text string, source string")
    got = [r["source"] for r in mix_sources(spark, docs, "").collect()]
    whole = collections.Counter(got)
    for at in range(0, len(got) - 200, 200):
        part = collections.Counter(got[at:at + 200])
        assert all(abs(part[s] - 200 * whole[s] / len(got)) <= 4 for s in whole)


def test_empty_tables_and_texts(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
    got = mix(spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")).collect()
    assert [r["taken"] for r in got] == [0, 0]
