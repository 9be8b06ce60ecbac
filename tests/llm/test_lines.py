"""Line removal against a plain in-memory version, on made-up rows."""

import collections
import random

import pytest

from quarry.llm.lines import drop_repeated_lines

WHITE = " \t\n\v\f\r"


def fold(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain(rows, min_chars=40, min_docs=5):
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(fold(line)) >= min_chars:
                holders[fold(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < min_chars or len(holders[fold(x)]) < min_docs
                or i == max(holders[fold(x)], key=lambda v: (v is not None, v or 0))]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    pool = ["shared line number %d " % i + "x" * rng.randint(10, 60) for i in range(30)]
    pool += ["É" * 39, "É" * 40, "é" * 40, "Z" * 40, "z" * 40, "", "short"]
    rows = [(i, "\n".join(rng.choice([" ", "", "\t\r"]) + rng.choice([str, str.upper])(rng.choice(pool))
                          + rng.choice(["", "\v"]) for _ in range(rng.randint(1, 9)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n"), (203, "y" * 300_000), (None, pool[0]), (7, pool[1])]
    return rows + rows[:4]


def test_matches_the_plain_version(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, N_LINES string").repartition(5)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "kept_text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.drop("text").collect()), key=str) == plain(rows)


def test_a_full_filter_changes_nothing(spark):
    rows = [(i, f"line {i % 900} of a small made-up set, long enough") for i in range(9_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    small = drop_repeated_lines(docs, filter_bits=1 << 19)
    assert sorted(map(tuple, small.drop("text").collect()), key=str) == plain(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(docs).collect() == []


def test_filter_size_is_checked(spark):
    with pytest.raises(ValueError):
        drop_repeated_lines(spark.createDataFrame([(1, "a")], "doc_id long, text string"), filter_bits=1000)
