"""The divergence audit against a plain count of every term in every source."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_dir
from quarry.llm import jobs
from quarry.llm.divergence import joint_prices, source_divergence
from quarry.sources.catalog import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, min_docs=10, top=10):
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang, n_docs in held.items():
        terms = [t for t, n in n_docs.items() if n >= min_docs]
        groups = {s: u for (of, s), u in uses.items() if of == lang}
        whole = sum(groups.values(), Counter())

        def chances(counts):
            size = sum(counts[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // size for t in terms}

        p, q = {s: chances(u) for s, u in groups.items()}, chances(whole)
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            parts = {"pair": [(-sum(apart(p[s][t], p[o][t]) for t in terms), o.encode(), o) for o in groups if o != s],
                     "term": sorted((-apart(p[s][t], q[t]), t.encode(), t) for t in terms if groups[s][t] and p[s][t] > q[t])[:top]}
            out |= {(lang, s, part, item, -value, rank) for part, found in parts.items() for rank, (value, _, item) in enumerate(sorted(found), 1)}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_sources(spark, scale):
    docs = read_table(spark, data_dir(scale), "documents", "text", "lang", "source").collect()
    rows = [tuple(r) for r in jobs.source_audit(spark, data_dir(scale)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(docs)


def test_odd_rows(spark):
    docs = [("Ab ab É1é", "x", "a"), ("ab é", "x", None), ("", "x", "b"), (None, "x", "b"), ("AB" + " c" * 50_000, "x", "A"),
            ("only", None, "a"), ("once", "", "b"), (None, None, None), ("alone", "y", "a")] + [("ab é", "x", "a")] * 3
    table = spark.createDataFrame([(*d, 1, "no") for d in docs], "text string, lang string, source string, term int, n string")
    assert {tuple(r) for r in source_divergence(table, min_docs=2, top_terms=1).collect()} == plain(docs, 2, 1)
    assert source_divergence(table.limit(0)).collect() == []


def test_joint_tables_price_every_pair():
    counts = np.random.default_rng(3).poisson(3, (300, 5)) ** 2
    counts[7, 2] = 10 ** 12
    sizes = [int(c) for c in counts.sum(axis=0)]
    p = [[1 + 1_000_000_000 * (n + 2) // (size + 600) for n in counts[:, g].tolist()] for g, size in enumerate(sizes)]
    want = [[sum((a - b) ** 2 // (a + b) for a, b in zip(p[g], p[h])) if g < h else 0 for h in range(5)] for g in range(5)]
    assert joint_prices(counts, sizes, 300).tolist() == want
