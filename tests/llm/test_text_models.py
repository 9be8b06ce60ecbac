"""Language, toxicity, token counts and fingerprints on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import fingerprints, tokencounts
from quarry.llm.bpe import vocabulary_path
from quarry.llm.fingerprints import fingerprint_of, likeness
from quarry.llm.language import fit_language, with_language
from quarry.llm.toxicity import fit_toxicity, with_toxicity

ODD = [None, "", " 12 ?!\n", "x" * 200_000]


def sentences(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_language(spark):
    rng = random.Random(1)
    tongues = {"aa": ["ka", "ti", "mo", "re"], "bb": ["sch", "un", "er", "ge"], "cc": ["é", "eau", "li", "que"]}
    rows = [(i, sentences(rng, tongues[t], rng.randint(3, 80)), t) for i, t in enumerate(rng.choices(list(tongues), k=400))]
    rows += [(500, rows[0][1], None), *[(600 + i, t, None) for i, t in enumerate(ODD)]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, SCORE int").repartition(4)
    model = fit_language(docs.filter("doc_id % 3 > 0"))
    got = {r["doc_id"]: r for r in with_language(docs, model).collect()}
    held = [r for r in rows if r[2] and r[0] % 3 == 0]
    assert sum(got[i]["lang_pred"] == t for i, _, t in held) >= 0.95 * len(held)
    assert [(got[600 + i]["lang_pred"], got[600 + i]["score"]) for i in range(3)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[603]["lang_pred"] in tongues
    nothing = fit_language(docs.limit(0))
    assert {r["lang_pred"] for r in with_language(docs, nothing).collect()} == {"und"}


def test_copies_do_not_crowd_the_language_sample(spark, monkeypatch):
    from quarry.llm import language

    learnt = []
    monkeypatch.setattr(language, "ftrl", lambda docs, classes, n: learnt.extend(docs) or language.np.zeros((language.FEATURES, n)))
    rows = [(f"{a}{b} text", "aa") for a in "abcdefgh" for b in "abcde"] + [("the same", "aa")] * 3_000
    fit_language(spark.createDataFrame(rows, "text string, lang string"), sample_rows=100)
    assert len(learnt) == 41 - 41 // 5


def test_toxicity_sees_through_disguises(spark):
    rng = random.Random(2)
    common = [sentences(rng, ["the", "on", "ing", "re", "ion", "st"], 1) for _ in range(300)]
    bad = ["blockhead", "dimwit", "numskull"]  # stand-ins for worse words
    rows, labels = [], []
    for i in range(900):
        words, toxic = rng.choices(common, k=rng.randint(5, 40)), i % 6 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    hidden = ["bl0ckhe@d", "d i m w i t", "n.u.m.s.k.u.l.l", "DIMWIIIIT", "b l o c k h e a d"]
    hidden += ["ring/dimwit", "y o u d i m w i t", "thedimwiting", "d" + "i" * 60 + "mwit", "d" + "." * 60 + "imwit", "-".join("numskull" * 9)]
    hidden += ["ddiimmwwiitt", "d  i  m  w  i  t", "d\ni\nm\nw\ni\nt", "di mw it", "dímwít", "d1mwít"]
    rows += [(2_000 + i, f"the {w} ring") for i, w in enumerate(hidden)] + [(3_000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Score string").repartition(3)
    known = spark.createDataFrame([*labels, (3, None), (4, 7), labels[0]], "doc_id long, toxic int")
    model = fit_toxicity(docs, known.filter("doc_id % 4 <> 2 or toxic is null"))
    got = {r["doc_id"]: r["score"] for r in with_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.3) == bool(t) for i, t in labels if i % 4 == 2)
    assert all(got[2_000 + i] >= 0.3 for i in range(len(hidden)))
    assert all(0 <= got[3_000 + i] < 0.3 for i in range(len(ODD)))
    untaught = with_toxicity(docs, fit_toxicity(docs, known.limit(0))).collect()
    assert all(0 <= r["score"] <= 1 for r in untaught)


def test_toxic_words_in_text_without_spaces(spark):
    rng = random.Random(5)
    signs = [chr(0x4E00 + i) for i in range(300)]
    rows = [(i, "".join(rng.choices(signs[2:], k=30)), i % 5 == 0) for i in range(600)]  # made up, as is the bad word
    rows = [(i, t[:i % 29] + signs[0] + signs[1] + t[i % 29:] if bad else t, int(bad)) for i, t, bad in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id % 4 > 0").select("doc_id", "toxic"))
    got = with_toxicity(docs, model).filter("doc_id % 4 = 0").collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in got)


def best_split(word, pieces):
    """Every segmentation tried, by plain recursion."""
    if not word:
        return 0.0, 0
    options = [(best_split(word[n:], pieces), pieces[word[:n]]) for n in range(1, len(word) + 1) if word[:n] in pieces]
    size = len(word[0].encode())
    (score, tokens) = best_split(word[1:], pieces)
    return max([(s + p, t - 1) for (s, t), p in options] + [(score + 2 * min(pieces.values()) * size, tokens - size)])


def test_token_counts_are_those_of_the_best_split(spark):
    rng = random.Random(3)
    start = tokencounts.WORD_START
    pieces = {p: -rng.random() * 9 for p in [start, "a", "b", "ab", "ba", "aba", "bb", start + "a", start + "ab", "abab"]}
    words = {"".join(rng.choices("abé", weights=[5, 5, 1], k=rng.randint(1, 9))) for _ in range(200)}
    got = tokencounts.word_counts(words, pieces)
    assert got == {w: -best_split(start + w, pieces)[1] for w in words}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, "the cat\nthe cat"])], "doc_id long, text string")
    counts = [r[0] for r in docs.coalesce(1).select(tokencounts.token_count(spark, F.col("text"), vocabulary_path("piece_bpe_32k.model"))).collect()]
    assert counts[:2] == [0, 0] and counts[4] == 4 and counts[3] > 1_000


def test_fingerprints_follow_shared_text(spark, monkeypatch):
    rng = random.Random(4)
    a, b = (sentences(rng, ["ka", "ti", "mo", "re", "sch", "un"], 400) for _ in range(2))
    texts = [a, "xyz " + a, a[len(a) // 3:], a[:len(a) // 2] + b[:len(b) // 2], b, "a", "aa", "", "  " + a + "a" * 5_000]
    one = [fingerprints.fingerprints([t])[0] for t in texts]
    assert fingerprints.fingerprints(texts) == one
    monkeypatch.setattr(fingerprints, "TOGETHER", 10)
    assert fingerprints.fingerprints(texts) == one
    near = [likeness(one[0], f) for f in one]
    assert near[0] == 1 and near[1] > 0.9 and near[2] > 0.5 and near[3] > 0.2 and near[4] < 0.1 and near[8] > 0.85
    assert likeness("", "") == 1 and likeness("", one[0]) == 0 and one[5] != one[6]
    docs = spark.createDataFrame([(t,) for t in [None, "", a, a]], "text string").coalesce(1)
    assert [r[0] for r in docs.select(fingerprint_of(F.col("text"))).collect()] == ["", "", one[0], one[0]]
    assert docs.limit(0).select(fingerprint_of(F.col("text"))).collect() == []


@pytest.mark.parametrize("word,clean", [("1d10t", "idiot"), ("$tup1d", "stupid"), ("l.o.s.e.r", "loser")])
def test_restore(spark, word, clean):
    from quarry.llm.toxicity import character_model, restore

    text = "the idiot is a stupid loser and his idiotic loss was no riot " * 20
    model = character_model(spark.createDataFrame([(text,), (None,)], "text string")).tolist()
    assert restore(word, model) == clean
