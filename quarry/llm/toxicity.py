"""Toxicity of texts, also where words are disguised.

A disguised word is taken as a clean one sent through a noisy channel that swaps
letters for look-alikes, puts characters between them or repeats them.  The lattice of
letters that could have been meant is decoded by Viterbi search under a character
language model counted over the whole corpus.  The restored words are then scored by
how often labelled documents with words that start alike, or that hold the same letters
anywhere, are toxic; so a word also counts inside a longer one or without spaces around.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.language import _letters
from quarry.llm.tables import free_name, slices, with_results

# Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Costs of a swapped letter, a separator, a look-alike that stands for nothing and a
# repeated character.
SWAP, DROP, SKIP, REPEAT = -1.0, -0.5, -12.0, -2.0
SYMBOLS = 28
FEATURES = 1 << 22
PREFIXES = (4, 5, 6, 8)
# Lengths of the letter groups looked for at every place; the short ones only in scripts
# that put no spaces between words.
INSIDE, INSIDE_UNSPACED = (4, 5, 6), (2, 3)
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
PRIOR = 10.0
# Words whose letters are looked up at once.
TOGETHER = 1 << 14
# Words whose shares a task remembers, and bytes of text that it judges at once.
KNOWN_WORDS = 200_000
PART = 1 << 21
SAMPLE_ROWS = 50_000
EDGES = ".,;:*%&#\"'()[]{}<>?!$/\\-_=~`|+"
# A word cut into pieces of one or two characters.
SPACED = re.compile(r"(?<!\S)\S{1,2}(?:\s{1,3}\S{1,2}){2,}(?!\S)")
MARKS = re.compile("[\u0300-\u036f]+")
LETTERS = re.compile(r"[^\W\d_]+")
RUN = re.compile(r"(.)\1{3,}", re.S)


def symbols(text: str) -> np.ndarray:
    """0 for what is no letter, 1 to 26 for a to z, 27 for other letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    plain = codes - np.uint32(96)
    return np.where((plain >= 1) & (plain <= 26), plain, np.where(_letters()[codes], 27, 0)).astype(np.int64)


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of a symbol after two others, counted over all texts."""
    def count(batches):
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for at in range(0, len(text or ""), 1 << 20):
                    s = np.concatenate([[0, 0], symbols(text[at:at + (1 << 20)]), [0]])
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=total.size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], names=["gram", "n"])

    counts = np.full(SYMBOLS ** 3, 0.1)
    grams = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "gram int, n bigint")
    for gram, n in grams.groupBy("gram").agg(F.sum("n")).collect():  # at most SYMBOLS ** 3 rows
        counts[gram] += n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: list) -> str:
    """The likeliest clean word behind ``word`` (in lower case).

    States are the last two symbols sent; each keeps its best score and its letters, as
    a chain from the last to the first.  Of a longer run of one character three count.
    """
    states = {(0, 0): (0.0, None)}
    last = ""
    for c in RUN.sub(r"\1\1\1", word):
        sent = [(c, 0.0)] if c.isalpha() else [(x, SWAP) for x in LOOKALIKES.get(c, "")]
        dropped = REPEAT if c == last else None if c.isalpha() else SKIP if c in LOOKALIKES else DROP
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, letters) in states.items():
            options = [((b, s := _symbol(x)), score + cost + model[a][b][s], (letters, x)) for x, cost in sent]
            if dropped is not None:
                options.append(((a, b), score + dropped, letters))
            for state, total, text in options:
                if state not in after or total > after[state][0]:
                    after[state] = total, text
        states, last = after, c
    chain = max(((score + model[a][b][0], letters) for (a, b), (score, letters) in states.items()), key=lambda end: end[0])[1]
    found = []
    while chain:
        chain, letter = chain
        found.append(letter)
    return "".join(reversed(found))


@dataclass
class ToxicityModel:
    """``language``: the character model. ``toxic``, ``seen``: labelled documents by
    hashed letter group. ``base``: the toxic share. ``curve``: maps evidence to odds.
    ``known``: the shares of words that were judged before."""

    language: list
    toxic: np.ndarray
    seen: np.ndarray
    base: float = 0.5
    curve: tuple[float, float] = (0.0, 1.0)
    known: dict[str, float] = field(default_factory=dict)

    def shares(self, words: list[str], labels: tuple[int | None, ...] = (None,)) -> list[list[float]]:
        """The toxic share of the most toxic letter group of each word.  For a label
        instead of None, as if one document with that label had not been counted."""
        clean, features = word_features(words, self.language)
        top: list[list[float]] = [[] for _ in labels]
        for i in range(0, len(clean), TOGETHER):
            codes = lines(clean[i:i + TOGETHER])
            starts = np.append(0, np.flatnonzero(codes == 10)[:-1] + 1)
            groups = list(letter_groups(codes))
            for label, out in zip(labels, top):
                share = lambda hashes: np.minimum(*(
                    (self.toxic[at] - (label or 0) + PRIOR * self.base) / (self.seen[at] - (label is not None) + PRIOR) for at in buckets(hashes)))
                inner = np.zeros(codes.size)
                for place, hashes in groups:
                    inner[place] = np.maximum(inner[place], share(hashes))
                out += np.maximum(np.maximum.reduceat(inner, starts), share(features[i:i + TOGETHER]).max(axis=1)).tolist()
        return top

    def evidence(self, texts: list[str], labels: list[int] | None = None) -> list[float]:
        """For each text, the log-odds of its most toxic word.  With the labels of
        documents that were counted, each is judged as if it had not been."""
        words = [distinct_words(t) for t in texts]
        names = set().union(*words)
        if labels:
            kinds = tuple({*labels})
            known = {kind: dict(zip(names, found)) for kind, found in zip(kinds, self.shares([*names], kinds))}
            tables = [known[label] for label in labels]
        else:
            # Texts come a few at a time and share most of their words.
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            new = [w for w in names if w not in self.known]
            self.known.update(zip(new, self.shares(new)[0]))
            tables = [self.known] * len(texts)
        top = np.array([max(map(table.__getitem__, own), default=0) for table, own in zip(tables, words)])
        top = np.clip(top, self.base, 1 - 1e-6)
        return np.log(top / (1 - top)).tolist()

    def scores(self, texts: list[str]) -> list[float]:
        constant, slope = self.curve
        evidence = np.array(self.evidence(texts))
        return (1 / (1 + np.exp(-np.clip(constant + slope * evidence, -30, 30)))).tolist()


def distinct_words(text: str, accents_off: bool = True) -> set[str]:
    """The words of a text in lower case, the runs of letters in them, and the words
    written with spaces inside; with ``accents_off`` also the words without accents."""
    text = text.lower()
    words = {*text.split()}
    if accents_off and not text.isascii():
        text = MARKS.sub("", unicodedata.normalize("NFKD", text))
        words.update(text.split())
    return {*words, *LETTERS.findall(" ".join([w for w in words if not w.isalpha()])), *("".join(m[0].split()) for m in SPACED.finditer(text))}


def buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places where each hash is counted: a rare word may share one of them with a
    toxic word, but hardly both."""
    return tuple(((hashes >> np.uint64(shift)) & np.uint64(FEATURES - 1)).astype(np.int64) for shift in (0, 40))


def lines(words: list[str]) -> np.ndarray:
    """The characters of the words as numbers, with a line feed after each word."""
    return np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "replace"), np.uint32)


def letter_groups(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``lines`` where a group of letters starts, and the hashes of the groups;
    one pair for each length."""
    unspaced = np.zeros(codes.size, bool)
    if codes.max(initial=0) >= UNSPACED[0][0]:
        for first, last in UNSPACED:
            unspaced |= (codes >= first) & (codes <= last)
    lengths = {*INSIDE, *(INSIDE_UNSPACED if unspaced.any() else ())}
    within = codes != 10
    inside, group = within, np.ones(codes.size, np.uint64)
    for n in range(1, min(INSIDE[-1], codes.size) + 1):
        if n > 1:
            group, inside = group[:-1], inside[:-1] & within[n - 1:]
        group = (group + codes[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        group ^= group >> np.uint64(29)
        if n in lengths:
            place = np.flatnonzero(inside if n in INSIDE else inside & unspaced[:inside.size])
            yield place, group[place]


def word_features(names: list[str], language: list) -> tuple[list[str], np.ndarray]:
    """What each word reads once disguises are removed, and the hashes of the starts and
    of the whole of that."""
    front = EDGES.translate(str.maketrans("", "", "".join(LOOKALIKES)))
    clean = [w.rstrip(EDGES).lstrip(front) for w in names]
    # Words where a letter comes three times in a row, or three letters come twice each.
    codes = np.frombuffer("\n".join(clean).encode("utf-32-le", "replace"), np.uint32)
    twice = np.append(codes[1:] == codes[:-1], np.zeros(5, bool))
    stretched = np.flatnonzero((twice[:-4] & twice[1:-3]) | (twice[:-4] & twice[2:-2] & twice[4:]))
    odd = {*np.searchsorted(np.flatnonzero(codes == 10), stretched).tolist()}
    for i, word in enumerate(clean):
        if i in odd or not word.isalpha() and LETTERS.search(word):
            clean[i] = restore(word, language)
    whole = np.fromiter(map(xxhash.xxh3_64_intdigest, clean), np.uint64, len(clean))
    letters = np.array(clean or [""], f"U{PREFIXES[-1]}").view(np.uint32).reshape(-1, PREFIXES[-1])[:len(clean)]
    out, start = [whole], np.zeros(len(clean), np.uint64)
    for n in range(1, PREFIXES[-1] + 1):
        start = (start + letters[:, n - 1]) * np.uint64(0x9E3779B97F4A7C15)
        start ^= start >> np.uint64(29)
        if n in PREFIXES:  # a shorter word has no such start
            out.append(np.where(letters[:, n - 1] > 0, start, whole))
    return clean, np.stack(out, axis=1)


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, ...]:
    """Logistic regression by Newton's method; the first weight is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 or 0; other labels are ignored.

    The character model covers all of ``docs``.  Of the labels a repeatable sample of
    about ``sample_rows`` at most is used, so it can be sent to every task.
    """
    sc = docs.sparkSession.sparkContext
    language = character_model(docs, text_col).tolist()
    labels = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("of")).agg(F.max(label_col).cast("int").alias("label"))
    share = sample_rows / max(1, labels.count())
    labels = labels.filter(F.pmod(F.xxhash64("of"), F.lit(1 << 30)) < share * (1 << 30))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(labels), F.col("id") == F.col("of")).select("text", "label")
    letters = sc.broadcast(language)

    def count(batches):
        total = np.zeros((2, FEATURES), np.int32)
        n = np.zeros(2, np.int32)
        for batch in slices(batches, 0, PART):
            texts, labels = (c.to_pylist() for c in batch.columns)
            words = [distinct_words(t or "", accents_off=False) for t in texts]
            names = list(set().union(*words))
            clean, features = word_features(names, letters.value)
            row = {w: i for i, w in enumerate(names)}
            for own, label in zip(words, labels):
                rows = [row[w] for w in own]
                groups = [hashes for _, hashes in letter_groups(lines([clean[i] for i in rows]))]
                # What comes twice in a document is counted once.
                total[label, np.concatenate(buckets(np.concatenate([features[rows].ravel(), *groups])))] += 1
                n[label] += 1
        at = np.flatnonzero(total.any(axis=0))
        columns = [np.append(at, -1).astype(np.int32), *(np.append(t[at], k).astype(np.int64) for t, k in zip(total, n))]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["feature", "clean", "toxic"])

    found = known.mapInArrow(count, "feature int, clean bigint, toxic bigint").groupBy("feature").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    at, clean, toxic = (c.to_numpy() for c in found.columns)  # at most FEATURES + 1 rows
    sums = np.zeros((2, FEATURES + 1), np.float32)
    sums[0, at], sums[1, at] = clean, toxic
    n_clean, n_toxic = sums[:, -1]
    model = ToxicityModel(language, sums[1, :-1], sums.sum(axis=0)[:-1], float((n_toxic + 0.5) / (n_clean + n_toxic + 1)))
    counted = sc.broadcast(model)

    def judge(batches):
        for batch in slices(batches, 0, PART):
            texts, labels = (c.to_pylist() for c in batch.columns)
            found = counted.value.evidence([t or "" for t in texts], labels)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], names=["evidence", "label"])

    rows = np.array([tuple(r) for r in known.mapInArrow(judge, "evidence double, label int").collect()], float).reshape(-1, 2)
    if len(rows):
        model.curve = fit_curve(rows[:, :1], rows[:, 1])
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the chance that a text is toxic.  An input column of this name is
    replaced.  Null and empty texts get the score of a text without toxic words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array([x for part in slices([rows], 0, PART) for x in shared.value.scores([t or "" for t in part.column(0).to_pylist()])], pa.float64())

    name = free_name(docs, "toxicity")
    return with_results(docs.withColumn(name, score(F.col(text_col).cast("string"))), {"score": F.col(name)}).drop(name)
