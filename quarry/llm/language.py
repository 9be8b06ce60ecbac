"""Language of a text by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The weights are trained one
document at a time with follow-the-regularised-leader, whose elastic-net penalties
leave most of them at zero; a temperature fitted on documents kept aside then makes
the scores honest.  Document frequencies cover all documents that may be learnt from;
the model itself is fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import free_name, with_results

FEATURES = 1 << 16
ORDERS = 3
SAMPLE_ROWS = 4_000
CHUNK_CHARS = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed character n-grams of a whole text, a part at a time; what is no letter
    counts as a space.  Nothing comes for a text without letters."""
    for at in range(0, len(text), CHUNK_CHARS):
        codes = np.frombuffer(text[max(0, at - ORDERS + 1):at + CHUNK_CHARS].lower().encode("utf-32-le", "replace"), np.uint32)
        letters = _letters()[codes]
        if letters.any():
            codes = np.where(letters, codes, np.uint32(32))
            h = np.zeros(codes.size, np.uint32)
            for n in range(ORDERS):
                h = (h[:codes.size - n] + codes[n:]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
                yield h & np.uint32(FEATURES - 1)
                h = h[:-1]
                if not h.size:
                    break


def ftrl(docs: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, rate: float = 1.0,
         l1: float = 1e-3, l2: float = 1e-3, epochs: int = 4) -> np.ndarray:
    """Weights (feature, class) after ``epochs`` passes over sparse documents."""
    z, squares = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(at):
        w = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0, w / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(epochs):
        for (at, x), label in zip(docs, classes):
            w = weights(at)
            slope = softmax(x @ w)
            slope[label] -= 1
            g = x[:, None] * slope
            z[at] += g - (np.sqrt(squares[at] + g * g) - np.sqrt(squares[at])) / rate * w
            squares[at] += g * g
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table``: what one n-gram adds to the score of each class."""

    names: list[str]
    table: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` without letters."""
        total, n = 0.0, 0
        for ids in ngrams(text or ""):
            total, n = total + self.table[ids].sum(axis=0, dtype=np.float64), n + ids.size
        if not n or not self.names:
            return "und", 0.0
        odds = softmax(total / n / self.temperature)
        return self.names[int(odds.argmax())], float(odds.max())


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a language and a text.

    At most about ``sample_rows`` documents, the same number of each language where
    there are enough, go to the driver as sparse counts, equal texts of a language once;
    document frequencies come from all rows.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    texts = rows.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count(F.lit(1)).alias("copies"))
    found = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("rows")).collect()
    sizes, n_rows = {r["lang"]: r["texts"] for r in found}, sum(r["rows"] for r in found)
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((FEATURES, 1)))
    share = F.create_map(*[F.lit(v) for name in names for v in (name, sample_rows / len(names) / sizes[name])])

    def frequencies(batches):
        found = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen = np.zeros(FEATURES, bool)
                for ids in ngrams(text):
                    seen[ids] = True
                found += seen
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(found[at])], names=["feature", "n"])

    idf = np.full(FEATURES, np.log(1 + n_rows) + 1)
    for feature, n in rows.select("text").mapInArrow(frequencies, "feature int, n bigint").groupBy("feature").agg(F.sum("n")).collect():
        idf[feature] -= np.log(1 + n)

    @F.arrow_udf("struct<at: binary, n: binary>")
    def counts(texts: pa.Array) -> pa.Array:
        at, n = [], []
        for text in texts.to_pylist():
            ids, each = np.unique(np.concatenate([np.zeros(0, np.uint32), *ngrams(text)]), return_counts=True)
            at.append(ids.astype(np.uint16).tobytes())
            n.append((each / max(1, each.sum())).astype(np.float32).tobytes())
        return pa.StructArray.from_arrays([pa.array(at, pa.binary()), pa.array(n, pa.binary())], names=["at", "n"])

    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.filter(draw < share[F.col("lang")]).distinct().withColumn("counts", counts("text")).select("lang", "counts.*").collect()
    sample = [s for s in sample if s["at"]]
    sample = [sample[i] for i in np.random.default_rng(0).permutation(len(sample))]
    data = [(at := np.frombuffer(s["at"], np.uint16).astype(np.int64), 100 * np.frombuffer(s["n"], np.float32) * idf[at]) for s in sample]
    labels = np.array([names.index(s["lang"]) for s in sample], int)
    aside = len(data) // 5
    weights = ftrl(data[aside:], labels[aside:], len(names))
    model = LanguageModel(names, (100 * idf[:, None] * weights).astype(np.float32))
    if aside:
        scores = np.array([x @ weights[at] for at, x in data[:aside]])
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(aside), labels[:aside]] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.1, 20, 60), key=loss)
    return model


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``; input columns of these names
    are replaced.  Texts that are null or have no letter get ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])

    name = free_name(docs, "language")
    judged = docs.withColumn(name, predict(F.col(text_col).cast("string")))
    return with_results(judged, {"lang_pred": F.col(name)["lang"], "score": F.col(name)["score"]}).drop(name)


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds
