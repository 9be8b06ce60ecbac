"""Draw the documents whose words look most like those of a target.

Each text becomes the counts of its one- and two-word runs, hashed into buckets.  A
bucket's gain is how much more of the target falls into it than of the corpus, on a log
scale.  A document's weight is its mean gain; random noise of the right shape turns the
highest weights into a draw without replacement in proportion to their exponentials.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import slices, written
from quarry.operators.ordering import with_position

# What stands between words once A-Z are lower-cased: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAIN_UNIT = 1000


def hashed_runs(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and for every run of one or two of its words the
    row of the text and the bucket of the run."""
    # Lower-cased first: Arrow misreads a slice that was cast before.
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    pieces = pc.split_pattern_regex(lowered.cast(pa.large_string()), BETWEEN_WORDS)
    flat = pc.list_flatten(pieces)
    is_word = pc.not_equal(flat, "")
    row = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    coded = flat.filter(is_word).dictionary_encode()
    words = coded.dictionary.cast(pa.large_binary()).to_pylist()
    at = coded.indices.to_numpy().astype(np.int64)

    single = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    together = row[1:] == row[:-1]
    pairs, which = np.unique(at[:-1][together] * len(words) + at[1:][together], return_inverse=True)
    # The hash of "a b" goes on from the hash of "a ".
    started = [zlib.crc32(b" ", c) for c in single.tolist()]
    first, second = (x.tolist() for x in np.divmod(pairs, max(1, len(words))))
    double = np.fromiter((zlib.crc32(words[b], started[a]) for a, b in zip(first, second)), np.int64, len(pairs))
    buckets = np.concatenate([single.take(at), double.take(which)]) % n_buckets
    return np.bincount(row, minlength=len(texts)), np.concatenate([row, row[1:][together]]), buckets


def bucket_counts(docs: DataFrame, text_col: str, n_buckets: int) -> list[int]:
    """Runs in each bucket over all texts."""
    def count(batches):
        total = np.zeros(n_buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(hashed_runs(batch.column(0), n_buckets)[2], minlength=n_buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], names=["bucket", "n"])

    counts = [0] * n_buckets
    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket int, n bigint")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """For each bucket, the log of its share of the target over its share of the corpus,
    in thousandths; each bucket counts one run more than it holds."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(GAIN_UNIT * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)], np.int64)


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, n_buckets: int = 10_000, seed: int = 7,
              id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words or more, likelier
    the more their words look like ``target``'s.  One row per document:

    ``id``; ``n_words``; ``n_features``, its runs of one and two words; ``weight``, their mean
    gain; ``score``, the weight plus noise that depends on ``seed`` and the id; ``rank``, from
    1 for the highest score, or null if the document isn't drawn.

    Null texts have no words and weigh 0.  Ties go to the smaller id.  An empty target
    counts as one that is spread evenly over the buckets.
    """
    gain = gains(bucket_counts(docs, text_col, n_buckets), bucket_counts(target, target_text_col, n_buckets))
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def weigh(batches):
        for batch in slices(batches, 1):
            n_words, row, buckets = hashed_runs(batch.column(1), n_buckets)
            n = np.bincount(row, minlength=batch.num_rows)
            total = np.bincount(row, gain.take(buckets), batch.num_rows).astype(np.int64)  # exact below 2 ** 53
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                                             names=["id", "n_words", "n_features", "weight"])

    weighed = given.mapInArrow(weigh, f"id {given.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = written(weighed.withColumn("score", F.col("weight") + F.floor(-F.lit(float(GAIN_UNIT)) * F.log(-F.log(uniform)))), "weights")

    able = F.col("n_words") >= min_words
    n_drawn = scored.filter(able).count() * percent // 100
    placed = with_position(scored.filter(able), [("score", False), "id"], "place")
    rank = F.when(F.col("place") < n_drawn, F.col("place") + 1)
    return placed.withColumn("rank", rank).drop("place").unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))
