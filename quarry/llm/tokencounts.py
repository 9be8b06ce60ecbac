"""Token counts under a unigram vocabulary.

The best segmentation of a word is a shortest path over its characters, and words that
start alike share the start of that path.  Sorted, the distinct words of a batch are a
depth-first walk through their trie: a stack holds the forward scores of the current
branch, so each shared prefix is scored once, and the count at a word's end is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def load_pieces(path: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces.  The file only ranks them.  Chances
    fall with the square root of the rank: more slowly than those of words, as most
    uses of an early piece end up inside a longer one."""
    model = SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    normal.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(r ** -0.5 for r in range(1, len(normal) + 1)))
    return {model.id_to_piece(i): -0.5 * math.log(rank) - total for rank, i in enumerate(normal, 1)}


def word_counts(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """Tokens in the likeliest segmentation of each distinct word; fewer on a tie.

    A character that no piece covers costs one token for each of its UTF-8 bytes.
    """
    longest = max(map(len, pieces), default=1)
    unknown = 2 * min(pieces.values(), default=-1.0)
    out: dict[str, int] = {}
    path, best = "", [(0.0, 0)]  # score and minus the tokens of every prefix of path
    for word in sorted(words):
        text = WORD_START + word
        shared, most = 0, min(len(path), len(text))
        while shared < most and path[shared] == text[shared]:
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(text) + 1):
            size = len(text[end - 1].encode("utf-8", "replace"))
            score, tokens = best[end - 1]
            top = (score + unknown * size, tokens - size)
            for start in range(max(0, end - longest), end):
                chance = pieces.get(text[start:end])
                if chance is not None:
                    score, tokens = best[start]
                    if (score + chance, tokens - 1) > top:
                        top = (score + chance, tokens - 1)
            best.append(top)
        path = text
        out[word] = -best[-1][1]
    return out


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Number of tokens of each whole text: the sum over its words, which white space
    separates.  Null and empty texts have none."""
    pieces = spark.sparkContext.broadcast(load_pieces(path))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        split = [(t or "").split() for t in texts.to_pylist()]
        counts = word_counts(set().union(*split), pieces.value)
        return pa.array([sum(map(counts.__getitem__, words)) for words in split], pa.int64())

    return count(text.cast("string"))
