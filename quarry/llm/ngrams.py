"""Near-duplicate documents: pairs whose sets of word n-grams are alike.

Equal texts become one class first, so copies cost one row each.  Every class gets
a MinHash signature in bands; classes that share a band meet in a shuffle on the
band's hash.  Band and row counts follow from the similarity and the recall asked
for.  A class then lives in one chunk of its largest band group, chunks that a band
connects are laid side by side, and inside such a pair every two classes are
compared on their full n-gram sets.  A pair of classes belongs to one pair of
chunks, so it counts once; only counts and one link per class leave the task.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.links import Groups, judge
from quarry.llm.tables import free_name, utf8, written

CHUNK_GRAMS = 1 << 20
# What a document costs in a chunk besides its n-grams; with CHUNK_GRAMS it bounds
# the documents of a chunk.
DOCUMENT_COST = 512
SIGNATURE = 64


def bands_for(similarity: float, recall: float, hashes: int = SIGNATURE) -> tuple[int, int]:
    """Bands and rows per band: the most rows (fewest false candidates) for which
    ``hashes`` values give pairs of ``similarity`` a chance of ``recall`` to meet."""
    best = None
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity ** rows)))
        if bands * rows <= hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding of this many hashes reaches the recall")
    return best


def _words(text: bytes) -> list[str]:
    return text.decode().lower().split()


def grams(words: list[str], size: int) -> np.ndarray:
    """The set of hashed word n-grams, sorted; a shorter text is one n-gram."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, h.size)
    if not size:
        return h
    out = np.zeros(h.size - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[i:h.size - size + 1 + i]
    out ^= out >> np.uint64(32)
    return np.unique(out * np.uint64(0xD6E8FEB86659FD93))


def _signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per document and band; documents without n-grams share theirs."""
    salts = np.random.default_rng(8).integers(1, 1 << 63, (bands * rows, 2), np.uint64) | np.uint64(1)
    padded = [s if s.size else np.zeros(1, np.uint64) for s in sets]
    flat, starts = np.concatenate(padded), np.cumsum([0, *map(len, padded[:-1])])
    out = np.zeros((len(sets), bands), np.uint64)
    for i, (flip, factor) in enumerate(salts):
        least = np.minimum.reduceat((flat ^ flip) * factor, starts)
        band = out[:, i // rows]
        band[:] = (band ^ (band >> np.uint64(31)) ^ least) * np.uint64(0x9E3779B97F4A7C15)
    return (out + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """Count the links between the classes of two chunks, or inside one."""
    own = np.array(group.column("here").to_pylist())
    order = np.argsort(~own, kind="stable")
    group = group.take(pa.array(order))
    keys = group.column("key")
    sets = [np.frombuffer(b, np.uint64) for b in group.column("grams").to_pylist()]
    sizes = np.array([s.size for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    copies = np.array(group.column("copies").to_pylist(), np.int64)
    groups, count = Groups(len(sets)), np.zeros(len(sets), np.int64)
    inside, n_own = own.all(), int(own.sum())
    marked = np.zeros(names.size, bool)
    for i in range(n_own):
        first = i + 1 if inside else n_own
        if first == len(sets):
            break
        mine = codes[starts[i]:starts[i] + sizes[i]]
        marked[mine] = True
        both = np.add.reduceat(marked[codes[starts[first]:]], starts[first:] - starts[first], dtype=np.int64)
        marked[mine] = False
        near = first + np.flatnonzero(both / (sizes[i] + sizes[first:] - both) >= similarity)
        count[i] += copies[near].sum()
        count[near] += copies[i]
        groups.join(i, near)
    found = np.flatnonzero(count)
    return pa.table({"a": keys.take(pa.array(found)), "b": keys.take(pa.array(groups.hub[found])),
                     "n_links": pa.array(count[found], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least
    ``similarity``.  One row per document:

    ``id``; ``class_id``, the least id with the same words; ``n_links``, the other
    documents that it is linked with, copies included; ``group_id``, the least id
    that links lead to.

    Words are separated by white space and compared without case.  A text of fewer
    than ``n`` words is one n-gram.  Texts without words, null ones too, are copies
    of each other.  Rows that share an id count as separate documents.  ``recall`` is
    the chance that a pair of just that similarity is compared; likelier above it.
    """
    bands, rows = bands_for(similarity, recall)
    id_type = docs.schema[id_col].dataType.simpleString()
    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def sign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            words = [_words(t) for t in utf8(batch.column(1))]
            sets = [grams(w, n) for w in words]
            keys = [hashlib.blake2b(" ".join(w).encode(), digest_size=16).digest() for w in words]
            signed = _signatures(sets, bands, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys), pa.array([s.size for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, signed.size + 1, bands), pa.int32()), pa.array(signed.ravel()))],
                names=["id", "key", "size", "bands"])

    signed = written(pairs.mapInArrow(sign, f"id {id_type}, key binary, size bigint, bands array<bigint>"), "signatures")
    classes = written(signed.groupBy("key").agg(
        F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"),
        F.max("bands").alias("bands")), "classes")

    # Band groups of two or more classes, and the chunk of each class.
    banded = classes.select("key", "size", F.explode("bands").alias("band"))
    groups = written(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "bands")
    members = written(banded.join(groups, "band").select("key", "size", "band", F.struct("n", "band").alias("home")), "members")
    # A class takes the largest band group among its own and its partners' own, so
    # that alike classes gather in one place though their bands differ.
    for _ in range(2):
        own = members.groupBy("key").agg(F.max("home").alias("home"))
        lead = members.select("key", "band").join(own, "key").groupBy("band").agg(F.max("home").alias("home"))
        members = written(members.drop("home").join(lead, "band"), "members")
    homes = written(members.groupBy("key").agg(F.max("home").alias("home"), F.max("size").alias("size")), "homes")
    parts = homes.groupBy("home").agg(F.ceil(F.sum(F.col("size") + DOCUMENT_COST) / CHUNK_GRAMS).alias("parts"))
    homes = written(homes.join(parts, "home").select(
        "key", F.xxhash64("home", F.pmod(F.xxhash64("key"), "parts")).alias("chunk")), "chunks")
    met = written(members.select("key", "band").join(homes, "key").select("band", "chunk").distinct(), "met")
    beside = (met.join(met.withColumnRenamed("chunk", "other"), "band").filter("chunk <= other")
              .select("chunk", "other").distinct())
    sides = beside.withColumn("side", F.explode(F.array_distinct(F.array("chunk", "other"))))
    visits = (sides.join(homes.withColumnRenamed("chunk", "side"), "side").join(classes.select("key", "class_id", "copies"), "key")
              .groupBy("key", "class_id", "copies")
              .agg(F.collect_list(F.struct("chunk", "other", (F.col("side") == F.col("chunk")).alias("here"))).alias("visits")))

    @F.arrow_udf("binary")
    def grams_of(texts: pa.Array) -> pa.Array:
        return pa.array([grams(_words(t), n).tobytes() for t in utf8(texts)], pa.binary())

    # The texts of the classes that met another one; any document of a class will do.
    chosen = signed.join(visits, "key").filter(F.col("id").eqNullSafe(F.col("class_id")))
    chosen = written(chosen.dropDuplicates(["key"]).select("id", "key", "copies", "visits"), "visits")
    # Their number follows the corpus, so they are never broadcast.
    found = (pairs.join(chosen.withColumnRenamed("id", "of").hint("merge"), F.col("id").eqNullSafe(F.col("of")))
             .select("key", "copies", "visits", grams_of("text").alias("grams"))
             .select("key", "copies", "grams", F.inline("visits")))
    compared = found.groupBy("chunk", "other").applyInArrow(
        lambda group: _compare(group, similarity), "a binary, b binary, n_links bigint")
    compared = written(compared, "compared")

    judged = judge(classes, compared)
    return signed.select("id", "key").join(judged, "key").select("id", "class_id", "n_links", "group_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of ``near_duplicates``: the one with the least id.
    Rows that share an id and a text count as one."""
    found = near_duplicates(docs, id_col, text_col, **options)
    name, text = free_name(docs, "near_id"), free_name(docs, "near_text")
    kept = found.filter(F.col("id").eqNullSafe(F.col("group_id"))).select(F.col("id").alias(name)).distinct()
    rows = docs.withColumn(text, F.xxhash64(F.col(text_col))).join(kept.hint("merge"), F.col(id_col).eqNullSafe(F.col(name)))
    return rows.dropDuplicates([name, text]).drop(name, text)
