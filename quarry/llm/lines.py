"""Removal of lines that repeat across documents.

Two Bloom filters per task record which line keys were seen once and which
twice.  The filters of all tasks are merged block by block in a shuffle, and the
merged "twice" filter, whose size is a fixed parameter, goes to every task.  Only
lines that it holds are suspected repeats: these alone travel, as 16-byte
digests, to be counted exactly and to choose the document that keeps them.  A
fuller filter sends more lines to the exact count and never changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import batches_of, free_name, utf8, with_results, written

FILTER_BITS = 1 << 27
BLOCK_BYTES = 1 << 16
PROBES = 3


class RepeatFilter:
    """A pair of Bloom filters: keys seen at least once, and at least twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        keys, counts = np.unique(hashes, return_counts=True)
        again = (counts > 1) | holds(self.once, keys)
        _set(self.once, keys)
        _set(self.twice, keys[again])


def _probes(bits: int, hashes: np.ndarray) -> Iterator[np.ndarray]:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (hashes + np.uint64(i) * step) & np.uint64(bits - 1)


def _set(block: np.ndarray, hashes: np.ndarray) -> None:
    for at in _probes(block.size * 8, hashes):
        np.bitwise_or.at(block, at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))


def holds(block: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each hash; never false for one that was added."""
    found = np.ones(hashes.size, bool)
    for at in _probes(block.size * 8, hashes):
        found &= (block[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """One key per line: white space off both ends, A-Z in lower case.  ``None``
    where the key has fewer than ``min_chars`` code points."""
    keys = [line.strip().lower() for line in text.split(b"\n")]
    return [k if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars) else None for k in keys]


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _hashes(texts: list[bytes], min_chars: int) -> tuple[list[list[bytes]], np.ndarray]:
    keys = [list({k for k in line_keys(t, min_chars) if k is not None}) for t in texts]
    return keys, np.array([xxhash.xxh3_64_intdigest(k) for own in keys for k in own], np.uint64)


def _twice_seen(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The merged "twice" filter over the one column of ``texts``."""
    schema = pa.schema([("block", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])

    def build(batches):
        seen = RepeatFilter(bits)
        for batch in batches:
            seen.add(_hashes(utf8(batch.column(0)), min_chars)[1])
        once, twice = seen.once.reshape(-1, BLOCK_BYTES), seen.twice.reshape(-1, BLOCK_BYTES)
        yield from batches_of(((int(i), once[i].tobytes(), twice[i].tobytes()) for i in np.flatnonzero(once.any(axis=1))),
                              schema, 64)

    def merge(batches):
        blocks: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for i, once, twice in zip(*[c.to_pylist() for c in batch.columns]):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                have = blocks.setdefault(i, [np.zeros(BLOCK_BYTES, np.uint8), np.zeros(BLOCK_BYTES, np.uint8)])
                have[1] |= twice | (have[0] & once)
                have[0] |= once
        yield from batches_of(((i, b"", twice.tobytes()) for i, (_, twice) in blocks.items()), schema, 64)

    sql = "block int, once binary, twice binary"
    merged = texts.mapInArrow(build, sql).repartition("block").mapInArrow(merge, sql)
    twice = np.zeros((bits // 8 // BLOCK_BYTES, BLOCK_BYTES), np.uint8)
    for row in merged.select("block", "twice").toLocalIterator():
        twice[row["block"]] = np.frombuffer(row["twice"], np.uint8)
    return twice.reshape(-1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_docs: int = 5, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_docs`` documents, except in
    the document with the largest id that holds it.

    Adds ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``; input
    columns of these names are replaced.  A null or empty text is one empty line
    and stays empty.  Rows that share an id count as one document and lose the
    same lines; null ids count as one document below all others.  Lines of fewer
    than ``min_chars`` code points always stay.  ``filter_bits`` bounds what each
    task and the driver hold: an eighth of it in bytes per filter.
    """
    if filter_bits < 8 * BLOCK_BYTES or filter_bits & (filter_bits - 1):
        raise ValueError(f"filter_bits must be a power of two of at least {8 * BLOCK_BYTES}")
    spark = docs.sparkSession
    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    twice = spark.sparkContext.broadcast(_twice_seen(pairs.select("text"), min_chars, filter_bits))
    id_type = docs.schema[id_col].dataType.simpleString()

    def suspects(batches):
        for batch in batches:
            keys, hashes = _hashes(utf8(batch.column(1)), min_chars)
            found = np.flatnonzero(holds(twice.value, hashes))
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = [k for own in keys for k in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[found])), pa.array([_digest(flat[i]) for i in found], pa.binary())],
                names=["id", "line"])

    # A line that most documents hold is matched in slices of its documents; it has a
    # keeper row only for slices that occur, so there are never more than occurrences.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    suspected = written(pairs.mapInArrow(suspects, f"id {id_type}, line binary"), "repeated-lines").withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
    repeated = (suspected.distinct().groupBy("line")
                .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"), F.collect_set("slice").alias("held"))
                .filter(F.col("n") >= min_docs).select("line", "keeper", F.explode("held").alias("slice")))
    drops = (suspected.join(repeated, ["line", "slice"]).filter(~F.col("id").eqNullSafe(F.col("keeper")))
             .groupBy("id").agg(F.collect_set("line").alias("lines")))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def keep(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out, n_lines, n_dropped = [], [], []
        for text, gone in zip(utf8(texts), lines.to_pylist()):
            parts = text.split(b"\n")
            n_lines.append(len(parts))
            if gone:
                gone = set(gone)
                keys = line_keys(text, min_chars)
                parts = [p for p, k in zip(parts, keys) if k is None or _digest(k) not in gone]
            n_dropped.append(n_lines[-1] - len(parts))
            out.append(b"\n".join(parts))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            names=["text", "n_lines", "n_dropped"])

    key, lines, kept = free_name(docs, "line_doc"), free_name(docs, "lines_gone"), free_name(docs, "lines_kept")
    drops = drops.select(F.col("id").alias(key), F.col("lines").alias(lines))
    joined = docs.join(drops, docs[id_col].eqNullSafe(drops[key]), "left")
    judged = joined.withColumn(kept, keep(F.col(text_col).cast("string"), F.col(lines))).drop(key, lines)
    return with_results(judged, {"kept_text": F.col(kept)["text"], "n_lines": F.col(kept)["n_lines"],
                                 "n_dropped": F.col(kept)["n_dropped"]}).drop(kept)
