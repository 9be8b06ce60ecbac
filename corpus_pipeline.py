"""Prepare a corpus for training: drop toxic documents, then lines and documents that
repeat, mix the sources to their weights, and encode what is left.

Each stage takes (session, documents, folder of tables) and returns a DataFrame.  Its
result is written as Parquet, and the next stage reads that.

Documents need ``doc_id``, ``text`` and ``source``; other columns, whatever their names,
pass through unchanged.  A null text counts as an empty one, which is clean, has one empty
line and no tokens.  A null source is a source of its own.  No rows in give no rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import Bpe, vocabulary_path
from quarry.llm.lines import drop_repeated_lines
from quarry.llm.mixing import mix
from quarry.llm.ngrams import drop_near_duplicates
from quarry.llm.tables import written
from quarry.llm.toxicity import fit_toxicity, with_toxicity
from quarry.sources.catalog import read_table

TOXIC_FROM = 0.5


def with_plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with numbered names for the columns that no stage reads, so that they can't
    clash with columns that an operator adds."""
    return docs.toDF(*[c if c in ("doc_id", "text", "source") else f"column_{i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below one half."""
    plain = with_plain_names(docs)
    model = fit_toxicity(plain, read_table(spark, sf_dir, "labels", "doc_id", "toxic"))
    return with_toxicity(plain, model).filter(F.col("score") < TOXIC_FROM).select(plain.columns).toDF(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share; ``n_chars``, where
    there is such a column, counts what is left."""
    plain = with_plain_names(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return drop_repeated_lines(plain).select(*[new.get(c, F.col(name)).alias(c) for c, name in zip(docs.columns, plain.columns)])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    plain = with_plain_names(docs)
    return drop_near_duplicates(plain).select(plain.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice; sorted so
    that the sources alternate in proportion to their targets."""
    plain = with_plain_names(docs)
    mixed = mix(plain).withColumn("finish", F.explode("finish"))
    return mixed.orderBy("finish", "doc_id").select(plain.columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    bpe = Bpe(spark, vocabulary_path("byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "source", "text", bpe.round_trip(F.col("text")).alias("bpe"))
    return encoded.select("doc_id", "source", "bpe.ids", F.size("bpe.ids").alias("n_tokens"),
                          (F.col("bpe.text") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_lines), ("n-gram Jaccard join", drop_copies),
          ("source mix", mix_sources), ("BPE encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
