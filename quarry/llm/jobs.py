"""Ready jobs: each corpus operator over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import Bpe, vocabulary_path
from quarry.llm.divergence import source_divergence
from quarry.llm.language import fit_language, fold, with_language
from quarry.llm.lines import drop_repeated_lines
from quarry.llm.mixing import mix, word_count
from quarry.llm.ngrams import near_duplicates
from quarry.llm.resampling import draw_like
from quarry.llm.secrets import scan_secrets
from quarry.llm.tables import written
from quarry.llm.tokencounts import token_count
from quarry.llm.toxicity import fit_toxicity, with_toxicity
from quarry.llm.urls import UrlRule, judge_urls
from quarry.llm.vectors import near_vectors
from quarry.sources.catalog import read_table

# Sites that the crawl takes or leaves, whatever their addresses look like.
SITE_RULES = (UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/"))


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that five or more of them share: line counts
    and the hash of what stays."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document and the hashes of its ids and of the text
    decoded from them.  ``vocabulary`` defaults to the 50k byte-level BPE file in
    the folder that TOKENIZER_DIR names."""
    bpe = Bpe(spark, vocabulary or vocabulary_path("byte_bpe_50k.json"))
    encoded = read_table(spark, base, "documents", "doc_id", "text").select("doc_id", bpe.round_trip(F.col("text")).alias("bpe"))
    return encoded.select(
        "doc_id", F.size("bpe.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("bpe.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bpe.text", 256).alias("decoded_sha256"))


def ngram_jaccard_join(spark: SparkSession, base: str) -> DataFrame:
    """Documents linked by sharing at least 0.8 of their five-word n-grams: each
    document's class of equal texts, number of links and group."""
    found = near_duplicates(read_table(spark, base, "documents", "doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", "group_id",
                        (F.col("id") == F.col("group_id")).alias("kept"))


def embedding_near_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.9; the least id of each group stays."""
    found = near_vectors(read_table(spark, base, "embeddings", "vec_id", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"),
                        (F.col("id") == F.col("group_id")).alias("kept"))


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document, each source being an owner: counts by pattern,
    all spans, and how many values look live or are copied examples."""
    found = scan_secrets(read_table(spark, base, "documents", "doc_id", "text", "source"))
    return found.select(F.col("id").alias("doc_id"), "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_live", "n_example", "n_repositories")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with source weights 3, 1, 2 in turn takes from each document."""
    docs = read_table(spark, base, "documents", "doc_id", "source", "text")
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sized, size=F.col("size")).select("doc_id", "source", "size", "source_size", "target", "copies", "taken", "finish")


def token_counts(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary.  ``vocabulary``
    defaults to the 32k piece file in the folder that TOKENIZER_DIR names."""
    path = vocabulary or vocabulary_path("piece_bpe_32k.model")
    docs = read_table(spark, base, "documents", "doc_id", "text")
    return docs.select("doc_id", token_count(spark, F.col("text"), path).alias("n_tokens"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each document is toxic.  One fold in four of the labels is held
    out, to measure the scores on."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    labels = read_table(spark, base, "labels", "doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = with_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document.  One fold in three is held out, to measure the
    predictions on."""
    docs = read_table(spark, base, "documents", "doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = with_language(docs, fit_language(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page may be used, by its address: by the longest site rule
    that fits, else by the patterns of unwanted sites."""
    pages = read_table(spark, base, "pages", "page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern")


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language are from each other, and the ten terms that
    set each source apart most."""
    return source_divergence(read_table(spark, base, "documents", "text", "lang", "source"))


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words look like the benchmark's."""
    drawn = draw_like(read_table(spark, base, "documents", "doc_id", "text"), read_table(spark, base, "benchmark", "text"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
