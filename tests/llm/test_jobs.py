"""The ready corpus jobs against plain versions over the small tables."""

import hashlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from quarry.llm import jobs
from quarry.llm.bpe import vocabulary_path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(scale):
    return pq.read_table(f"{data_dir(scale)}/documents.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bpe_round_trip(spark, scale):
    package = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    want = set()
    for d in documents(scale):
        ids = package.encode(d["text"] or "", add_special_tokens=False).ids
        want.add((d["doc_id"], len(ids), sha(",".join(map(str, ids))), sha(package.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in jobs.bpe_round_trip(spark, data_dir(scale)).collect()} == want


def test_the_pipeline_keeps_columns_and_decodes(spark):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, data_dir("odd")).collect()
    ids = {d["doc_id"] for d in documents("odd")}
    assert out and {r["doc_id"] for r in out} <= ids and all(r["exact"] for r in out)


@pytest.mark.parametrize("job", ["line_dedup", "token_counts", "toxicity_scores", "secret_scan", "ngram_jaccard_join", "source_mix", "document_languages"])
def test_one_row_for_each_document(spark, job):
    rows = getattr(jobs, job)(spark, data_dir("odd")).select("doc_id").collect()
    assert sorted(r[0] for r in rows) == sorted(d["doc_id"] for d in documents("odd"))
