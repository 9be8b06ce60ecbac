"""Each stage of the corpus pipeline on odd rows; all texts and labels are made up."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, score string, size string, kept_text string, finish string, n_lines int"
SHARED = "this line is long enough to count and many documents have it"
WORDS = "amber brook cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pines quarry ridge shore tidal".split()


def prose(i):
    return " ".join(WORDS[(i * 7 + k * (i % 5 + 1)) % 20] + str(i) for k in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, int(100 <= i < 120)) for i in [*range(40), *range(100, 120)]], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: prose(i) for i in range(40)} | {i: f"{prose(i)} you utter dimwit" for i in range(100, 120)}
    texts |= {i: f"{prose(i)}\n{SHARED}" for i in range(200, 206)} | {300: None, 301: "", 302: prose(3), 303: "word " * 20_000}
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 2}", "mine", "big", "kept", "line", 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


STAGES = dict(corpus_pipeline.STAGES)


def result(stage, spark, docs, folder):
    out = STAGES[stage](spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {tuple(r)[3:] for r in rows} == {("mine", "big", "kept", "line", 7)}  # clashing names keep their values
    return rows


def test_toxic_documents_go_and_clean_ones_stay(spark, docs, folder):
    kept = [r["doc_id"] for r in result("toxicity", spark, docs, folder)]
    assert sorted(kept) == sorted(r["doc_id"] for r in docs.collect() if not 100 <= r["doc_id"] < 120)


def test_shared_line_stays_once(spark, docs, folder):
    rows = result("line dedup", spark, docs, folder)
    assert len(rows) == docs.count() and [r["doc_id"] for r in rows if SHARED in r["text"]] == [205]
    assert {r["text"] for r in rows if r["doc_id"] in (300, 301)} == {""}


def test_one_of_equal_documents_stays(spark, docs, folder):
    kept = [r["doc_id"] for r in result("n-gram Jaccard join", spark, docs, folder)]
    assert len(kept) == len(set(kept)) and 3 in kept and 302 not in kept and 303 in kept and {*range(40), *range(200, 206)} <= set(kept)


def test_mix_takes_whole_documents_at_most_twice(spark, docs, folder):
    rows = result("source mix", spark, docs.dropDuplicates(["doc_id"]), folder)
    known = {r["doc_id"]: r["text"] for r in docs.collect()}
    times = [r["doc_id"] for r in rows]
    assert all(r["text"] == known[r["doc_id"]] for r in rows) and max(map(times.count, times)) <= 2


def test_no_documents(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
