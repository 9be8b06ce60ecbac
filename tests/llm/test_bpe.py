"""BPE against the tokenizers package, on made-up texts."""

import random
import sys

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.bpe import Bpe, Decoder, Encoder, load_bpe, vocabulary_path

PATH = vocabulary_path("byte_bpe_50k.json")
ODD = ["", " ", "  a", "a  ", "\n\n a\t\tb", "don't they'll we're I'd 's 'S", "x" * 30_000, "ab" * 20_000 + " end",
       " " * 20_000 + "a", "\n" * 9_999 + " b", "!?" * 9_000 + "a", "7" * 12_345, "naïve Ærøskøbing 漢字かな 👩‍👩‍👧 ½ ²", "é" * 9_000,
       "a<|endoftext|>b<|endoftext|><|endo", "<|endoftext|>", "\x00\x1c\x1d\x85\xa0​﻿", "!!!<|endoftext|>'re"]


@pytest.fixture(scope="module")
def model():
    return load_bpe(PATH)


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


def texts():
    rng = random.Random(3)
    parts = ["the", "The", " ", "  ", "\n", "'", "'r", "'re", "ing", "1", "23", "é", "漢", "aaaa", "zq", "-", "--", "<|", "\t", "ß", "　"]
    return ODD + ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(300)]


def test_ids_equal_the_package(model, reference):
    encoder = Encoder(model)
    for text in texts():
        assert encoder.encode(text) == reference.encode(text, add_special_tokens=False).ids, text[:80]


def test_chunks_do_not_matter(model):
    encoder, rng = Encoder(model), random.Random(4)
    for text in texts():
        whole, at, out = encoder.encode(text), 0, []
        while at < len(text):
            size = rng.choice([1, 2, 3, 50, 5_000, 20_000]) if len(text) < 2_000 else rng.choice([50, 5_000, 20_000])
            out += encoder.feed(text[at:at + size])
            at += size
        assert out + encoder.finish() == whole, text[:80]


def test_memory_stays_constant_in_one_long_run(model):
    encoder = Encoder(model)
    rng = random.Random(5)
    for _ in range(40):
        encoder.feed("".join(rng.choices("etaoinshr", k=5_000)))
        assert len(encoder.held) + len(encoder.tail) < 30_000


def test_every_character_splits_as_in_the_package(model, reference):
    encoder = Encoder(model)
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    differ = 0
    for at in range(0, len(points), 2_000):
        text = "".join(f"a{chr(c)}b {chr(c)}1" for c in points[at:at + 2_000])
        if encoder.encode(text) != reference.encode(text, add_special_tokens=False).ids:
            differ += 1
    assert differ == 0


def test_decoder_joins_characters_over_chunks(model, reference):
    decoder = Decoder(model)
    for text in texts():
        ids = reference.encode(text, add_special_tokens=False).ids
        assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], True) == text
    some = [random.Random(6).randrange(50_257) for _ in range(500)]
    assert decoder.feed(some, True) == reference.decode(some, skip_special_tokens=False)


def test_columns_round_trip(spark):
    bpe = Bpe(spark, PATH)
    rows = [(i, t) for i, t in enumerate([None, *ODD])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in df.select("doc_id", bpe.encode(df["text"]).alias("ids")).select("doc_id", "ids", bpe.decode(F.col("ids")).alias("back")).collect()}
    assert {i: r["back"] for i, r in got.items()} == {i: t or "" for i, t in rows}
    assert got[0]["ids"] == []
    both = {r["doc_id"]: r["bpe"] for r in df.select("doc_id", bpe.round_trip(df["text"]).alias("bpe")).collect()}
    assert {i: (b["ids"], b["text"]) for i, b in both.items()} == {i: (r["ids"], r["back"]) for i, r in got.items()}
    assert df.limit(0).select(bpe.encode(df["text"])).collect() == []
