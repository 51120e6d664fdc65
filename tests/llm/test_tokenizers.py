"""Token counts and SentencePiece coding against the libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm.pieces import PieceCodec, PieceFunctions
from skytrace.llm.token_counts import token_counter

PARTS = ["a", "b", " ", "  ", "▁", "\n", "é", "the", " and", "①", "𝔘", "x" * 7, "\r", "aaaa", "----", "    ", "1", "中文", "</s>", "\t", "ing", "'s", "<|endoftext|>"]


def odd_texts(n=300):
    rng = random.Random(3)
    return [None, "", "ab" * 20_000, "word " * 5_000, *("".join(rng.choices(PARTS, k=rng.randint(0, 50))) for _ in range(n))]


def model_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_codec_equals_the_library_on_random_text_and_ids():
    with open(model_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in odd_texts(3_000)]
    assert [np.frombuffer(x, np.int32).tolist() for x in codec.encode_all(texts)] == library.encode(texts)
    rng = random.Random(4)
    ids = [[rng.choice([rng.randint(0, 31_999), rng.randint(0, 260)]) for _ in range(rng.randint(0, 12))] for _ in range(3_000)]
    assert [codec.decode(i) for i in ids] == library.decode(ids)


def test_round_trip_column_with_clashing_names(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(k, t, "other") for k, t in enumerate(texts)], "ids long, text string, run string")
    pieces = PieceFunctions(spark, model_path("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=model_path("piece_bpe_32k.model"))
    got = {r.ids: r for r in rows.select("ids", pieces.round_trip(F.col("text")).alias("c"), pieces.encode(F.col("text")).alias("e")).collect()}
    for k, t in enumerate(texts):
        want = library.encode(t or "")
        assert got[k].c.ids == want == got[k].e
        assert got[k].c.text == library.decode(want)


def test_counts_equal_the_library(spark):
    texts = odd_texts()
    count = token_counter(spark, model_path("byte_bpe_50k.json"))
    library = Tokenizer.from_file(model_path("byte_bpe_50k.json"))
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    got = {r.k: r.n for r in rows.select("k", count(F.col("text")).alias("n")).collect()}
    assert got == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_counter_refuses_other_pre_tokens(spark):
    with pytest.raises(ValueError):
        token_counter(spark, model_path("word_bpe_49k.json"))
