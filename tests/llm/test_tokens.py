"""Token ids and counts equal those of the public libraries."""

import hashlib
import os
import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from millrace.llm.bpe_automaton import Codec, load_automaton, token_ids
from millrace.llm.piece_counts import text_counter, token_count

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Odd texts made up for the test."""
    pick = random.Random(3)
    parts = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "'s", "'ll", "é", "½", "中", "🎉", "́", " ", "7", "?!", "▁", "<|endoftext|>", "<s>"]
    mixed = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(2000)]
    return ["", " ", "a" * 5000, "word " * 3000, *("a" * n for n in range(40)), *mixed]


def test_ids_equal_the_library(texts):
    library, encode = tokenizers.Tokenizer.from_file(BYTES), load_automaton(BYTES).encoder()
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert token_ids(encode(text)) == expected.ids, text[:80]


def test_counts_equal_the_library(texts):
    with open(PIECES, "rb") as file:
        count = text_counter(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text, expected in zip(texts, library.encode(texts, num_threads=1)):
        assert count(text) == len(expected), text[:80]


def test_columns(spark):
    rows = spark.createDataFrame([(1, "Ab é\n"), (2, None), (3, ""), (3, "")], "id long, text string")
    codec = Codec(spark, BYTES)
    ids = codec.encode(F.col("text"))
    got = rows.select("id", codec.decode(ids).alias("text"), F.sha2(ids, 256).alias("sha"), token_count(spark, F.col("text"), PIECES).alias("n"))
    got = sorted(map(tuple, got.collect()))
    nothing = hashlib.sha256(b"").hexdigest()
    assert [r[1] for r in got] == ["Ab é\n", "", "", ""]
    assert [r[2] for r in got[1:]] == [nothing] * 3
    assert [r[3] for r in got[1:]] == [0, 0, 0]
    assert rows.limit(0).select(ids).count() == 0


def test_texts_reach_python_in_small_batches(spark):
    Codec(spark, BYTES)
    size = F.pandas_udf(lambda texts: texts.map(lambda _: len(texts)), "long")
    sizes = spark.range(0, 5_000, 1, 1).select(size(F.col("id").cast("string")).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 1_000
