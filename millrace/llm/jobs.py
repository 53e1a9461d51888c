"""Jobs over a folder of tables: each takes a session and the folder that holds
``documents.parquet`` and the like, and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    bpe_automaton,
    chunks,
    infilling,
    jaccard,
    language,
    mixing,
    piece_counts,
    quality,
    radix_groups,
    toxicity,
    vectors,
    whitening,
)

# Documents with more tokens do not fit the usual context window.
TOKEN_LIMIT = 4096


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """Splits documents into training and held-out ones by their id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return jaccard.near_duplicates(read(spark, folder, "documents"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of each document that an earlier document has."""
    spans = chunks.repeated_spans(read(spark, folder, "documents"))
    return spans.withColumnRenamed("first_key", "first_doc_id")


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate embeddings that each vector belongs to."""
    return vectors.near_duplicate_vectors(read(spark, folder, "embeddings"))


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources, by
    name, weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(4) == 2
    model = language.train(documents.where(~held_out).withColumnRenamed("doc_id", "id"))
    found = documents.select("doc_id", held_out.alias("held_out"), language.language(model, documents, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return quality.judge(read(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document and its offending sentences, learned from
    four fifths of the labels."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(5) == 0
    labels = read(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.train(documents.withColumnRenamed("doc_id", "id"), labels)
    scored = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity.toxicity(model, documents, F.col("text")).alias("score"),
        toxicity.offending_sentences(model, documents, F.col("text")).alias("offending"),
    )
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    codec = bpe_automaton.Codec(spark, tokenizer_file("byte_bpe_50k.json"))
    encoded = read(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document in bytes and tokens."""
    n_tokens = piece_counts.token_count(spark, F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    counted = read(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector along the eight main components of all vectors, at unit
    variance. A deviation that no long can hold is null."""
    whitened = whitening.whiten(read(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def group_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with the same text as each document, and which of them stays."""
    return radix_groups.equal_texts(read(spark, folder, "documents"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for infilling, with digests of the result and
    of the text restored from it."""
    made = infilling.fill_in_middle(read(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
