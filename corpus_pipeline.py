"""A corpus from raw documents to token ids, in stages.

Each stage takes the documents that the one before it kept, as a table, and
returns a DataFrame. All but the last return the columns of ``documents``.

Ids may be null and rows may be repeated, so decisions are carried by a key made
from the whole row. Rows without an id come after all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe_automaton, chunks, jaccard, jobs, mixing, quality
from millrace.session import work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    keyed = with_keys(docs)
    kept = quality.judge(keyed, "row").where("kept").select("row").distinct()
    return documents(keyed.join(kept, "row", "left_semi"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once."""
    keyed = with_keys(docs)
    first = jaccard.near_duplicates(keyed, "place").where("component_id = place")
    first = first.groupBy(F.col("place.row").alias("row")).agg(F.count(F.lit(1)).alias("equal"))
    return documents(one_of_equal_rows(keyed, first), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; documents that
    held nothing else go. Repeated rows are one document and are cut alike."""
    cut = documents(chunks.remove_repeats(with_keys(docs), "place"), docs)
    return with_length(cut.where(F.regexp_count("text", F.lit(mixing.WORD)) > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; one that is taken in part
    stays whole."""
    keyed = with_keys(docs)
    copies = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)
    # Equal rows are drawn one by one; one of them stands for all their copies.
    times = mixing.mix_sources(keyed, "row").groupBy("row")
    times = times.agg(F.count(F.lit(1)).alias("equal"), F.sum(copies).cast("int").alias("copies")).where("copies > 0")
    mixed = one_of_equal_rows(keyed, times).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return documents(mixed, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, packed as little-endian 32-bit integers."""
    codec = bpe_automaton.Codec(spark, jobs.tokenizer_file("byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def with_keys(docs: DataFrame) -> DataFrame:
    """What the operators work on: ``text``, ``lang``, ``source``, ``row`` (a hash of
    the whole row that is never null) and ``place``, which puts rows in the order
    of their ids. All other columns travel in ``rest``, whatever their names."""
    parts = [part for name in docs.columns for part in (docs[name], docs[name].isNull())]
    last = F.lit((1 << 63) - 1)
    rest = F.struct(*[name for name in docs.columns if name != "text"])
    keyed = docs.select(rest.alias("rest"), "text", "lang", "source", F.xxhash64(*parts).alias("row"))
    return keyed.withColumn("place", F.struct(F.coalesce("rest.doc_id", last).alias("id"), "row"))


def documents(keyed: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``keyed`` with the columns of ``docs``."""
    return keyed.select(*[F.col("text") if name == "text" else F.col("rest")[name].alias(name) for name in docs.columns])


def one_of_equal_rows(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``keyed`` that ``chosen`` names by ``row``, each once.
    ``equal`` tells how many there are, so that only repeated rows are gathered."""
    found = keyed.join(chosen, "row")
    return found.where("equal = 1").union(found.where("equal > 1").dropDuplicates(["row"]))


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is written below
    the session's shared folder and read again by the next."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
