"""A raw text collection prepared for training: five stages, each a DataFrame written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import Tokenizer, encode_documents, vocabulary
from tessera.llm.common import documents, small
from tessera.llm.decontamination import find_benchmark
from tessera.llm.language_id import predict_language
from tessera.llm.language_id import train as train_language
from tessera.llm.personal_data import redact
from tessera.llm.personal_data import train as train_tagger
from tessera.llm.similar_documents import similar_documents
from tessera.session import run_dir
from tessera.sources import table_path

SURE = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and name the language of all others.

    Given languages are sometimes wrong, so a prediction with a score of ``SURE`` or more replaces them. Below that, as for
    very short or mixed texts, the given one stays. Without a language to learn from, none is filled in.
    """
    written, model = docs.where(F.col("text").rlike(r"\p{L}")), train_language(docs)
    if model is None:
        return written
    found = written.withColumn("_found", predict_language(spark, "text", model))
    given = F.when(F.col("_found.score") < SURE, F.col("lang"))
    return found.withColumn("lang", F.coalesce(given, "_found.lang")).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each near-duplicate group, and one row of it.

    Identifiers may be missing or repeat, so a document is known by its identifier and text together here. Missing ones
    come last.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(text).alias("content"))
    keyed, folder = docs.withColumn("_key", key), run_dir(spark, "pipeline")
    found = similar_documents(keyed, "_key").groupBy(F.col("doc_id").alias("_key"))
    found = found.agg(F.min("component_id").alias("first"), F.min("n_shingles").alias("n_shingles"), F.count("*").alias("n"))
    # Texts without words are like nothing, so without an identifier each is a document of its own.
    again = (F.col("n") > 1) & ((F.col("n_shingles") > 0) | ~F.col("_key.unnamed"))
    found.select("_key", (F.col("_key") != F.col("first")).alias("drop"), again.alias("again")).where(
        "drop or again"
    ).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    once = keyed.join(small(found.select("_key")), "_key", "left_anti")
    repeated = keyed.join(small(found.where("not drop").select("_key")), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(repeated).select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    found = find_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), found="_benchmark")
    return found.where(F.col("_benchmark.n_hit") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    covered = docs.withColumn("text", redact(spark, "text", train_tagger(docs)))
    return covered.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token identifiers of each text and their number."""
    encoded = encode_documents(docs, Tokenizer(spark, vocabulary()))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", redact_personal_data),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs, folder = documents(spark, sf_dir), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
