"""How many tokens a collection holds under any context limit, from one exact histogram of encoded lengths.

Every text is encoded once and only its length is kept. Documents are counted per length, and suffix sums over the
lengths then answer all later questions without touching a text again: how many documents exceed a limit, how
many tokens are left when longer documents are cut there, and which length a given share of documents stays within.

NULL and empty texts have length 0 and count as documents. An empty table has an empty histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import Tokenizer, vocabulary
from tessera.llm.common import documents
from tessera.session import run_dir

# Lengths per block: suffix sums run inside blocks in parallel, and over block totals in one small window.
BLOCK = 1024


def token_length(spark: SparkSession, text: str | Column, rank_file: bytes) -> Column:
    """Tokens of each whole text; special-token strings are ordinary text."""
    return (F.octet_length(Tokenizer(spark, rank_file).encode(text)) / 4).cast("long")


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what a context limit of that length would mean.

    ``documents`` have the length; ``longer`` are above it; ``within`` is the share at or below it;
    ``tokens_kept`` is the total when every document is cut at it; ``tokens`` is the uncut total.
    """
    counts = lengths.groupBy(F.col(length).cast("long").alias("n_tokens")).agg(F.count("*").alias("documents"))
    # Both sums below start from the counts, which are written so that texts are encoded once.
    stored = f"{run_dir(lengths.sparkSession, 'lengths')}/counts"
    counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).write.parquet(stored)
    counts = lengths.sparkSession.read.parquet(stored)
    blocks = counts.groupBy("block").agg(
        F.sum("documents").alias("block_documents"), F.sum(F.col("documents") * F.col("n_tokens")).alias("block_tokens")
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("tokens"),
    )
    above = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.join(blocks, "block").select(
        "n_tokens",
        "documents",
        "all_documents",
        "tokens",
        (F.coalesce(F.sum("documents").over(above), F.lit(0)) + F.col("later_documents")).alias("longer"),
        (
            F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(above), F.lit(0)) + F.col("later_tokens")
        ).alias("longer_tokens"),
    )
    return sums.select(
        "n_tokens",
        "documents",
        "longer",
        (1 - F.col("longer") / F.col("all_documents")).alias("within"),
        (F.col("tokens") - F.col("longer_tokens") + F.col("longer") * F.col("n_tokens")).alias("tokens_kept"),
        "tokens",
    )


def tokens_within(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit: documents above it, and tokens left when every document is cut at it."""
    asked = F.array(*[F.lit(int(limit)).cast("long") for limit in limits])
    over = F.col("n_tokens") > F.col("context_limit")
    return (
        histogram.select("*", F.explode(asked).alias("context_limit"))
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(over, F.col("documents")).otherwise(0)).alias("longer"),
            F.sum(F.col("documents") * F.least("n_tokens", "context_limit")).alias("tokens_kept"),
        )
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row: the smallest length that at least ``share`` of the documents stay within (NULL if there are none)."""
    return histogram.where(F.col("within") >= share - 1e-12).agg(F.min("n_tokens").alias("n_tokens"))


def token_length_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    """The length histogram of all documents under the 50k byte-level vocabulary."""
    docs = documents(spark, root)
    return length_histogram(docs.select(token_length(spark, "text", vocabulary()).alias("n_tokens")))
