"""Quality rules judged per document and per host, in DataFrame functions alone.

Each document gets counts that its rules test. Rule failures are then added up by host. A host with few documents
says little about itself, so its failure rate is shrunk towards the rates of all hosts: these are modelled by a
beta distribution whose parameters follow from their mean and variance, and a host's rate becomes the mean of its
posterior. Documents of hosts whose shrunk rate is too high are dropped along with those that fail by themselves.

NULL and empty texts have no words and fail. Documents without a host are judged by themselves alone. Repeated
identifiers are separate documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, plain
from tessera.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.6
SYMBOLS = "#*$%&|<>"
RESULTS = {
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_failure_rate", "kept",
}
_GAP = r"[ \t\n\x0B\f\r]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_positions(words: Column) -> Column:
    """Starts of the three-word windows that occur at least twice.

    Windows are sorted by the hash of their words, so equal ones are neighbours.
    """

    def starts(keys: Column) -> Column:
        same = lambda key, j: F.coalesce(key["window"] == F.get(keys, j)["window"], F.lit(False))
        again = F.filter(keys, lambda key, i: same(key, i - 1) | same(key, i + 1))
        return F.transform(again, lambda key: key["start"])

    windows = F.arrays_zip(words, F.slice(words, 2, F.size(words)), F.slice(words, 3, F.size(words)))
    number = lambda w, i: F.struct(F.xxhash64(w).alias("window"), i.alias("start"))
    keys = F.sort_array(F.transform(F.slice(windows, 1, F.size(words) - 2), number))
    return F.when(F.size(words) < 3, F.array().cast("array<int>")).otherwise(_with(keys, starts))


def document_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without their text, with the counts the rules use and ``base_failed``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that
    repeat an earlier line; ``n_repeat_words``, words inside three-word windows that occur more than once. Columns of
    ``docs`` that have the name of a result of this module are replaced.
    """
    own = [c for c in docs.columns if c != text and c.lower() not in RESULTS]
    body = F.col("_text")
    written = F.filter(F.split(body, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "    ")) != "")
    measured = docs.select(*own, plain(text).alias("_text")).select(
        *own,
        F.array_remove(F.split(body, _GAP), "").alias("_words"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _with(written, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    kept = [c for c in measured.columns if c != "_words"]
    covered = lambda starts: F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    counted = measured.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        covered(_repeated_positions(F.col("_words"))).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def host_rates(judged: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """Each host's documents, failures and failure rate after shrinking.

    The prior's mean and variance are those of the hosts' rates. With one host, or equal rates, the prior is one
    document's weight at the mean.
    """
    hosts = (
        judged.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance")).first()
    mean = prior.mean or 0.0
    weight = max(mean * (1 - mean) / prior.variance - 1, 1.0) if prior.variance else 1.0
    return hosts.select(
        "host",
        "documents",
        "failures",
        ((F.col("failures") + mean * weight) / (F.col("documents") + weight)).alias("rate"),
    )


def judge_by_host(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``document_measures`` with the host's shrunk ``host_failure_rate`` and the final verdict ``kept``."""
    ensure_checkpoint_dir(docs.sparkSession)
    judged = document_measures(docs, text).checkpoint()
    rates = host_rates(judged, host).select(F.col("host").alias("_host"), F.col("rate").alias("host_failure_rate"))
    joined = judged.join(rates, F.col(host) == F.col("_host"), "left").drop("_host")
    bad_host = F.coalesce(F.col("host_failure_rate") > MAX_HOST_FAILURE_RATE, F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~bad_host)


def host_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document, with its source as the host."""
    judged = judge_by_host(documents(spark, root).select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate",
    )
