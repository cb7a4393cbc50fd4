"""Removal of passages that repeat earlier text, by suffix trees cut at a prefix.

Every word position begins a suffix of its document. A passage of ``WINDOW`` words that occurs twice is an inner node, at
that depth or deeper, of the tree of all suffixes. The tree is never built whole. Suffixes are split by a short
prefix first, and a prefix that occurs once leads to no such node. To keep that split small, only some positions take
part: of each window, the one whose ``PREFIX`` words hash lowest, which is the same place in every copy of the window.
What is left below a shared prefix is split again by longer prefixes: a run of windows as a whole, so copies are settled
together, and then single windows. Every node is settled by its first occurrence, which aggregation finds in parallel,
so no subtree has to fit into a task.

The first occurrence (smallest identifier, then earliest start) of a window stays; words under any later one are removed.
All windows are judged on the input. Words are split at ASCII white space and otherwise unchanged. NULL texts have no
words. Rows that share an identifier share their removals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, utf8, values, window_hashes, word_hashes
from tessera.session import run_dir

WINDOW = 20
PREFIX = 6


def runs(words: list[bytes], window: int = WINDOW, prefix: int = PREFIX) -> list[np.ndarray]:
    """Neighbouring windows that share their lowest prefix: its hash, first start, count, and a hash of all their words."""
    if len(words) < window:
        return [np.empty(0, np.int64)] * 4
    hashes = word_hashes(words)
    prefixes, nodes = window_hashes(hashes, prefix), window_hashes(hashes, window)
    lowest = sliding_window_view(prefixes, window - prefix + 1).argmin(1) + np.arange(len(nodes))
    starts = np.flatnonzero(np.diff(lowest, prepend=-1))
    ends = np.append(starts[1:], len(nodes)) - 1
    content = window_hashes(np.stack([nodes[starts], nodes[ends]], 1).ravel(), 2)[::2]
    return [prefixes[lowest[starts]].view(np.int64), starts, ends - starts + 1, content.view(np.int64)]


def _suffix_runs(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [runs(text.split()) for text in values(part.column(1))]
                ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(run[0]) for run in found])
                columns = [np.concatenate([run[k] for run in found]) for k in range(4)]
                at = columns[1] << 8 | columns[2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (columns[0], ids, at, columns[3])], ["prefix", "doc_id", "at", "content"]
                )

    return docs.mapInArrow(cut, "prefix long, doc_id long, at long, content long")


def _windows(asked: DataFrame) -> DataFrame:
    """``node``, ``doc_id`` and ``at`` of the single windows in each document's ``runs``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for start in range(0, len(batch), 64) for row in batch.slice(start, 64).to_pylist()):
                nodes = window_hashes(word_hashes(row["text"].split()), WINDOW).view(np.int64)
                starts = np.concatenate([np.arange(at >> 8, (at >> 8) + (at & 255)) for at in row["runs"]])
                starts = starts[starts < len(nodes)]
                columns = [nodes[starts], np.full(len(starts), row["doc_id"]), starts << 8 | 1]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["node", "doc_id", "at"])

    return asked.select("doc_id", "text", "runs").mapInArrow(spread, "node long, doc_id long, at long")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``at`` (first start * 256 + count) of runs of windows that also start earlier."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "passages")
    place = F.struct("doc_id", "at")
    below, content = Window.partitionBy("prefix"), Window.partitionBy("prefix", "content")
    shared = _suffix_runs(docs.where(F.col("doc_id").isNotNull())).withColumn("n", F.count("*").over(below)).where("n > 1")
    shared = shared.select(
        "doc_id", "at", F.min(place).over(content).alias("first"),
        (F.min("content").over(below) != F.max("content").over(below)).alias("differ"),
    )
    shared.write.parquet(f"{folder}/runs")
    shared = spark.read.parquet(f"{folder}/runs")
    copies = shared.where(place != F.col("first")).select("doc_id", "at")
    unsettled = shared.where((place == F.col("first")) & F.col("differ"))
    unsettled = unsettled.groupBy("doc_id").agg(F.collect_set("at").alias("runs"))
    node = Window.partitionBy("node")
    windows = _windows(docs.join(unsettled, "doc_id")).withColumn("first", F.min(place).over(node))
    return copies.unionByName(windows.where(place != F.col("first")).select("doc_id", "at"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces."""
    own = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text"))
    repeated = repeated_windows(own).groupBy("doc_id").agg(F.collect_set("at").alias("runs"))

    @F.arrow_udf("n_words long, n_removed long, kept binary")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(values(texts), values(runs)):
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            for at in own or ():
                edges[min(at >> 8, len(words))] += 1
                edges[min((at >> 8) + (at & 255) + WINDOW - 1, len(words))] -= 1
            stay = (np.cumsum(edges)[:-1] == 0).tolist()
            kept = [word for word, keep in zip(words, stay) if keep]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept)})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))

    joined = own.join(repeated, "doc_id", "left").select("doc_id", cut("text", "runs").alias("cut"))
    return joined.select("doc_id", "cut.n_words", "cut.n_removed", F.col("cut.kept").cast("string").alias("kept"))


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document and how many repeat earlier passages, with a digest of those that stay."""
    found = remove_repeated_passages(documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
