"""Benchmark passages inside documents, found by multi-pattern search over words.

The test windows (ten consecutive words of an item, or a shorter item whole) are the patterns. Patterns of one length
are searched together: a shift table, keyed by the last two words under the window, says how far the window can move
without missing a pattern, so most words of a clean document are never looked at. Where the shift is zero, those two
words select a bucket of patterns, the first two words narrow it, and a direct comparison decides.

The patterns are cut into blocks of a fixed size, each broadcast on its own and searched in all documents, so
a large benchmark takes more passes and not more memory.

Texts are compared as lower-cased (A-Z) words of ASCII letters, digits and all non-ASCII characters. NULL texts have
no words; items without words never occur. Repeated items and repeated windows count once per item. Items with a NULL
identifier still mark words, but are not listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, utf8, values
from tessera.session import ensure_checkpoint_dir
from tessera.sources import table_path

WINDOW = 10
BLOCK_PATTERNS = 100_000
#: Upper-case letters become lower-case, and every other ASCII character that is no letter or digit a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

Words = tuple[bytes, ...]


def words_of(text: bytes) -> list[bytes]:
    """The comparable words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class _Search:
    """Patterns of one length: shift table over the last block of words, and buckets where the shift is zero."""

    def __init__(self, patterns: list[Words]) -> None:
        self.length = len(patterns[0])
        self.block = min(2, self.length)
        self.skip = self.length - self.block + 1
        self.shift: dict[Words, int] = {}
        self.buckets: dict[Words, dict[Words, list[Words]]] = defaultdict(lambda: defaultdict(list))
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.skip), self.length - end)
            self.buckets[pattern[-self.block :]][pattern[: self.block]].append(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, Words]]:
        """Start and pattern of every occurrence."""
        shift, skip, length, block = self.shift.get, self.skip, self.length, self.block
        end, size = length, len(words)
        while end <= size:
            key = tuple(words[end - block : end])
            move = shift(key, skip)
            if move:
                end += move
                continue
            start = end - length
            for pattern in self.buckets[key].get(tuple(words[start : start + block]), ()):
                if tuple(words[start:end]) == pattern:
                    yield start, pattern
            end += 1


class PatternSet:
    """Search for windows of several lengths; each stands for the items that hold it."""

    def __init__(self, items: dict[Words, list]) -> None:
        self.items = items
        by_length = defaultdict(list)
        for pattern in items:
            by_length[len(pattern)].append(pattern)
        self.searches = [_Search(patterns) for patterns in by_length.values()]

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], list[str]]:
        """Merged [start, end) ranges of the words inside occurrences, and the items that occur."""
        found = sorted((start, start + s.length, pattern) for s in self.searches for start, pattern in s.find(words))
        ranges: list[list[int]] = []
        for start, end, _ in found:
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1] = max(end, ranges[-1][1])
            else:
                ranges.append([start, end])
        return ranges, sorted({item for _, _, pattern in found for item in self.items[pattern]})


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per distinct window of the items: its ``words``, and the ``items`` that hold it, as text."""

    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for value in values(texts):
            words = words_of(value)
            size = min(window, len(words))
            out.append(sorted({b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)} if size else ()))
        return pa.array(out, pa.list_(pa.binary()))

    cut = F.arrow_udf(windows, "array<binary>")
    listed = items.select(F.col(item_id).cast("string").alias("item"), F.explode(cut(utf8(text))).alias("words"))
    return listed.groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _scan_block(docs: DataFrame, patterns: dict[Words, list], text: str, found: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def scan(texts: pa.Array) -> pa.Array:
        patterns, out = PatternSet(shared.value), []
        for value in values(texts):
            words = words_of(value)
            ranges, items = patterns.scan(words)
            out.append({"n_words": len(words), "ranges": ranges, "items": items})
        kind = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])
        return pa.array(out, kind)

    kind = "n_words long, ranges array<array<long>>, items array<string>"
    return docs.withColumn(found, F.arrow_udf(scan, kind)(utf8(text)))


def find_benchmark(
    docs: DataFrame, items: DataFrame, text: str = "text", found: str = "benchmark", block_patterns: int = BLOCK_PATTERNS
) -> DataFrame:
    """``docs`` with a struct column ``found``: ``n_words``, ``n_hit`` and the sorted ``items`` that occur.

    ``n_hit`` counts the words inside any occurrence of any window.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    windows = item_windows(items).checkpoint()
    total = windows.count()
    blocks = -(-total // block_patterns) or 1
    numbered = windows.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(blocks)))
    columns = [f"_{found}_{i}" for i in range(blocks)]
    for i, column in enumerate(columns):
        rows = numbered.where(F.col("block") == i).toLocalIterator()
        docs = _scan_block(docs, {tuple(bytes(r.words).split()): r["items"] for r in rows}, text, column)
    ranges = F.array_sort(F.flatten(F.array(*[F.col(c).ranges for c in columns])))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        ranges,
        start,
        lambda done, span: F.struct(
            (done.hit + F.greatest(span[1] - F.greatest(span[0], done.end), F.lit(0))).alias("hit"),
            F.greatest(done.end, span[1]).alias("end"),
        ),
        lambda done: done.hit,
    )
    items_found = F.array_sort(reduce(F.array_union, [F.col(c)["items"] for c in columns]))
    whole = F.struct(F.col(columns[0]).n_words.alias("n_words"), covered.alias("n_hit"), items_found.alias("items"))
    return docs.withColumn(found, whole).drop(*columns)


def benchmark_overlap_query(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten words or more of a benchmark item."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    found = find_benchmark(documents(spark, root).select("doc_id", "text"), items)
    return found.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("benchmark.n_hit") > 0).alias("contaminated"),
    )
