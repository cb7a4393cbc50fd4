"""Documents as sets of word shingles, and the comparison of whole sets.

Words are lower-cased (A-Z) and split at ASCII white space. A text with fewer words than a shingle is one shingle; a text
without words, or NULL, is the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import slices, small, window_hashes, word_hashes
from tessera.llm.components import connected_components

RANGE_BITS = 6
PART = 200
CLOSEST = 3
PARITY = ["p0", "p1", "p2", "p3"]
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words."""
    words = word_hashes(text.translate(_LOWER).split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def row_key(doc_id: str | Column, text: str | Column) -> Column:
    """A hash that tells rows apart even if identifiers repeat or are missing; equal for equal rows only."""
    return F.xxhash64(doc_id, text)


def parities(own: np.ndarray, bits: int = 8) -> np.ndarray:
    """One bit for each of ``2 ** bits`` classes of hashes, whether an odd number of shingles falls into it.

    The last bits of a hash are its class, so the halves of a longer result combine to the next shorter one by exclusive or.
    ``PARITY`` names the words for 8 bits.
    """
    counts = np.bincount((own & np.uint64((1 << bits) - 1)).view(np.int64), minlength=1 << bits)
    return np.packbits(counts & 1).view(np.int64)


def enough(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of ``a`` and ``b`` shingles that share ``overlap`` have a Jaccard similarity of ``percent``."""
    return 100 * overlap >= percent * (a + b - overlap)


def unlike_ranges(x: Column, y: Column) -> Column:
    """How many classes of hashes have unlike parities; each of them holds a shingle of one set only."""
    return sum((F.bit_count(x[name].bitwiseXOR(y[name])) for name in PARITY), F.lit(0))


def differ_little(x: Column, y: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether the parities leave room for enough overlap."""
    return enough((a + b - unlike_ranges(x, y)) / 2, a, b, percent)


def _may_match(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the counts by hash range leave room for enough overlap."""
    count = lambda x: np.bincount((x >> np.uint64(64 - RANGE_BITS)).view(np.int64), minlength=1 << RANGE_BITS)
    most = np.minimum(count(a), count(b)).sum()
    return 100 * most >= percent * (len(a) + len(b) - most)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose whole shingle sets have a Jaccard similarity of ``percent``; each is compared once.

    ``texts`` has ``set_id`` and the UTF-8 ``text`` of the sets asked for. Pairs are dealt out by their set ``a``, in parts of
    about ``PART`` partners. Sorting puts its text at the head of each part, so a task holds one set at a time, however many
    partners there are. Texts travel as they are: they compress well, and hashes would not.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PART).alias("parts"))
    partners = pairs.join(parts, "a").select(
        F.col("b").alias("set_id"), F.col("a").alias("head"), F.pmod("b", "parts").alias("part"), F.lit(1).alias("turn")
    )
    heads = parts.select(
        F.col("a").alias("set_id"), F.col("a").alias("head"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(0).alias("turn"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = np.empty(0, np.uint64)
        for batch in batches:
            found, names = [], zip(*[batch.column(name).to_pylist() for name in ("set_id", "head", "turn")])
            for some in slices(batch.column("text")):
                for text in some:
                    own, (set_id, head, turn) = shingles(text, size), next(names)
                    if turn == 0:
                        current = own
                    elif _may_match(current, own, percent):
                        both = len(np.intersect1d(current, own, assume_unique=True))
                        if 100 * both >= percent * (len(current) + len(own) - both):
                            found.append((head, set_id))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    asked = texts.join(small(partners.unionByName(heads)), "set_id")
    dealt = asked.select("set_id", "head", "part", "turn", "text").repartition("head", "part")
    return dealt.sortWithinPartitions("head", "part", "turn").mapInArrow(compare, "a long, b long").distinct()


class Links:
    """The similar pairs found so far among sets, and the groups they make. Each pair of sets is compared once.

    Every step is written below ``folder``, so losing an executor repeats one step at most. ``texts`` is as for ``confirmed``.
    """

    def __init__(self, texts: DataFrame, folder: str, size: int, percent: int) -> None:
        self.texts, self.folder, self.size, self.percent = texts, folder, size, percent
        self.steps: list[int] = []
        self._new: list[int] = []
        self._groups: DataFrame | None = None

    def _read(self, kind: str, steps: list[int]) -> DataFrame:
        return self.texts.sparkSession.read.parquet(*[f"{self.folder}/{kind}{i}" for i in steps])

    def compare(self, pairs: DataFrame) -> None:
        """Add the similar ones of the pairs ``a``-``b`` that were not compared before."""
        ends = [F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")]
        pairs = pairs.select("a", "b", *ends).dropDuplicates(["x", "y"])  # two sets may each have chosen the other
        if self.steps:
            pairs = pairs.join(self._read("pairs", self.steps).select(*ends), ["x", "y"], "left_anti")
        step, read = len(self.steps), self.texts.sparkSession.read
        pairs.select("a", "b").write.parquet(f"{self.folder}/pairs{step}")
        confirmed(read.parquet(f"{self.folder}/pairs{step}"), self.texts, self.size, self.percent).write.parquet(
            f"{self.folder}/links{step}"
        )
        self.steps.append(step)
        if self._groups is None or not read.parquet(f"{self.folder}/links{step}").isEmpty():
            self._new.append(step)

    def compare_closest(self, pairs: DataFrame) -> None:
        """Compare each set ``b`` with the ``CLOSEST`` sets ``a`` that look least ``unlike``: few comparisons join most groups."""
        place = F.row_number().over(Window.partitionBy("b").orderBy("unlike", "a"))
        self.compare(pairs.withColumn("place", place).where(F.col("place") <= CLOSEST))

    def groups(self) -> DataFrame:
        """``set_id`` and ``group`` of every linked set. New links join the groups known before."""
        if self._new:
            edges = self._read("links", self._new)
            if self._groups is not None:
                edges = edges.unionByName(self._groups.toDF("a", "b"))
            self._groups, self._new = connected_components(edges).toDF("set_id", "group"), []
        return self._groups


def still_apart(met: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """``met`` (sets that meet ``by`` some key) where more than one group holds the key.

    Adds each set's ``group``, the largest one there as ``main``, and the number of ``holders`` of the key.
    """
    placed = met.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    counts = placed.groupBy(by, "group").count()
    main = F.max_by("group", F.struct("count", "group")).alias("main")
    split = counts.groupBy(by).agg(main, F.sum("count").alias("holders"), F.count("*").alias("groups"))
    split = split.where("groups > 1").drop("groups")
    return placed.join(split, by)
