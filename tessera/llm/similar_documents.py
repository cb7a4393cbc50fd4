"""Groups of documents whose word shingles overlap, by a prefix-filtered set join.

A document is the set of its distinct five-word shingles. Shingles are ordered from rare to frequent. Two sets that
reach the wanted similarity must share one of the first few shingles in that order, so only documents that meet in such
a prefix are compared, and only if their sizes, the places of the shared shingle and the shingle counts by hash range
still allow enough overlap. Whether those counts are odd or even fits in four words, which the joins by shingle ask first,
and for finer classes in a sketch of ``2 ** SKETCH_BITS`` bits, or of a bit per shingle at least in larger sets, which would
all look alike in a short one. Texts are read only for pairs whose sketches leave room for enough overlap; no similar pair is
ruled out.

Only the groups are wanted, so not all pairs are made. Equal sets are one node. One set under each prefix shingle stands for
the others there. Each set is first compared with the few of these that it meets most often, which joins most of a large
group of near copies with few comparisons per member. Sets left outside are near some members only: about ``FEW`` sets are
drawn under each shingle, and each set left is compared with the closest of them. Then pairs that meet in a prefix and are
still in different groups are compared, which finds every link left. A pair that shares one of the last ``EARLIER`` shingles
before a meeting has met there already, so few pairs come out of that join more than once. Most shared shingles have two
holders only: the first join makes their one pair, so the later ones leave them out.

Documents are compared by their own texts even if they share an identifier or have none; a group in which no row has an
identifier has NULL for it. A text without words, or NULL, is linked with nothing.

The order comes from counts in ``COUNTERS`` hashed counters over all documents, a table of fixed size. Most shingles occur
once and would fill every counter of a large table, so that frequent ones no longer stand out. Each task therefore counts
only what repeats among ``TOGETHER`` shingles. A wrong count only changes the order, which costs time and loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, small, utf8, values
from tessera.llm.shingle_sets import (
    PARITY,
    Links,
    differ_little,
    enough,
    parities,
    row_key,
    shingles,
    still_apart,
    unlike_ranges,
)
from tessera.session import run_dir

SHINGLE = 5
PERCENT = 75
COUNTERS = 1 << 18
TOGETHER = 1 << 21
FEW = 16
EARLIER = 4
SKETCH_BITS = 10
FIRST_MEETING = "not arrays_overlap(x.earlier, y.earlier)"


def _frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """About how many documents hold a repeated shingle, by hashed counter; shingles that occur once count nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(COUNTERS, np.int64), np.empty(TOGETHER, np.uint64), 0

        def add(met: np.ndarray) -> None:
            met.sort()
            same = met[1:] == met[:-1]
            again = met[np.append(same, False) | np.append(False, same)] if len(met) else met
            np.add.at(counts, (again % COUNTERS).view(np.int64), 1)

        for batch in batches:
            for value in values(batch.column(0)):
                own = shingles(value, SHINGLE)
                while len(own):
                    some, own = own[: TOGETHER - size], own[TOGETHER - size :]
                    held[size : size + len(some)] = some
                    size += len(some)
                    if size == TOGETHER:
                        add(held)
                        size = 0
        add(held[:size])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    counted = docs.select(utf8(text).alias("text")).mapInArrow(count, "counter long, n long")
    rows = counted.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(COUNTERS, np.int64)
    table[rows.counter.to_numpy(np.int64)] = rows.n.to_numpy(np.int64)
    return table


def _signatures(spark: SparkSession, frequencies: np.ndarray, text: Column) -> Column:
    """Per text: ``set_id``, ``size``, the ``prefix`` shingles from rare to frequent, ``sketch`` and the ``PARITY`` words."""
    shared = spark.sparkContext.broadcast(frequencies)

    def sign(texts: pa.Array) -> pa.Array:
        sizes, ids, sketches, prefixes, odd = [], [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for value in values(texts):
            own = shingles(value, SHINGLE)
            size, seen = len(own), shared.value[(own % COUNTERS).view(np.int64)]
            keep = size - -(-size * PERCENT // 100) + 1 if size else 0
            prefixes.append((own[np.lexsort((own, seen))[:keep]] >> np.uint64(24)).view(np.int64))
            odd.append(parities(own))
            sketches.append(parities(own, max(SKETCH_BITS, size.bit_length())))
            sizes.append(size)
            ids.append(int.from_bytes(xxhash.xxh3_64_digest(own.tobytes()), "big", signed=True))
        offsets = np.cumsum([len(p) for p in prefixes])
        prefix = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(prefixes)))
        parity = [pa.array(word) for word in np.concatenate(odd).reshape(-1, len(PARITY)).T]
        sketch = pa.array(sketches, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), prefix, sketch, *parity],
            ["set_id", "size", "prefix", "sketch", *PARITY],
        )

    words = ", ".join(f"{name} long" for name in PARITY)
    return F.arrow_udf(sign, f"set_id long, size long, prefix array<long>, sketch array<long>, {words}")(text)


def _meetings(entries: DataFrame) -> DataFrame:
    """The entries of shingles that several sets hold, with ``x``, the set that stands for the others there.

    That set comes first in an order of the shingle's own. ``more`` tells shingles with more than two entries. One sort of the
    entries by shingle finds all of this, so they are shuffled and read once.
    """
    turn = F.col("set_id").bitwiseXOR(F.xxhash64("gram"))
    under = Window.partitionBy("gram").orderBy(turn).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    center = F.struct(F.first("set_id").over(under).alias("set_id"), F.first("at").over(under).alias("at")).alias("x")
    placed = entries.repartition("gram").select(
        "gram", "set_id", "at", center, F.last("set_id").over(under).alias("last"), (F.count("*").over(under) > 2).alias("more")
    )
    return placed.where("x.set_id <> last").drop("last")


def _size(side: Column) -> Column:
    return F.shiftright(side["at"], 32)


def _room(x: Column, y: Column) -> Column:
    """The length and positional filters, for sets that meet in a prefix shingle.

    Similar sets share nothing before their first common shingle, so what follows it in both must be enough. That is asked
    of every meeting, within the join that makes it: a later meeting of a pair passes only if the first one does.
    """
    rest = lambda side: _size(side) - side["at"].bitwiseAND(F.lit(0xFFFFFFFF))
    return enough(F.least(rest(x), rest(y)), _size(x), _size(y), PERCENT)


def _apart(left: DataFrame, others: DataFrame, also: str = "true") -> DataFrame:
    """Sets ``b`` outside the main group of a shingle and ``a`` of other groups that may be similar, and how ``unlike`` they are."""
    x, y, side = F.col("x"), F.col("y"), F.struct(*[name for name in left.columns if name not in ("gram", "main", "holders")])
    pairs = left.where("group <> main").select("gram", side.alias("x")).join(others.select("gram", side.alias("y")), "gram")
    pairs = pairs.where((x.group != y.group) & _room(x, y) & differ_little(x, y, _size(x), _size(y), PERCENT)).where(also)
    return pairs.select(y.set_id.alias("a"), x.set_id.alias("b"), unlike_ranges(x, y).alias("unlike"))


def _folded(sketch: Column, words: Column) -> Column:
    """A sketch, or one of twice the length folded to ``words`` words: its halves are classes that the shorter one joins."""
    halves = F.slice(sketch, F.lit(1), words), F.slice(sketch, words + 1, words)
    return F.when(F.size(sketch) > words, F.zip_with(*halves, lambda v, w: v.bitwiseXOR(w))).otherwise(sketch)


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``-``b`` whose sketches leave room for enough overlap, each once, and how ``unlike`` the sketches are."""
    pairs = pairs.select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.struct("size", "sketch").alias(f"{side}_set")), side)
    x, y = F.col("a_set"), F.col("b_set")
    # The sizes of sets that may be similar are so close that one sketch has at most twice the length of the other.
    words = F.least(F.size(x.sketch), F.size(y.sketch))
    differing = F.zip_with(_folded(x.sketch, words), _folded(y.sketch, words), lambda v, w: F.bit_count(v.bitwiseXOR(w)))
    pairs = pairs.withColumn("unlike", F.aggregate(differing, F.lit(0), lambda total, n: total + n))
    sizes = x["size"], y["size"]
    return pairs.where(enough((sizes[0] + sizes[1] - F.col("unlike")) / 2, *sizes, PERCENT)).select("a", "b", "unlike")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest identifier that links lead to, for every row."""
    spark = docs.sparkSession
    folder = run_dir(spark, "similar")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text"))
    own = own.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    signed = own.select("doc_id", "row", _signatures(spark, _frequencies(docs, text), F.col("text")).alias("s"))
    signed = stored(signed.select("doc_id", "row", "s.*"), "signatures")

    same = [F.min(name).alias(name) for name in ("row", "size", "sketch", *PARITY)]
    sets = stored(signed.groupBy("set_id").agg(F.count("*").alias("n"), *same), "sets")
    # One of several copies stands for all of them.
    copied = small(sets.where("n > 1").select("set_id", F.col("row").alias("first")))
    distinct = signed.join(copied, "set_id", "left").where("first is null or row = first")

    entries = distinct.select("set_id", F.posexplode("prefix").alias("place", "gram"), F.shiftleft("size", 32).alias("size"))
    entries = entries.select("gram", "set_id", F.col("size").bitwiseOR(F.col("place").cast("long")).alias("at"))
    met = stored(_meetings(entries.where("gram is not null")), "meetings")

    y = F.struct("set_id", "at")
    pairs = met.where((F.col("x.set_id") != F.col("set_id")) & _room(F.col("x"), y))
    pairs = stored(_alike(pairs.select(F.col("x.set_id").alias("a"), F.col("set_id").alias("b")), sets), "closest")

    # The one pair of a shingle with two holders is among these pairs if it may be similar.
    met, entry = met.where("more"), ["gram", "set_id", "at"]
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).unionByName(met.select("set_id")).distinct()
    needed = stored(sets.select("set_id", "row").join(ends, "set_id", "left_semi"), "needed")
    texts = own.join(small(needed), "row").select("set_id", "text")
    links = Links(texts, folder, SHINGLE, PERCENT)
    links.compare_closest(pairs)

    odd = small(sets.select("set_id", *PARITY).join(met.select("set_id").distinct(), "set_id", "left_semi"))
    left = stored(still_apart(met.select(*entry), links.groups(), "gram").join(odd, "set_id"), "left")
    drawn = F.pmod(F.xxhash64("set_id", "gram"), F.ceil(F.col("holders") / FEW)) == 0
    links.compare_closest(_alike(_apart(left, left.where(drawn)), sets))

    split = still_apart(left.select(*entry), links.groups(), "gram").drop("holders")
    before = Window.partitionBy("set_id").orderBy("at").rowsBetween(-EARLIER, -1)
    # The parities come last, so that the shuffle by set goes without them.
    split = stored(split.withColumn("earlier", F.collect_list("gram").over(before)).join(odd, "set_id"), "split")
    rest = _alike(_apart(split, split, FIRST_MEETING), sets).unionByName(pairs)
    for side in ("a", "b"):
        groups = links.groups().select(F.col("set_id").alias(side), F.col("group").alias(f"{side}_group"))
        rest = rest.join(groups, side, "left").withColumn(f"{side}_group", F.coalesce(f"{side}_group", side))
    rest = rest.where("a_group <> b_group")
    links.compare(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    grouped = signed.select("doc_id", "set_id", "size").join(links.groups(), "set_id", "left")
    grouped = grouped.select("doc_id", "size", F.coalesce("group", "set_id").alias("group"))
    least = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def similar_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(documents(spark, root))
