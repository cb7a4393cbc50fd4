"""Near-duplicate groups by min-max hashing.

A document is the set of its distinct three-word shingles. Each of ``PERMUTATIONS`` random orders of all shingles gives two
values of its signature, the first and the last shingle of the set in that order, so a signature needs half as many hash
evaluations as with minima alone. Two sets agree in a value with the probability of their Jaccard similarity. Signatures are
cut into ``BANDS`` bands of ``ROWS`` values, and only sets that share a whole band are compared: a pair at the wanted
similarity shares none once in two million cases. One bit of each value makes a sketch of 128 bits, whose differences
estimate the similarity before any text is read. A link counts only when the whole sets confirm it.

Only the groups are wanted, so not all pairs are made. Equal sets are one node. In every band one random member stands for
the rest, and each set is first compared with the closest few of the members that stand for its bands. Then every pair is
compared that shares a band, still lies in different groups and looks similar enough by its sketches and by how many hash
ranges hold an odd number of shingles in one set only; that finds the links left.

A document without words is linked with nothing and is a group of its own. Repeated rows and rows that share an identifier
are compared by their own texts. A row without an identifier takes part as well; a group in which no row has one has NULL
for its identifier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, small, utf8, values
from tessera.llm.shingle_sets import PARITY, Links, differ_little, parities, row_key, shingles, still_apart
from tessera.session import run_dir

SHINGLE = 3
PERCENT = 85
PERMUTATIONS = 64
ROWS = 5
BANDS = 2 * PERMUTATIONS // ROWS
# Sketch bits that may differ. Similar sets differ in 10 of 128 on average, and in more than this once in 10^8 cases.
MOST_UNLIKE = 32
_CHUNK = 2048
# Odd factors permute the 64-bit shingle hashes.
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(own: np.ndarray) -> np.ndarray:
    """The smallest shingle under every permutation, then the largest ones."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(own), _CHUNK):
        permuted = own[start : start + _CHUNK] * _FACTORS[:, None]
        least, most = np.minimum(least, permuted.min(1)), np.maximum(most, permuted.max(1))
    return np.concatenate([least, most])


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; bands at different places never share a key."""
    rows = signatures[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = (keys ^ (keys >> np.uint64(31)) ^ rows[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def _sign(texts: pa.Array) -> pa.Array:
    ids, sizes, signatures, odd = [], [], [], [np.empty(0, np.int64)]
    for value in values(texts):
        own = shingles(value, SHINGLE)
        ids.append(int.from_bytes(xxhash.xxh3_64_digest(own.tobytes()), "big", signed=True))
        sizes.append(len(own))
        signatures.append(signature(own))
        odd.append(parities(own))
    table = np.array(signatures, np.uint64).reshape(-1, 2 * PERMUTATIONS)
    bits = np.packbits((table >> np.uint64(28)).astype(np.uint8) & 1, axis=1).view(np.int64)
    used = np.array(sizes, np.int64) > 0
    keys = band_keys(table)[used].ravel()
    bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(used * BANDS)]), pa.int32()), pa.array(keys))
    columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bits[:, 0]), pa.array(bits[:, 1]), bands]
    columns += [pa.array(word) for word in np.concatenate(odd).reshape(-1, len(PARITY)).T]
    return pa.StructArray.from_arrays(columns, ["set_id", "size", "low", "high", "bands", *PARITY])


def _unlike(x: str, y: str) -> Column:
    """How many sketch bits of two sets differ."""
    return sum(F.bit_count(F.col(f"{x}.{word}").bitwiseXOR(F.col(f"{y}.{word}"))) for word in ("low", "high"))


def _plausible(x: str, y: str) -> Column:
    """Whether sizes and sketches allow the wanted similarity."""
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes)) & (_unlike(x, y) <= MOST_UNLIKE)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest identifier that links lead to) and ``kept`` for every row.

    ``kept`` marks the rows whose identifier stands for their group.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    words = ", ".join(f"{name} long" for name in PARITY)
    sign = F.arrow_udf(_sign, f"set_id long, size long, low long, high long, bands array<long>, {words}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text"))
    own = own.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    signed = stored(own.select("doc_id", "row", sign("text").alias("s")).select("doc_id", "row", "s.*"), "signatures")

    # One row stands for all with the same set.
    same = [F.min(name).alias(name) for name in ("size", "low", "high", *PARITY)]
    sets = signed.where("size > 0").groupBy("set_id").agg(F.min("row").alias("row"), F.count("*").alias("n"), *same)
    sets = stored(sets, "sets")
    copied = small(sets.where("n > 1").select("set_id", F.col("row").alias("first")))
    distinct = signed.join(copied, "set_id", "left").where("first is null or row = first")

    entries = distinct.select("set_id", F.explode("bands").alias("band"))
    turn = F.xxhash64("set_id", "band")
    shared = entries.groupBy("band").agg(
        F.min_by("set_id", turn).alias("center"), F.min("set_id").alias("first"), F.max("set_id").alias("last")
    )
    met = stored(entries.join(shared.where("first <> last").select("band", "center"), "band"), "meetings")

    needed = sets.join(met.select("set_id").distinct(), "set_id", "left_semi")
    needed = stored(needed.select("set_id", "row", F.struct("size", "low", "high").alias("sketch"), *PARITY), "needed")
    texts = own.join(small(needed.select("set_id", "row")), "row").select("set_id", "text")

    def sketched(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            sketches = needed.select(F.col("set_id").alias(side), F.col("sketch").alias(f"{side}_sketch"))
            pairs = pairs.join(sketches, side)
        close = pairs.where(_plausible("a_sketch", "b_sketch"))
        return close.withColumn("unlike", _unlike("a_sketch", "b_sketch")).drop("a_sketch", "b_sketch")

    pairs = met.where("set_id <> center").select(F.col("center").alias("a"), F.col("set_id").alias("b")).distinct()
    links = Links(texts, folder, SHINGLE, PERCENT)
    links.compare_closest(stored(sketched(pairs), "closest"))

    placed = still_apart(met.select("band", "set_id"), links.groups(), "band").join(needed.drop("row"), "set_id")
    placed = placed.withColumn("bands", F.collect_set("band").over(Window.partitionBy("set_id")))
    placed = stored(placed.select("band", "main", F.struct("set_id", "group", "sketch.*", *PARITY, "bands").alias("x")), "split")
    apart = placed.where("x.group <> main").join(placed.select("band", F.col("x").alias("y")), "band")
    x, y = F.col("x"), F.col("y")
    apart = apart.where((x.group != y.group) & _plausible("x", "y") & differ_little(x, y, x["size"], y["size"], PERCENT))
    # A pair comes out only in the first of the bands it shares.
    apart = apart.where(F.col("band") == F.array_min(F.array_intersect(x.bands, y.bands)))
    links.compare(apart.select(F.least(x.set_id, y.set_id).alias("a"), F.greatest(x.set_id, y.set_id).alias("b")).distinct())

    grouped = signed.select("doc_id", "set_id", "size").join(links.groups(), "set_id", "left")
    grouped = grouped.select("doc_id", "size", F.coalesce("group", "set_id").alias("group"))
    least = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return grouped.join(least, "group", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stands for it."""
    return near_duplicates(documents(spark, root))
