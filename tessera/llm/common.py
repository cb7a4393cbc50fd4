"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The landed documents, all columns."""
    return spark.read.parquet(table_path(root, "documents"))


def utf8(text: str | Column) -> Column:
    """A text column as its UTF-8 bytes; NULL is the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def plain(text: str | Column) -> Column:
    """A text column with NULL as the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit(""))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for rows whose identifier, as text, falls into the test fold by CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def slices(array: pa.Array, size: int = 256, limit: int = 1_000_000) -> Iterator[list]:
    """The Python values of an array of texts, bytes or lists, up to ``size`` and about ``limit`` bytes or entries at a time.

    That keeps memory flat.
    """
    lengths = pc.list_value_length(array) if pa.types.is_nested(array.type) else pc.binary_length(array)
    ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(array):
        full = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right"))
        stop = min(max(full, start + 1), start + size, len(array))
        yield array.slice(start, stop - start).to_pylist()
        start = stop


def values(array: pa.Array) -> Iterator:
    """The Python values of an Arrow array, one by one."""
    for some in slices(array):
        yield from some


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; position ``i`` is the run that starts there."""
    count = max(len(hashes) - size + 1, 0)
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def small(df: DataFrame, rows: int = 400_000) -> DataFrame:
    """``df`` marked for broadcast if a count shows at most ``rows`` narrow rows; else Spark picks the join itself."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
