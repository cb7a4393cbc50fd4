"""Writers: reports, tables and partitioned stores.

Single-file output is opt-in (``write_csv_report``): it funnels the final stage through one task and is meant for
small, already aggregated reports. Everything else writes in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A header, quotes escaped by doubling, and edge spaces kept. NULL is an empty cell, the empty text a quoted one.
EXACT_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_report(df: DataFrame, path: str, order: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with one headed CSV file, rows in ``order``.

    Quotes are escaped by doubling so the file reads back with any RFC 4180 reader.
    """
    out = df.orderBy(*order) if order else df
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .options(**EXACT_CSV)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV part files, one per partition."""
    df.write.mode("overwrite").options(**EXACT_CSV).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_json_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with JSON Lines documents, one nested row per line."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], order: Sequence[str] = ()) -> None:
    """Replace exactly the partitions present in ``df`` and leave every other partition of ``path`` alone.

    ``order`` names columns by which the rows of a partition are sorted, within its files and from file to file.

    Rows are range-partitioned on the partition columns plus a hash of the whole row before writing. The range
    boundaries come from a sample, so a small partition lands whole in one task (one file), while a partition
    holding a large share of the rows is cut into several tasks instead of one oversized writer.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    clustered = df.repartitionByRange(*[F.col(c) for c in (*partition_by, *order)], spread)
    if order:
        clustered = clustered.sortWithinPartitions(*partition_by, *order)
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def file_name(name: str, suffix: str) -> str:
    """A file name that holds any name: what a path or Spark's file listing can't take is written as %XX."""
    return re.sub(r"^[._]|[\x00-\x1f\x7f/%:]", lambda found: f"%{ord(found[0]):02X}", name) + suffix


def write_named_files(df: DataFrame, folder: str, name: str, text: str, suffix: str) -> int:
    """Write each row's ``text`` to a file named after its ``name`` and return how many; tasks write in parallel.

    A repeated task writes the same files again. ``sources.read_named_files`` recovers the names.
    """
    target = re.sub("^file:/+", "/", folder.rstrip("/"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(target)
        system.create_dir(path, recursive=True)
        for batch in batches:
            for own, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with system.open_output_stream(f"{path}/{file_name(own, suffix)}") as file:
                    file.write(value.encode())
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], ["n"])

    return df.select(name, text).mapInArrow(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
