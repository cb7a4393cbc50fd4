"""A table that a stream writes batch by batch, in a bounded number of folders.

Every micro-batch replaces the folder of its slot, ``level=0/slot=N``, so a batch that is repeated after a failure never
appears twice. After ``merge_every`` batches their slots are merged into one folder of the next level, after as many of those
into one of the level above, and so on: a year of 5-second batches takes a few hundred folders instead of six million.

Merging happens between two batches of the running stream, and nothing is deleted for it. Rows carry their batch, and a small
record per level says up to which batch its rows have moved on. Readers take each batch from the one level where it counts.
The record is written after the merged folder, and the merged slots are not reused before that. An interrupted merge
therefore changes nothing: the stream repeats its last batch and the merge with it. A reader has ``merge_every`` batches of
time before the folders of its plan are reused.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.sources.readers import empty_table

MERGE_EVERY = 60
_RECORDS = "_merged"
_NOTHING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _merged(spark: SparkSession, table: str) -> dict[int, int]:
    """The last batch whose rows have left each level."""
    try:
        records = spark.read.option("recursiveFileLookup", True).schema("upto long, level int").json(f"{table}/{_RECORDS}")
        return {row.level: row.upto for row in records.groupBy("level").agg(F.max("upto").alias("upto")).collect()}
    except AnalysisException as err:
        if not any(reason in str(err) for reason in _NOTHING):
            raise
        return {}


def _record(spark: SparkSession, table: str, level: int, upto: int, copy: int) -> None:
    """Two records per level take turns, so one is always whole."""
    record = spark.range(1).select(F.lit(upto).cast("long").alias("upto"), F.lit(level).alias("level"))
    record.coalesce(1).write.mode("overwrite").json(f"{table}/{_RECORDS}/level_{level}_{copy}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows written so far, with their ``batch_id``."""
    moved = _merged(spark, table)
    try:
        rows = spark.read.schema(f"{schema}, batch_id long").parquet(table)
        rows.select("level")
    except AnalysisException as err:
        if not any(reason in str(err) for reason in (*_NOTHING, "UNRESOLVED_COLUMN")):
            raise
        return empty_table(spark, f"{schema}, batch_id long")
    last, batch = max(moved, default=-1) + 1, F.col("batch_id")
    counts = [
        (F.col("level") == level) & (batch > moved.get(level, -1)) & (F.lit(level == 0) | (batch <= moved.get(level - 1, -1)))
        for level in range(last + 1)
    ]
    return rows.where(reduce(or_, counts)).drop("level", "slot")


def write_batch(rows: DataFrame, table: str, batch_id: int, slot: int) -> None:
    """Replace what a level-0 slot holds by one batch."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    numbered.write.mode("overwrite").parquet(f"{table}/level=0/slot={slot}")


def append_batch(rows: DataFrame, table: str, batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Write one micro-batch and merge the slots that are full. ``merge_every`` must stay the same for a table."""
    spark = rows.sparkSession
    write_batch(rows, table, batch_id, batch_id % merge_every)
    level, span = 0, merge_every
    while (batch_id + 1) % span == 0:
        turn = (batch_id + 1) // span - 1
        if _merged(spark, table).get(level, -1) < batch_id:
            full = spark.read.parquet(*[f"{table}/level={level}/slot={slot}" for slot in range(merge_every)])
            full = full.where((F.col("batch_id") > batch_id - span) & (F.col("batch_id") <= batch_id))
            full.hint("rebalance").write.mode("overwrite").parquet(f"{table}/level={level + 1}/slot={turn % merge_every}")
            _record(spark, table, level, batch_id, turn % 2)
        level, span = level + 1, span * merge_every
