"""Positions, ranks and top-k.

A global ``row_number()`` window moves every row into one task. ``with_position`` numbers rows in a total order
without that: a range-partitioned sort, a per-partition index, and a prefix sum over the (few) partition counts.
Ranks that are defined only within a bounded set (the top 40 of a day, the years of a report) use plain windows
after the set has been cut to size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index within a partition in its low 33 bits


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``, which must be a total order (end it with a unique key).

    The sorted, indexed rows are checkpointed to the session's checkpoint folder before the partition offsets
    are taken, so the index cannot change between the two uses even if an executor is lost and work is redone.
    The offsets table has one row per partition and is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    indexed = df.orderBy(*_as_cols(order)).withColumn("_row_id", F.monotonically_increasing_id())
    indexed = indexed.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = indexed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = indexed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.col("_offset") + local + F.lit(1)).cast("long").alias(name))


def with_running_total(
    df: DataFrame, order: Sequence[str], amount: str, name: str, within: Sequence[str] = (), whole: str = "_whole"
) -> DataFrame:
    """Add the running total of ``amount`` in ``order``, which must be a total order, and as ``whole`` the last of them.

    Totals start anew in every group of ``within``, the first columns of ``order``. Like ``with_position``: they run within
    the partitions of one sort. Only groups that go on in another partition need the sums found there, which are at most two
    rows per partition and are broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    piece, group = Window.partitionBy("_part", *within).orderBy(*order), Window.partitionBy(*within)
    sums = placed.groupBy("_part", *within).agg(F.sum(amount).alias("_sum"))
    before = F.sum("_sum").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(
        F.col("_part").alias("_in"), *[F.col(k).alias(f"_in_{k}") for k in within], before.alias("_before"),
        F.sum("_sum").over(group).alias("_all"), F.count("*").over(group).alias("_parts"),
    )
    same = [F.col("_part") == F.col("_in"), *[F.col(k).eqNullSafe(F.col(f"_in_{k}")) for k in within]]
    every = piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = placed.select("*", F.sum(amount).over(piece).alias(name), F.sum(amount).over(every).alias(whole))
    totals = totals.join(F.broadcast(sums.where("_parts > 1")), same, "left")
    return totals.select(
        *df.columns, (F.col(name) + F.coalesce("_before", F.lit(0))).alias(name), F.coalesce("_all", whole).alias(whole)
    )


def dense_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Dense rank of ``value`` descending (largest is 1), as a (value, rank) lookup table.

    Ranks are taken over the distinct values, so the work grows with the number of distinct values, and the
    numbering itself is distributed by ``with_position``. NULL values get no rank.
    """
    distinct_values = df.select(value).where(F.col(value).isNotNull()).distinct()
    return with_position(distinct_values, [F.col(value).desc()], name=name)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank; ties at the cut are not extended.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by one merge of at most k rows per partition,
    so the numbering window afterwards sees at most ``k`` rows.
    """
    cols = _as_cols(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("long"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank; Spark plans a per-partition group limit first."""
    w = Window.partitionBy(*group).orderBy(*_as_cols(order))
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)


def average_rank(df: DataFrame, value: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Ascending rank where tied values share the mean of their positions (10, 20, 20, 30 -> 1, 2.5, 2.5, 4).

    NULL values get a NULL rank and do not take a position. Without ``partition_by`` the window is global, so
    call it on a set that is already cut to a bounded size.
    """
    keyed = df.withColumn("_present", F.col(value).isNotNull())
    order_w = Window.partitionBy(*partition_by, "_present").orderBy(F.col(value).asc())
    tie_w = Window.partitionBy(*partition_by, "_present", value)
    ranked = keyed.withColumn(
        name,
        F.when(
            F.col("_present"),
            F.rank().over(order_w) + (F.count(F.lit(1)).over(tie_w) - F.lit(1)) / F.lit(2.0),
        ).cast("double"),
    )
    return ranked.drop("_present")
