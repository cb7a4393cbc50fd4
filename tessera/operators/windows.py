"""Sliding event-time windows computed from panes.

A 300 s window sliding by 5 s puts every event in 60 windows. Exploding each raw event into its 60 windows
multiplies the shuffle by 60. Counting per 5 s pane first collapses all events of a pane and key into one row,
combined on the map side, and only those pane counts are spread into the windows that contain the pane. The
pane counts are range-partitioned by (key, pane) before spreading, so neighbouring panes of a key meet in one
task and their shared windows are summed there; what crosses the final shuffle is then close to the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS = 1_000_000


def pane_index(ts: Column, slide_seconds: int) -> Column:
    """Index of the slide-sized pane holding ``ts``, counted from the epoch.

    The numerator is an exact multiple of the slide, so the quotient is an exact integer (also before 1970).
    """
    us = F.unix_micros(ts)
    slide = F.lit(slide_seconds * _MICROS)
    return ((us - F.pmod(us, slide)) / slide).cast("long")


def sliding_window_counts(
    df: DataFrame,
    ts: str,
    key: str,
    length_seconds: int = 300,
    slide_seconds: int = 5,
    count_name: str = "total",
) -> DataFrame:
    """Occurrences of each ``key`` in every window [start, start + length) whose start is a multiple of the slide.

    Returns ``window_start, window_end, key, count`` with one row per window and key that has an occurrence; the
    result equals grouping by ``window(ts, length, slide)``.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    per_window = length_seconds // slide_seconds
    slide_us = slide_seconds * _MICROS
    pane = pane_index(F.col(ts), slide_seconds)
    panes = (
        df.where(F.col(ts).isNotNull())
        .groupBy(pane.alias("_pane"), F.col(key))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Consecutive panes of one key in one task, so the partial aggregation below folds most of the 60-fold
    # spread before the shuffle; sampled range bounds also cut a very frequent key across several tasks.
    panes = panes.repartitionByRange(F.col(key), F.col("_pane"))
    spread = panes.select(
        F.explode(F.sequence(F.col("_pane") - F.lit(per_window - 1), F.col("_pane"))).alias("_start_pane"),
        F.col(key),
        F.col("_n"),
    )
    counts = spread.groupBy("_start_pane", key).agg(F.sum("_n").alias(count_name))
    start = F.timestamp_micros(F.col("_start_pane") * F.lit(slide_us))
    return counts.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {length_seconds} SECONDS")).alias("window_end"),
        F.col(key),
        F.col(count_name).cast("long").alias(count_name),
    )
