"""Hashtag jobs on a live post stream (Structured Streaming).

The batch transforms of ``tessera.plans.hashtags`` are reused unchanged on a streaming DataFrame:

* ``start_keyword_posts`` appends the kept posts to a Parquet table through the file sink, whose commit log
  makes every row land exactly once across failures and restarts.
* ``start_post_landing`` lands every post once, however often and however late it is delivered.
* ``start_window_counts`` keeps a running count per (5 s pane, hashtag), then per (300 s window sliding by 5 s,
  hashtag) by chaining two event-time aggregations (the pane's ``window_time`` is the second one's time). The
  panes are the combine step: each event is counted once, and only pane counts are spread over the 60
  windows holding them, next to those of neighbouring panes. With a watermark, append mode delivers each window
  once, complete, after the watermark passes its end; rows up to the watermark delay late still count.
* Each micro-batch is written by ``foreachBatch`` to a ``batch_table``: a batch retried after a failure replaces its own
  output, so nothing is written twice, and the folders of old batches are merged while the stream runs. ``top`` ranks
  each finished window's hashtags in that batch and keeps the first ``top``.
* ``batch_report`` tells from a query's progress records whether its batches keep up with the trigger.

A stream never ends, so append mode keeps the newest windows (those ending after the watermark) open. When a
bounded input is fully processed, ``finish_window_counts`` closes it: it computes exactly the windows the
stream has not written, from the source rows that can reach them, writes them as one more folder, and records
that in a marker so a rerun or a later restart never writes those windows again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.windows import sliding_window_counts
from tessera.plans.hashtags import KEYWORD, LANGS, SLIDE_SECONDS, TOP, WINDOW_SECONDS, hashtags, keyword_posts, rank_windows
from tessera.sources.readers import table_path
from tessera.sources.schemas import POSTS
from tessera.streaming.batch_table import MERGE_EVERY, append_batch, read_batches, write_batch

DEFAULT_WATERMARK = "30 minutes"
MICRO_BATCH = "5 seconds"
# Batch and slot of the windows written when a bounded stream is closed; no stream reaches them.
_CLOSING_BATCH = 1 << 60
_CLOSING_SLOT = -1
_FINAL_MARKER = "_closed"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, hashtag string, total bigint"
RANKED_SCHEMA = WINDOW_SCHEMA + ", rank bigint"


def read_post_stream(spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Posts arriving as Parquet files under ``source``, oldest file first, with the declared schema.

    Each micro-batch takes every file that arrived since the last one, unless ``max_files`` caps it (a cap
    smaller than the arrival rate makes the stream fall behind).
    """
    reader = spark.readStream.schema(POSTS)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def read_post_files(spark: SparkSession, source: str, glob: str | None = None) -> DataFrame:
    """The same files read as a batch table (used to close a bounded stream)."""
    reader = spark.read.schema(POSTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# --- kept posts ---------------------------------------------------------------------------------------------


def start_keyword_posts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    keyword: str = KEYWORD,
    langs: Sequence[str] = LANGS,
    glob: str | None = None,
    available_now: bool = False,
    interval: str = MICRO_BATCH,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the posts that mention ``keyword`` in one of ``langs`` to the Parquet table ``table``."""
    posts = read_post_stream(spark, source, glob, max_files)
    kept = keyword_posts(posts, keyword, langs).select("post_id", "ts", "text")
    writer = kept.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


def start_post_landing(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    available_now: bool = False,
    interval: str = MICRO_BATCH,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each post to the Parquet table ``table`` when its ``post_id`` is first delivered.

    A repeat may come at any time, so the identifiers seen are kept for good, in state split by identifier; use the RocksDB
    state store once they outgrow executor memory.
    """
    posts = read_post_stream(spark, source, glob, max_files).dropDuplicates(["post_id"])
    writer = posts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


# --- windowed counts --------------------------------------------------------------------------------------


def stream_window_counts(
    tags: DataFrame, watermark: str = DEFAULT_WATERMARK, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Finished (window, hashtag) counts of a streaming hashtag DataFrame, emitted once per window."""
    panes = (
        tags.withWatermark("ts", watermark)
        .groupBy(F.window("ts", f"{slide} seconds").alias("pane"), "hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A hashtag's panes of one hour meet in one task. There the windows that they share are summed before the shuffle, and a
    # hashtag that never stops is still dealt out by the hour.
    panes = panes.repartition("hashtag", F.date_trunc("hour", "pane.start"))
    windows = panes.groupBy(
        F.window(F.window_time("pane"), f"{length} seconds", f"{slide} seconds").alias("w"), "hashtag"
    ).agg(F.sum("n").alias("total"))
    return windows.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag",
        F.col("total").cast("long").alias("total"),
    )


def _read_marker(spark: SparkSession, table: str) -> dict | None:
    """The closing record of a window table, or None while the stream is open. Read through Spark, so the
    table may live on any shared file system."""
    try:
        rows = spark.read.schema("folder string, watermark string").json(f"{table}/{_FINAL_MARKER}").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    return rows[0].asDict() if rows else None


def _write_marker(spark: SparkSession, table: str, folder: str, watermark: str | None) -> None:
    record = spark.range(1).select(F.lit(folder).alias("folder"), F.lit(watermark).cast("string").alias("watermark"))
    record.coalesce(1).write.mode("overwrite").json(f"{table}/{_FINAL_MARKER}")


def _closed_windows(spark: SparkSession, table: str) -> DataFrame | None:
    marker = _read_marker(spark, table)
    if marker is None:
        return None
    return spark.read.parquet(f"{table}/{marker['folder']}").select("window_start").distinct()


def _batch_writer(table: str, top: int | None, merge_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch
        closed = _closed_windows(batch.sparkSession, table)
        if closed is not None:
            out = out.join(closed, "window_start", "left_anti")
        if top is not None:
            out = rank_windows(out, top)
        append_batch(out, table, batch_id, merge_every)

    return write


def start_window_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    keyword: str = KEYWORD,
    langs: Sequence[str] = LANGS,
    watermark: str = DEFAULT_WATERMARK,
    top: int | None = None,
    glob: str | None = None,
    available_now: bool = False,
    interval: str = MICRO_BATCH,
    max_files: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Write every finished window's hashtag counts (or its ``top`` hashtags, ranked) to ``table``.

    The folders of ``merge_every`` batches become one while the stream runs.
    """
    tags = hashtags(read_post_stream(spark, source, glob, max_files), keyword, langs)
    counts = stream_window_counts(tags, watermark)
    writer = (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(table, top, merge_every))
    )
    return _trigger(writer, available_now, interval).start()


def read_window_table(spark: SparkSession, table: str, ranked: bool = False) -> DataFrame:
    """All windows written so far."""
    return read_batches(spark, table, RANKED_SCHEMA if ranked else WINDOW_SCHEMA).drop("batch_id")


def _stream_windows(spark: SparkSession, table: str) -> DataFrame:
    """Starts of the windows that the stream itself has written."""
    written = read_batches(spark, table, WINDOW_SCHEMA)
    return written.where(F.col("batch_id") != _CLOSING_BATCH).select("window_start").distinct()


def batch_report(spark: SparkSession, query: StreamingQuery, interval: float = 5.0) -> DataFrame:
    """One row per recent micro-batch of a query: its input rows, how long it took, and whether that fits the interval."""
    records = [
        (p["batchId"], p["timestamp"], p["numInputRows"], p["durationMs"].get("triggerExecution", 0) / 1000)
        for p in query.recentProgress
    ]
    report = spark.createDataFrame(records, "batch_id long, started string, input_rows long, seconds double")
    report = report.withColumn("started", F.to_timestamp("started"))
    return report.groupBy("batch_id").agg(
        F.min("started").alias("started"), F.max("input_rows").alias("input_rows"), F.max("seconds").alias("seconds"),
        (F.max("seconds") <= interval).alias("in_time"),
    )


def stop_when_idle(query: StreamingQuery) -> None:
    """Stop a running query between two batches, once everything that has arrived is processed."""
    query.processAllAvailable()
    while query.status["isTriggerActive"]:
        time.sleep(0.05)
    query.stop()


def _last_watermark(query: StreamingQuery) -> dt.datetime | None:
    for progress in reversed(query.recentProgress or []):
        mark = (progress.get("eventTime") or {}).get("watermark")
        if mark:
            return dt.datetime.strptime(mark, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
    return None


def finish_window_counts(
    spark: SparkSession,
    query: StreamingQuery,
    source: str,
    table: str,
    keyword: str = KEYWORD,
    langs: Sequence[str] = LANGS,
    top: int | None = None,
    glob: str | None = None,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
) -> None:
    """Close a bounded stream: write the windows it has not written yet, once.

    Only windows ending after the stream's last watermark (less one window of slack) can be missing; they are
    computed from the source rows that reach them, minus the windows already in the table. A table that was
    already closed is left as it is.
    """
    if _read_marker(spark, table) is not None:
        return
    query.awaitTermination()
    mark = _last_watermark(query)
    cutoff = None if mark is None else mark - dt.timedelta(seconds=2 * length)
    posts = read_post_files(spark, source, glob)
    if cutoff is not None:
        posts = posts.where(F.col("ts") >= F.lit(cutoff - dt.timedelta(seconds=length)))
    counts = sliding_window_counts(hashtags(posts, keyword, langs), "ts", "hashtag", length, slide, "total")
    if cutoff is not None:
        counts = counts.where(F.col("window_end") > F.lit(cutoff))
    # A window the stream wrote is complete, so windows are compared whole, not per hashtag.
    # An interrupted close may have left its own folder; that one is written anew.
    written = _stream_windows(spark, table)
    if cutoff is not None:
        written = written.where(F.col("window_start") > F.lit(cutoff - dt.timedelta(seconds=length)))
    missing = counts.join(written, "window_start", "left_anti")
    if top is not None:
        missing = rank_windows(missing, top)
    write_batch(missing, table, _CLOSING_BATCH, _CLOSING_SLOT)
    _write_marker(spark, table, f"level=0/slot={_CLOSING_SLOT}", None if mark is None else mark.isoformat())


# --- jobs over a folder of landed tables ------------------------------------------------------------------


def _landed_posts(root: str) -> str:
    """The posts table below ``root`` as a stream source.

    The table may be one file or a folder of files. A stream takes a single file only by a pattern.
    """
    return f"{table_path(root, 'posts')[:-1]}[t]"


def _run_windows(spark: SparkSession, root: str, top: int | None) -> DataFrame:
    from tessera.session import run_dir

    base = run_dir(spark, "hashtag-stream")
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    source = _landed_posts(root)
    query = start_window_counts(spark, source, table, checkpoint, top=top)
    stop_when_idle(query)
    finish_window_counts(spark, query, source, table, top=top)
    return read_window_table(spark, table, ranked=top is not None)


def hashtag_window_counts_stream_query(spark: SparkSession, root: str) -> DataFrame:
    return _run_windows(spark, root, None)


def trending_hashtags_stream_query(spark: SparkSession, root: str) -> DataFrame:
    return _run_windows(spark, root, TOP)


def keyword_posts_stream_query(spark: SparkSession, root: str) -> DataFrame:
    from tessera.session import run_dir

    base = run_dir(spark, "keyword-posts")
    query = start_keyword_posts(spark, _landed_posts(root), f"{base}/table", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.schema("post_id long, ts timestamp, text string").parquet(f"{base}/table")


def posts_landing_stream_query(spark: SparkSession, root: str) -> DataFrame:
    from tessera.session import run_dir

    base = run_dir(spark, "post-landing")
    query = start_post_landing(spark, _landed_posts(root), f"{base}/table", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.schema(POSTS).parquet(f"{base}/table")
