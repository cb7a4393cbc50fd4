from __future__ import annotations

import os
import re
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from support import scale_dir, spark_rows

from tessera.plans import hashtags as ht
from tessera.sources.readers import read_table
from tessera.streaming import batch_table
from tessera.streaming import hashtags as sh


def _stage_chunks(src_root: str, dest: str, parts: int) -> list[str]:
    """Split the posts table into ``parts`` files in arrival (file) order."""
    table = pq.read_table(os.path.join(src_root, "posts.parquet"))
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _dupes(rows):
    keys = [(r[0], r[2]) for r in rows]
    return len(keys) - len(set(keys))


@pytest.mark.parametrize("top", [None, 20])
def test_stream_with_restart_equals_batch(spark, tmp_path, top):
    root = scale_dir("sf0.01")
    staged = _stage_chunks(root, str(tmp_path / "staged"), 6)
    source = tmp_path / "source"
    source.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for p in staged[:3]:
        shutil.copy(p, source)
    first = sh.start_window_counts(spark, str(source), table, ckpt, top=top, available_now=True, max_files=1, merge_every=2)
    first.awaitTermination()
    assert len(first.recentProgress) >= 3
    time.sleep(1)
    for p in staged[3:]:
        shutil.copy(p, source)
    second = sh.start_window_counts(spark, str(source), table, ckpt, top=top, available_now=True, max_files=1, merge_every=2)
    sh.finish_window_counts(spark, second, str(source), table, top=top)
    sh.finish_window_counts(spark, second, str(source), table, top=top)
    got = spark_rows(sh.read_window_table(spark, table, ranked=top is not None))
    tags = ht.hashtags(read_table(spark, root, "posts"))
    want_df = ht.trending_hashtags(tags) if top else ht.hashtag_window_counts(tags)
    want = spark_rows(want_df)
    assert _dupes(got) == 0
    assert got == want


def test_shared_windows_are_summed_before_the_shuffle(spark):
    # Made-up hashtags for the test: one in every pane of two hours, one now and then, and rows without a hashtag or time.
    rows = [("#busy", 5 * i) for i in range(1440)] + [("#rare", 700 * i) for i in range(9)] + [(None, 30), ("#lost", None)]
    tags = spark.createDataFrame(rows, "hashtag string, at long").select("hashtag", F.timestamp_seconds("at").alias("ts"))
    counts = sh.stream_window_counts(tags.repartition(5))
    assert spark_rows(counts) == spark_rows(ht.hashtag_window_counts(tags))
    plan = counts._jdf.queryExecution().executedPlan()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan.toString())
    assert len(shuffles) >= 2 and any("date_trunc(hour" in keys for keys in shuffles)


def test_registered_stream_queries_equal_batch(spark):
    root = scale_dir("sf0.001")
    tags = ht.hashtags(read_table(spark, root, "posts"))
    assert spark_rows(sh.hashtag_window_counts_stream_query(spark, root)) == spark_rows(ht.hashtag_window_counts(tags))
    assert spark_rows(sh.trending_hashtags_stream_query(spark, root)) == spark_rows(ht.trending_hashtags(tags))


def test_registered_stream_queries_read_a_table_of_several_files(spark, tmp_path):
    root = scale_dir("sf0.001")
    _stage_chunks(root, str(tmp_path / "posts.parquet"), 3)
    posts, split = read_table(spark, root, "posts"), str(tmp_path)
    kept = ht.keyword_posts(posts).select("post_id", "ts", "text")
    assert sorted(spark_rows(sh.keyword_posts_stream_query(spark, split))) == sorted(spark_rows(kept))
    assert spark_rows(sh.posts_landing_stream_query(spark, split)) == spark_rows(posts.distinct())
    counts = ht.hashtag_window_counts(ht.hashtags(posts))
    assert spark_rows(sh.hashtag_window_counts_stream_query(spark, split)) == spark_rows(counts)


def test_no_kept_posts_is_an_empty_table(spark, tmp_path):
    (tmp_path / "posts.parquet").mkdir()
    assert sh.keyword_posts_stream_query(spark, str(tmp_path)).collect() == []


def test_keyword_posts_exactly_once_across_restart(spark, tmp_path):
    root = scale_dir("sf0.01")
    staged = _stage_chunks(root, str(tmp_path / "staged"), 4)
    source = tmp_path / "source"
    source.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    shutil.copy(staged[0], source)
    sh.start_keyword_posts(spark, str(source), table, ckpt, available_now=True).awaitTermination()
    for p in staged[1:]:
        shutil.copy(p, source)
    sh.start_keyword_posts(spark, str(source), table, ckpt, available_now=True).awaitTermination()
    sh.start_keyword_posts(spark, str(source), table, ckpt, available_now=True).awaitTermination()
    got = sorted(spark_rows(spark.read.parquet(table).select("post_id", "ts", "text")))
    want = sorted(spark_rows(ht.keyword_posts(read_table(spark, root, "posts")).select("post_id", "ts", "text")))
    assert got == want


def test_an_interrupted_close_in_another_time_zone_loses_no_window(spark, tmp_path, monkeypatch):
    root, table = scale_dir("sf0.001"), str(tmp_path / "table")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        query = sh.start_window_counts(spark, root, table, str(tmp_path / "ckpt"), glob="posts.parquet", available_now=True)
        with monkeypatch.context() as broken:
            broken.setattr(sh, "_write_marker", lambda *_: (_ for _ in ()).throw(InterruptedError))
            with pytest.raises(InterruptedError):
                sh.finish_window_counts(spark, query, root, table, glob="posts.parquet")
        sh.finish_window_counts(spark, query, root, table, glob="posts.parquet")
        got = sh.read_window_table(spark, table).count()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == ht.hashtag_window_counts(ht.hashtags(read_table(spark, root, "posts"))).count()


def test_each_post_lands_once_across_restarts_and_repeated_deliveries(spark, tmp_path):
    root = scale_dir("sf0.001")
    staged = _stage_chunks(root, str(tmp_path / "staged"), 3)
    source, table, ckpt = tmp_path / "source", str(tmp_path / "table"), str(tmp_path / "ckpt")
    source.mkdir()
    for i, path in enumerate([*staged, *staged]):
        shutil.copy(path, source / f"delivery-{i}.parquet")
        if i in (1, 2, 5):
            sh.start_post_landing(spark, str(source), table, ckpt, available_now=True).awaitTermination()
    want = read_table(spark, root, "posts").distinct()
    assert spark_rows(spark.read.parquet(table)) == spark_rows(want)


def _interrupted(*_):
    raise InterruptedError


def test_batches_merge_while_written_and_survive_interrupted_merges(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    numbers = lambda batch: spark.range(batch * 10, batch * 10 + batch % 4)  # every fourth batch is empty
    want: list[int] = []
    for batch in range(30):
        if batch in (2, 8, 17, 26):  # the process dies after the merged folder is written, and the batch is repeated
            with monkeypatch.context() as broken:
                broken.setattr(batch_table, "_record", _interrupted)
                with pytest.raises(InterruptedError):
                    batch_table.append_batch(numbers(batch), table, batch, merge_every=3)
            assert sorted(r.id for r in batch_table.read_batches(spark, table, "id long").collect())[: len(want)] == want
        batch_table.append_batch(numbers(batch), table, batch, merge_every=3)
        if batch % 5 == 2:  # done, but the stream did not learn of it
            batch_table.append_batch(numbers(batch), table, batch, merge_every=3)
        want += range(batch * 10, batch * 10 + batch % 4)
        assert sorted(r.id for r in batch_table.read_batches(spark, table, "id long").collect()) == want
    assert sum(1 for path in (tmp_path / "table").glob("level=*/slot=*")) <= 3 * 3 + 1


def test_a_running_stream_takes_posts_as_they_arrive_and_reports_its_batches(spark, tmp_path):
    root = scale_dir("sf0.001")
    staged = _stage_chunks(root, str(tmp_path / "staged"), 3)
    source, table = tmp_path / "source", str(tmp_path / "table")
    source.mkdir()
    query = sh.start_window_counts(spark, str(source), table, str(tmp_path / "ckpt"), merge_every=2, interval="5 seconds")
    try:
        for path in staged:
            shutil.copy(path, source)
            query.processAllAvailable()
    finally:
        sh.stop_when_idle(query)
    report = sh.batch_report(spark, query).orderBy("batch_id").collect()
    sh.finish_window_counts(spark, query, str(source), table)
    posts = read_table(spark, root, "posts")
    assert sum(r.input_rows for r in report) == posts.count() and len([r for r in report if r.input_rows]) == 3
    # A batch starts with the next interval, or at once if the one before it took longer.
    for before, after in zip(report, report[1:], strict=False):
        assert (after.started - before.started).total_seconds() >= min(before.seconds, 4) or not after.input_rows
    assert all(r.in_time == (r.seconds <= 5) and r.seconds > 0 for r in report)
    assert spark_rows(sh.read_window_table(spark, table)) == spark_rows(ht.hashtag_window_counts(ht.hashtags(posts)))
