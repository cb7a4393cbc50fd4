from __future__ import annotations

import datetime as dt
import os
from urllib.parse import unquote, urlparse

import pytest
from support import assert_same, duck, scale_dir

from tessera.plans import snapshots as snap
from tessera.sources.schemas import ARTISTS
from tessera.sources.sinks import overwrite_partitions

QUERIES = [
    (snap.snapshot_lookup_query, snap.SNAPSHOT_LOOKUP_SQL),
    (snap.snapshot_range_query, snap.SNAPSHOT_RANGE_SQL),
    (snap.snapshot_missing_days_query, snap.SNAPSHOT_MISSING_DAYS_SQL),
    (snap.top_artist_trend_query, snap.TOP_ARTIST_TREND_SQL),
    (snap.popularity_leaderboard_query, snap.POPULARITY_LEADERBOARD_SQL),
    (snap.popularity_minmax_by_day_query, snap.POPULARITY_MINMAX_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, folder, query, sql):
    root = scale_dir(folder)
    assert_same(query(spark, root), duck(root), sql)


def test_average_rank_shares_ties_and_keeps_null(spark):
    from tessera.operators.ranking import average_rank

    df = spark.createDataFrame([("a", 10), ("b", 20), ("c", 20), ("d", 30), ("e", None)], "k string, v long")
    got = {r.k: r.r for r in average_rank(df, "v", "r").collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0, "e": None}


def test_position_is_distributed_and_total(spark):
    from pyspark.sql import functions as F

    from tessera.operators.ranking import with_position

    df = spark.range(0, 5000, numPartitions=7).select(F.col("id"), (F.col("id") % 13).alias("g"))
    got = with_position(df, [F.col("g").desc(), F.col("id").asc()]).collect()
    want = sorted(((r.g, r.id) for r in got), key=lambda t: (-t[0], t[1]))
    pos = {(r.g, r.id): r.position for r in got}
    assert [pos[k] for k in want] == list(range(1, 5001))


def test_upsert_replaces_only_that_day_and_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "store")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    schema = "snapshot_date date, artist string, followers long, popularity long"
    overwrite_partitions(spark.createDataFrame([(d1, "A", 1, 1)], schema), store, ["snapshot_date"])
    snap.upsert_day(spark.createDataFrame([(d2, "A", 2, 2), (d2, "B", 3, 3)], schema), store)
    snap.upsert_day(spark.createDataFrame([(d2, "A", 4, 4)], schema), store)
    snap.upsert_day(spark.createDataFrame([(d2, "A", 4, 4)], schema), store)
    got = sorted((r.snapshot_date, r.artist, r.followers) for r in snap.read_store(spark, store).collect())
    assert got == [(d1, "A", 1), (d2, "A", 4)]
    with pytest.raises(ValueError):
        snap.upsert_day(spark.createDataFrame([], schema), store)


def test_ensure_builds_only_absent_days(spark, tmp_path):
    from pyspark.sql import Row

    store = str(tmp_path / "store")
    d = dt.date(2026, 2, 1)
    hits = spark.createDataFrame([
        ("1", "A", "k-pop", 0, (None, 5), 9,
            ["k-pop"], dt.datetime(2026, 1, 1)),
        ("2", "A", "k-pop", 1, (None, 7), 8,
            ["k-pop"], dt.datetime(2026, 1, 1)),
    ], schema=ARTISTS)
    first = snap.snapshot_ensure(spark, hits, store, d)
    assert [(r.artist, r.followers) for r in first.collect()] == [("A", 7)]
    again = snap.snapshot_ensure(spark, hits.limit(0), store, d)
    assert [(r.artist, r.followers) for r in again.collect()] == [("A", 7)]
    other = snap.snapshot_ensure(spark, hits, store, d + dt.timedelta(days=1))
    assert [(r.snapshot_date, r.followers) for r in other.collect()] == [(d + dt.timedelta(days=1), 7)]
    folders = {os.path.basename(os.path.dirname(unquote(urlparse(f).path))) for f in again.inputFiles()}
    assert folders == {f"snapshot_date={d.isoformat()}"}


def test_pivot_rejects_duplicate_cells(spark):
    from pyspark.errors import PySparkException

    d = dt.date(2026, 1, 1)
    rows = spark.createDataFrame([(d, "A", 1, 1), (d, "A", 2, 2)], "snapshot_date date, artist string, followers long, popularity long")
    with pytest.raises(PySparkException, match="duplicate snapshot cell"):
        snap.pivot_metric(rows, "followers", [d]).collect()
    ok = snap.pivot_metric(rows.limit(1), "followers", [d]).collect()
    assert ok[0]["artist"] == "A"
