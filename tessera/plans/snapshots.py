"""Daily artist snapshots: lookups, look-back ranges, leaderboards, trends and the daily store.

A snapshot is one row per (day, display name) with followers and popularity. The store is a Parquet table
partitioned by ``snapshot_date``, so a day's lookup reads one partition and a day is replaced by a dynamic
partition overwrite that leaves every other day alone.

Scale: a day holds every tracked artist, so per-day positions are numbered with the distributed
``with_position``. Leaderboards and trends first cut the day to its top k (a per-partition top-k merge), and
their windows then see at most k rows per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dedupe import keep_last
from tessera.operators.ranking import average_rank, top_k, with_position
from tessera.sources.readers import empty_table, read_partition, read_table
from tessera.sources.schemas import SNAPSHOTS
from tessera.sources.sinks import overwrite_partitions

AS_OF = dt.date(2026, 11, 29)
GENRE = "k-pop"
METRICS = ["followers", "popularity"]


def _day(d: dt.date | str) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def day_rows(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows of exactly ``as_of`` (no earlier day stands in), one per artist."""
    return (
        snapshots.where(F.col("snapshot_date") == _day(as_of))
        .select("artist", "followers", "popularity")
        .dropDuplicates(["artist"])
    )


def snapshot_lookup(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """One day's artists, most followers first, with a 1-based position (ties by artist name, binary)."""
    return with_position(day_rows(snapshots, as_of), [F.col("followers").desc(), F.col("artist").asc()])


def snapshot_range(snapshots: DataFrame, as_of: dt.date, days: int = 10) -> DataFrame:
    """Every row of the ``days`` calendar days ending on ``as_of``; absent days contribute nothing."""
    start = F.date_sub(_day(as_of), days - 1)
    return snapshots.where(F.col("snapshot_date").between(start, _day(as_of))).select(
        "snapshot_date", "artist", "followers", "popularity"
    )


def date_spine(spark: SparkSession, as_of: dt.date, days: int) -> DataFrame:
    """The ``days`` calendar days ending on ``as_of`` as ``snapshot_date`` rows."""
    return spark.range(1).select(
        F.explode(F.sequence(F.date_sub(_day(as_of), days - 1), _day(as_of))).alias("snapshot_date")
    )


def snapshot_missing_days(snapshots: DataFrame, as_of: dt.date, days: int = 60) -> DataFrame:
    """Days of the look-back range on which the table has no row at all."""
    present = snapshot_range(snapshots, as_of, days).select("snapshot_date").distinct()
    return date_spine(snapshots.sparkSession, as_of, days).join(present, "snapshot_date", "left_anti")


def top_artists(snapshots: DataFrame, as_of: dt.date, n: int) -> DataFrame:
    """The first ``n`` artists of ``as_of`` by followers descending, then artist ascending."""
    return top_k(day_rows(snapshots, as_of), [F.col("followers").desc(), F.col("artist").asc()], n, name="position")


def top_artist_trend(snapshots: DataFrame, as_of: dt.date, n: int = 1, days: int = 10) -> DataFrame:
    """Daily metrics over the look-back range of today's ``n`` most followed artists."""
    top = top_artists(snapshots, as_of, n).select("artist")
    return (
        snapshot_range(snapshots, as_of, days)
        .join(top, "artist", "left_semi")
        .select("artist", "snapshot_date", "followers", "popularity")
    )


def popularity_leaderboard(snapshots: DataFrame, as_of: dt.date, k: int = 40) -> DataFrame:
    """Today's ``k`` most followed artists with both metrics and their mean-of-ties ranks within that group."""
    top = top_artists(snapshots, as_of, k)
    ranked = average_rank(top, "followers", "followers_rank").transform(
        lambda d: average_rank(d, "popularity", "popularity_rank")
    )
    return ranked.select("artist", "followers", "popularity", "followers_rank", "popularity_rank", "position")


def popularity_minmax_by_day(snapshots: DataFrame, as_of: dt.date, n: int = 10, days: int = 10) -> DataFrame:
    """Popularity of today's top ``n`` artists scaled to 0-1 among them on each day of the range.

    NULL on a day where all present top artists share one popularity.
    """
    rows = top_artist_trend(snapshots, as_of, n, days)
    per_day = Window.partitionBy("snapshot_date")
    lo, hi = F.min("popularity").over(per_day), F.max("popularity").over(per_day)
    scaled = F.try_divide((F.col("popularity") - lo).cast("double"), (hi - lo).cast("double"))
    return rows.select("artist", "snapshot_date", "popularity", scaled.alias("scaled"))


def pivot_metric(rows: DataFrame, metric: str, days: list[dt.date]) -> DataFrame:
    """artist x day table of one metric for the given days; a day with no row has no column.

    Two rows for one cell are an error rather than being folded together silently.
    """
    checked = rows.withColumn(
        "_cells", F.count(F.lit(1)).over(Window.partitionBy("artist", "snapshot_date"))
    ).withColumn(
        metric,
        F.when(F.col("_cells") == 1, F.col(metric)).otherwise(
            F.raise_error(F.lit(f"duplicate snapshot cell for {metric}")).cast(rows.schema[metric].dataType)
        ),
    )
    return checked.groupBy("artist").pivot("snapshot_date", days).agg(F.first(metric))


def top_artist_daily_pivot(snapshots: DataFrame, as_of: dt.date, metric: str = "followers", n: int = 10, days: int = 10) -> DataFrame:
    """artist x day table of one metric for today's ``n`` most followed artists over the look-back range.

    One column per day that has rows (ISO date names, in calendar order); a missing cell is NULL.
    """
    rows = top_artist_trend(snapshots, as_of, n, days)
    present = [r["snapshot_date"] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    return pivot_metric(rows, metric, present)


# --- the daily store ----------------------------------------------------------------------------------------


def build_day(artists: DataFrame, day: dt.date, genre: str = GENRE) -> DataFrame:
    """Snapshot rows of one day from a genre query's artist hits.

    One row per display name; when names repeat, the hit latest in search order (largest pos) wins.
    """
    hits = artists.where(F.col("genre_query") == genre).select(
        "name", "pos", F.col("followers.total").alias("followers"), "popularity"
    )
    latest = keep_last(hits, ["name"], ["pos"])
    return latest.select(
        _day(day).alias("snapshot_date"),
        F.col("name").alias("artist"),
        F.col("followers").cast("long").alias("followers"),
        F.col("popularity").cast("long").alias("popularity"),
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored snapshot table; a store that was never written reads as an empty table."""
    try:
        return spark.read.schema(SNAPSHOTS).parquet(store).select(*SNAPSHOTS.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return empty_table(spark, SNAPSHOTS)


def upsert_day(day_rows_df: DataFrame, store: str) -> None:
    """Replace the day partition(s) present in ``day_rows_df`` and no other.

    An empty build is rejected before anything is written: a dynamic overwrite with no rows would silently keep
    the old day.
    """
    if day_rows_df.isEmpty():
        raise ValueError("refusing to store an empty snapshot day")
    overwrite_partitions(day_rows_df, store, ["snapshot_date"])


def snapshot_upsert(spark: SparkSession, artists: DataFrame, store: str, day: dt.date, genre: str = GENRE) -> DataFrame:
    """Store one day's metrics of a genre's artists, replacing only that day; returns the whole store."""
    upsert_day(build_day(artists, day, genre), store)
    return read_store(spark, store)


def snapshot_ensure(spark: SparkSession, artists: DataFrame, store: str, day: dt.date, genre: str = GENRE) -> DataFrame:
    """One day's rows; when the store has none for that day, build and store it first.

    Only that day's folder is opened, so the check does not grow with the number of stored days.
    """
    existing = read_partition(spark, store, SNAPSHOTS, "snapshot_date", day)
    if not existing.isEmpty():
        return existing
    upsert_day(build_day(artists, day, genre), store)
    return read_partition(spark, store, SNAPSHOTS, "snapshot_date", day)


# --- queries over a folder of landed tables ---------------------------------------------------------------


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def snapshot_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_lookup(_snapshots(spark, root), AS_OF).select("artist", "followers", "popularity", "position")


def snapshot_range_query(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_range(_snapshots(spark, root), AS_OF, 10)


def snapshot_missing_days_query(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_missing_days(_snapshots(spark, root), AS_OF, 60)


def top_artist_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return top_artist_trend(_snapshots(spark, root), AS_OF, 1, 10)


def popularity_leaderboard_query(spark: SparkSession, root: str) -> DataFrame:
    return popularity_leaderboard(_snapshots(spark, root), AS_OF, 40)


def top_artist_daily_pivot_query(spark: SparkSession, root: str) -> DataFrame:
    return top_artist_daily_pivot(_snapshots(spark, root), AS_OF, "followers", 10, 10)


def artist_popularity_pivot_query(spark: SparkSession, root: str) -> DataFrame:
    return top_artist_daily_pivot(_snapshots(spark, root), AS_OF, "popularity", 10, 10)


def popularity_minmax_by_day_query(spark: SparkSession, root: str) -> DataFrame:
    return popularity_minmax_by_day(_snapshots(spark, root), AS_OF, 10, 10)


# --- reference SQL (DuckDB) -------------------------------------------------------------------------------

_DAY_SQL = "SELECT DISTINCT artist, followers, popularity FROM snapshots WHERE snapshot_date = DATE '2026-11-29'"

SNAPSHOT_LOOKUP_SQL = f"""
SELECT artist, followers, popularity,
       CAST(row_number() OVER (ORDER BY followers DESC, artist ASC) AS BIGINT) AS position
FROM ({_DAY_SQL}) d
"""

SNAPSHOT_RANGE_SQL = """
SELECT snapshot_date, artist, followers, popularity FROM snapshots
WHERE snapshot_date BETWEEN DATE '2026-11-29' - INTERVAL 9 DAY AND DATE '2026-11-29'
"""

SNAPSHOT_MISSING_DAYS_SQL = """
SELECT CAST(d AS DATE) AS snapshot_date
FROM range(DATE '2026-11-29' - INTERVAL 59 DAY, DATE '2026-11-29' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT snapshot_date FROM snapshots)
"""

_TOP_SQL = f"""
SELECT artist, followers, popularity,
       row_number() OVER (ORDER BY followers DESC, artist ASC) AS position
FROM ({_DAY_SQL}) d
"""

TOP_ARTIST_TREND_SQL = f"""
SELECT s.artist, s.snapshot_date, s.followers, s.popularity
FROM ({SNAPSHOT_RANGE_SQL}) s WHERE s.artist IN (SELECT artist FROM ({_TOP_SQL}) t WHERE position <= 1)
"""

POPULARITY_LEADERBOARD_SQL = f"""
WITH top AS (SELECT * FROM ({_TOP_SQL}) t WHERE position <= 40)
SELECT artist, followers, popularity,
       CAST(rank() OVER (ORDER BY followers) + (count(*) OVER (PARTITION BY followers) - 1) / 2.0 AS DOUBLE)
         AS followers_rank,
       CAST(rank() OVER (ORDER BY popularity) + (count(*) OVER (PARTITION BY popularity) - 1) / 2.0 AS DOUBLE)
         AS popularity_rank,
       CAST(position AS BIGINT) AS position
FROM top
"""

POPULARITY_MINMAX_BY_DAY_SQL = f"""
WITH rows AS (
  SELECT s.artist, s.snapshot_date, s.popularity
  FROM ({SNAPSHOT_RANGE_SQL}) s WHERE s.artist IN (SELECT artist FROM ({_TOP_SQL}) t WHERE position <= 10)
)
SELECT artist, snapshot_date, popularity,
       CASE WHEN max(popularity) OVER w = min(popularity) OVER w THEN NULL
            ELSE CAST(popularity - min(popularity) OVER w AS DOUBLE)
                 / CAST(max(popularity) OVER w - min(popularity) OVER w AS DOUBLE) END AS scaled
FROM rows WINDOW w AS (PARTITION BY snapshot_date)
"""
