"""Audio features: the clean per-artist feature table and the statistics built on it.

Cleaning, within each artist (display name): keep the first row per track id in listing order (album position,
track position, album id), drop rows with no analysis, then keep the first row per identical seven-feature
fingerprint (tempo ignored), so a single that repeats an album track under another id counts once. Different
display names never de-duplicate each other.

The clean table is stored in a fixed number of buckets by artist: a run rewrites only the buckets of its artists, in which
other artists' rows stay as they are, and reading one artist opens only that artist's bucket.

Statistics over "base rows" (clean rows with a full, valid release date from 1990, joined to the artists of
one snapshot day) give yearly trends, the correlation matrix and per-artist winsorized profiles. Every one is
a grouped aggregation; the per-artist bounds and ranks are small tables joined back by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tessera.functions.dates import month_from_text, parse_full_date, year_from_text
from tessera.functions.numeric import clip
from tessera.operators.dedupe import keep_first
from tessera.operators.ranking import dense_rank_desc
from tessera.operators.stats import (
    approximate_quantile_bounds,
    correlation_matrix,
    histograms,
    quantile_bounds,
    quantiles_long,
    winsorized_means,
)
from tessera.plans.catalog import ALBUM_PAGES_FLATTEN_SQL, album_listings
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.readers import empty_table, read_partition, read_table
from tessera.sources.schemas import AUDIO_FEATURES, FEATURES, FINGERPRINT, TRACK_FEATURES
from tessera.sources.sinks import append_parquet, overwrite_partitions, write_parquet

AS_OF = dt.date(2026, 11, 29)
LISTING_ORDER = ["album_pos", "track_pos", "album_id"]
STORE_BUCKETS = 64
FIRST_YEAR = 1990
PROFILE_YEAR = 2017
TREND_YEAR = 2006
STRONG_CORRELATION = 0.65


# --- the clean feature table ------------------------------------------------------------------------------


def enrich_track_features(tracks: DataFrame, audio: DataFrame, listings: DataFrame) -> DataFrame:
    """Landed feature rows built from their parts: one row per track of each album listed under an artist.

    ``tracks`` (track listings, copies allowed) meet the artist's album ``listings`` (``album_listings``) on
    (artist display name, album id), which adds the album name, release date and listing position; an album
    listed twice under one name gives its tracks twice. A track whose album is not listed has one row without album values.
    ``audio`` (one analysis row per track id) is left-joined by track id, so a track without analysis keeps
    NULL features; the cleaning drops it later. All three joins are equi-joins that Spark shuffles on their
    keys or broadcasts when a side turns out small.
    """
    track_rows = tracks.select(
        "artist", "album_id", "id", F.col("name").alias("track_name"), "track_pos", "duration_ms"
    ).distinct()
    albums = listings.select("artist", "album_id", "album_pos", F.col("name").alias("album"), "release_date")
    listed = track_rows.join(albums, ["artist", "album_id"], "left")
    return listed.join(audio.select(*AUDIO_FEATURES.fieldNames()), "id", "left").select(*TRACK_FEATURES.fieldNames())


def clean_track_features(features: DataFrame) -> DataFrame:
    """The clean feature rows, all columns unchanged (see the module docstring for the rules).

    Rows that tie on the listing order are told apart by their remaining columns (track id first), so the
    choice never depends on partitioning.
    """
    first_per_track = keep_first(features, ["artist", "id"], LISTING_ORDER)
    analysed = first_per_track.where(F.col("analysis_url").isNotNull())
    return keep_first(analysed, ["artist", *FINGERPRINT], LISTING_ORDER).select(*TRACK_FEATURES.fieldNames())


def _bucket(artist: Column) -> Column:
    return F.pmod(F.xxhash64(artist), F.lit(STORE_BUCKETS)).cast("int")


def store_track_features(clean: DataFrame, store: str, artists: DataFrame | None = None) -> None:
    """Make the clean rows those of their artists in the store, leaving all other artists' rows as they are.

    ``artists`` names artists whose rows are replaced even if ``clean`` has none for them. The store has ``STORE_BUCKETS``
    folders however many artists there are. Buckets with an artist of this run are written as a whole, sorted by artist so
    that a lookup skips most of a bucket's files; the others are not touched.
    """
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    artists = (clean if artists is None else artists).select(F.col("artist").alias("_artist")).distinct()
    touched = {row[0] for row in artists.select(_bucket(F.col("_artist"))).distinct().collect()}
    old = read_feature_store(spark, store, touched)
    # The old rows are read in full before their files are replaced.
    kept = old.join(artists, F.col("artist").eqNullSafe(F.col("_artist")), "left_anti").checkpoint(eager=True)
    rows = clean.select(*TRACK_FEATURES.fieldNames()).unionByName(kept).withColumn("bucket", _bucket(F.col("artist")))
    overwrite_partitions(rows, store, ["bucket"], order=["artist"])
    for bucket in touched - {row[0] for row in rows.select("bucket").distinct().collect()}:
        clean.limit(0).select(*TRACK_FEATURES.fieldNames()).write.mode("overwrite").parquet(f"{store}/bucket={bucket}")


def read_feature_store(spark: SparkSession, store: str, buckets: Collection[int] | None = None) -> DataFrame:
    """The stored rows, of some buckets or of all; a store that was never written is empty."""
    try:
        stored = spark.read.schema(TRACK_FEATURES).parquet(store)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return empty_table(spark, TRACK_FEATURES)
    chosen = stored if buckets is None or "bucket" not in stored.columns else stored.where(F.col("bucket").isin(*buckets))
    return chosen.select(*TRACK_FEATURES.fieldNames())


def read_artist_features(spark: SparkSession, store: str, artist: str) -> DataFrame:
    """One artist's clean rows, read from that artist's bucket alone (no listing of the others)."""
    bucket = spark.range(1).select(_bucket(F.lit(artist))).first()[0]
    schema = T.StructType([*TRACK_FEATURES.fields, T.StructField("bucket", T.IntegerType())])
    rows = read_partition(spark, store, schema, "bucket", bucket)
    return rows.where(F.col("artist") == artist).select(*TRACK_FEATURES.fieldNames())


def build_track_features(spark: SparkSession, features: DataFrame, store: str) -> DataFrame:
    """Clean the landed rows, store them by artist, and return the whole store as it now reads.

    Artists of this run replace their own rows, also if none is left; other artists' rows are returned unchanged.
    """
    ensure_checkpoint_dir(spark)
    store_track_features(clean_track_features(features).checkpoint(eager=True), store, features)
    return read_feature_store(spark, store)


def build_missing_features(
    tracks: DataFrame, audio: DataFrame, listings: DataFrame, stored: DataFrame, store: str, failed_path: str
) -> DataFrame:
    """Build and store the clean features of every track artist that ``stored`` (artist names) does not hold.

    Of an artist's tracks with equal fingerprints the first in listing order stays, unlisted albums last. Stored artists
    are left as they are. Artists of whom no analysed track is left go to ``failed_path``, by name. Returns the new rows.
    """
    ensure_checkpoint_dir(tracks.sparkSession)
    new = tracks.join(stored.select("artist").distinct(), "artist", "left_anti")
    rows = enrich_track_features(new, audio, listings).where(F.col("analysis_url").isNotNull())
    order = [F.col("album_pos").isNull(), *LISTING_ORDER, "id"]
    clean = keep_first(rows, ["artist", *FINGERPRINT], order).select(*TRACK_FEATURES.fieldNames()).checkpoint(eager=True)
    store_track_features(clean, store)
    write_parquet(new.select("artist").distinct().join(clean.select("artist"), "artist", "left_anti"), failed_path)
    return clean


def publish_missing(source: DataFrame, target_path: str, target: DataFrame, key: str = "artist") -> int:
    """Append to the target the source rows of artists it does not hold yet; existing artists are untouched.

    Returns the number of rows appended. Running it again appends nothing.
    """
    present = target.select(key).distinct()
    missing = source.join(present, key, "left_anti").select(*target.columns)
    missing = missing.checkpoint(eager=True)
    n = missing.count()
    if n:
        append_parquet(missing, target_path)
    return n


# --- base rows --------------------------------------------------------------------------------------------


def dated(clean: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Rows with a ten-character, valid yyyy-MM-dd release date from ``first_year`` on, with year and month."""
    parsed = clean.withColumn("_date", parse_full_date("release_date"))
    kept = parsed.where(F.col("_date").isNotNull() & (F.year("_date") >= first_year))
    return kept.withColumn("year", F.year("_date").cast("int")).withColumn("month", F.month("_date").cast("int")).drop(
        "_date"
    )


def snapshot_day(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per artist of one snapshot day (copies of a row collapse)."""
    return (
        snapshots.where(F.col("snapshot_date") == F.lit(as_of))
        .select("artist", "followers", "popularity")
        .dropDuplicates(["artist"])
    )


def tracks_with_artist_popularity(features: DataFrame, snapshots: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Clean, dated rows joined (inner, exact name) to the artist's metrics on ``as_of``."""
    day = snapshot_day(snapshots, as_of)
    # Cleaning never looks across artists, so those without metrics can go before it.
    rows = dated(clean_track_features(features.join(day.select("artist"), "artist", "left_semi")))
    joined = rows.join(day, "artist", "inner")
    return joined.select(
        "artist", "id", "album_id", "release_date", "year", "month", "followers",
        F.col("popularity").cast("double").alias("popularity"), *FEATURES, "analysis_url",
    )


BASE_COLUMNS = [
    "artist", "id", "album_id", "release_date", "year", "month", "followers", "popularity", *FEATURES,
]


# --- statistics -------------------------------------------------------------------------------------------


def artist_feature_profile(base: DataFrame, approximate: bool = False) -> DataFrame:
    """Per artist active from 2017: winsorized mean (10th-90th percentile) of each feature and follower rank.

    The rank is the dense rank of followers (descending) over all base rows, taken before the year filter, so
    ranks can have gaps. The bounds are exact, from a sort of all values, or ``approximate`` for large artists, from
    quantile summaries that tasks merge.
    """
    # One row per artist (its followers on the snapshot day), materialized once: the rank and the artist ->
    # rank lookup both come from it, so the base rows are computed once here and once for the means.
    # The base rows (two de-duplicating aggregations and a join) are needed three times: for the per-artist
    # pass, the quantile bounds and the clamped means. Only the columns used here are materialized, once.
    ensure_checkpoint_dir(base.sparkSession)
    rows = base.select("artist", "followers", "year", *FEATURES).checkpoint(eager=True)
    per_artist = rows.groupBy("artist").agg(F.max("followers").alias("followers")).checkpoint(eager=True)
    ranks = dense_rank_desc(per_artist, "followers")
    artist_rank = per_artist.join(ranks, "followers").select("artist", "rank")
    recent = rows.where(F.col("year") >= PROFILE_YEAR)
    bounds = approximate_quantile_bounds if approximate else quantile_bounds
    means = winsorized_means(recent, ["artist"], FEATURES, bounds=bounds)
    return means.join(artist_rank, "artist", "inner").select("artist", *FEATURES, "rank")


def artist_feature_quantiles(clean: DataFrame) -> DataFrame:
    """Per artist and feature with a value: 10th and 90th percentiles (linear interpolation)."""
    return quantiles_long(clean, ["artist"], FEATURES)


def feature_correlation_matrix(base: DataFrame) -> DataFrame:
    return correlation_matrix(base, FEATURES)


def high_correlation_pairs(matrix: DataFrame, threshold: float = STRONG_CORRELATION) -> DataFrame:
    """Unordered pairs of different features with threshold < |r| and |r| (to 12 places) < 1, weakest first."""
    index = {f: i for i, f in enumerate(FEATURES)}
    order = F.create_map(*[x for f, i in index.items() for x in (F.lit(f), F.lit(i))])
    pairs = matrix.withColumn("_ia", order[F.col("feature_a")]).withColumn("_ib", order[F.col("feature_b")])
    strong = pairs.where(F.col("_ia") < F.col("_ib")).withColumn("abs_r", F.abs("r")).where(
        (F.col("abs_r") > threshold) & (F.round("abs_r", 12) < 1)
    )
    # At most 28 rows remain, so a global window is fine here.
    w = Window.orderBy("abs_r", "_ia", "_ib")
    return strong.select("feature_a", "feature_b", "abs_r", F.row_number().over(w).cast("long").alias("position"))


def feature_trend(base: DataFrame, first_year: int = TREND_YEAR) -> DataFrame:
    """Yearly unweighted mean of each feature's non-null values."""
    recent = base.where(F.col("year") >= first_year)
    return recent.groupBy("year").agg(*[F.avg(f).alias(f) for f in FEATURES])


def weighted_feature_trend(base: DataFrame, first_year: int = TREND_YEAR) -> DataFrame:
    """Yearly mean of each feature times the artist's popularity (a plain product, not normalized)."""
    recent = base.where(F.col("year") >= first_year)
    return recent.groupBy("year").agg(*[
        F.avg(F.col(f) * F.col("popularity")).alias(f"weighted_{f}") for f in FEATURES
    ])


def tracks_per_artist(base: DataFrame) -> DataFrame:
    """Analysed tracks (non-null id with an analysis) per artist."""
    return (
        base.where(F.col("analysis_url").isNotNull())
        .groupBy("artist")
        .agg(F.count("id").cast("long").alias("tracks"))
    )


def feature_histograms(clean: DataFrame, bins: int = 50) -> DataFrame:
    """Per artist and feature, ``bins`` equal-width bins over the artist's own range, empty bins with 0."""
    return histograms(clean, ["artist"], FEATURES, bins)


# --- queries over a folder of landed tables ---------------------------------------------------------------


def _features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_features")


def _base(spark: SparkSession, root: str) -> DataFrame:
    return tracks_with_artist_popularity(_features(spark, root), read_table(spark, root, "snapshots"), AS_OF)


def build_track_features_query(spark: SparkSession, root: str) -> DataFrame:
    return build_track_features(spark, _features(spark, root), run_dir(spark, "track-features") + "/store")


def _parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    listings = album_listings(read_table(spark, root, "album_pages"))
    return read_table(spark, root, "tracks"), read_table(spark, root, "audio_features"), listings


def track_features_enrich_query(spark: SparkSession, root: str) -> DataFrame:
    return enrich_track_features(*_parts(spark, root))


def missing_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Features of the artists without metrics on the snapshot day; those with metrics count as stored."""
    base = run_dir(spark, "missing-features")
    stored = snapshot_day(read_table(spark, root, "snapshots"), AS_OF)
    return build_missing_features(*_parts(spark, root), stored, f"{base}/store", f"{base}/failed")


def tracks_with_artist_popularity_query(spark: SparkSession, root: str) -> DataFrame:
    return _base(spark, root).select(*BASE_COLUMNS)


def artist_feature_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return artist_feature_profile(_base(spark, root))


def artist_feature_profile_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return artist_feature_profile(_base(spark, root), approximate=True)


def artist_feature_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return artist_feature_quantiles(clean_track_features(_features(spark, root)))


def feature_correlation_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_correlation_matrix(_base(spark, root))


def high_correlation_pairs_query(spark: SparkSession, root: str) -> DataFrame:
    return high_correlation_pairs(feature_correlation_matrix(_base(spark, root)))


def feature_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_trend(_base(spark, root))


def weighted_feature_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return weighted_feature_trend(_base(spark, root))


def feature_histograms_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_histograms(clean_track_features(_features(spark, root)))


def tracks_per_artist_query(spark: SparkSession, root: str) -> DataFrame:
    return tracks_per_artist(_base(spark, root))


# --- reference SQL (DuckDB) -------------------------------------------------------------------------------

_FEATURE_LIST = ", ".join(FEATURES)

CLEAN_TRACK_FEATURES_SQL = """
WITH first_per_track AS (
  SELECT * FROM track_features
  QUALIFY row_number() OVER (PARTITION BY artist, id ORDER BY album_pos, track_pos, album_id,
    analysis_url NULLS FIRST, track_name NULLS FIRST, album NULLS FIRST, release_date NULLS FIRST) = 1
), analysed AS (SELECT * FROM first_per_track WHERE analysis_url IS NOT NULL)
SELECT * FROM analysed
QUALIFY row_number() OVER (
  PARTITION BY artist, acousticness, liveness, instrumentalness, speechiness, danceability, energy, valence
  ORDER BY album_pos, track_pos, album_id, id NULLS FIRST, analysis_url NULLS FIRST) = 1
"""

BUILD_TRACK_FEATURES_SQL = CLEAN_TRACK_FEATURES_SQL

TRACK_FEATURES_ENRICH_SQL = f"""
WITH listings AS ({ALBUM_PAGES_FLATTEN_SQL}),
t AS (SELECT DISTINCT artist, album_id, id, name AS track_name, track_pos, duration_ms FROM tracks)
SELECT t.id, a.analysis_url, t.track_name, l.name AS album, l.release_date, t.album_id, t.artist,
       {", ".join(f"a.{c}" for c in FEATURES)}, a.loudness, a."key", a."mode", t.duration_ms, l.album_pos, t.track_pos
FROM t LEFT JOIN listings l ON t.artist = l.artist AND t.album_id = l.album_id
LEFT JOIN audio_features a ON t.id = a.id
"""

MISSING_FEATURES_SQL = f"""
SELECT * FROM ({TRACK_FEATURES_ENRICH_SQL}) e
WHERE analysis_url IS NOT NULL AND artist NOT IN (SELECT artist FROM snapshots WHERE snapshot_date = DATE '2026-11-29')
QUALIFY row_number() OVER (
  PARTITION BY artist, {", ".join(FINGERPRINT)} ORDER BY album_pos NULLS LAST, track_pos, album_id, id) = 1
"""

BASE_SQL = f"""
WITH clean AS ({CLEAN_TRACK_FEATURES_SQL}),
dated AS (
  SELECT *, CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS d FROM clean WHERE length(release_date) = 10
),
day AS (SELECT DISTINCT artist, followers, popularity FROM snapshots WHERE snapshot_date = DATE '2026-11-29')
SELECT c.artist, c.id, c.album_id, c.release_date, CAST(year(c.d) AS INTEGER) AS year,
       CAST(month(c.d) AS INTEGER) AS month, s.followers, CAST(s.popularity AS DOUBLE) AS popularity,
       {", ".join("c." + f for f in FEATURES)}, c.analysis_url
FROM dated c JOIN day s ON c.artist = s.artist
WHERE c.d IS NOT NULL AND year(c.d) >= 1990
"""

TRACKS_WITH_ARTIST_POPULARITY_SQL = f"""
SELECT artist, id, album_id, release_date, year, month, followers, popularity, {_FEATURE_LIST} FROM ({BASE_SQL}) b
"""


def _winsor_sql(lo_q: float, hi_q: float) -> str:
    bounds = ", ".join(
        f"quantile_cont({f}, {lo_q}) AS {f}_lo, quantile_cont({f}, {hi_q}) AS {f}_hi" for f in FEATURES
    )
    means = ", ".join(
        f"avg(CASE WHEN r.{f} < b.{f}_lo THEN b.{f}_lo WHEN r.{f} > b.{f}_hi THEN b.{f}_hi ELSE r.{f} END) AS {f}"
        for f in FEATURES
    )
    return f"""
WITH base AS ({BASE_SQL}),
ranks AS (SELECT followers, dense_rank() OVER (ORDER BY followers DESC) AS rank FROM (SELECT DISTINCT followers FROM base) x),
artist_rank AS (SELECT DISTINCT b.artist, r.rank FROM base b JOIN ranks r ON b.followers = r.followers),
recent AS (SELECT * FROM base WHERE year >= 2017),
bounds AS (SELECT artist, {bounds} FROM recent GROUP BY artist),
means AS (SELECT r.artist, {means} FROM recent r JOIN bounds b ON r.artist = b.artist GROUP BY r.artist)
SELECT m.*, CAST(a.rank AS BIGINT) AS rank FROM means m JOIN artist_rank a ON m.artist = a.artist
"""


ARTIST_FEATURE_PROFILE_SQL = _winsor_sql(0.1, 0.9)

ARTIST_FEATURE_QUANTILES_SQL = f"""
WITH clean AS ({CLEAN_TRACK_FEATURES_SQL}),
long AS (UNPIVOT clean ON {_FEATURE_LIST} INTO NAME feature VALUE v)
SELECT artist, feature, quantile_cont(v, 0.1) AS q10, quantile_cont(v, 0.9) AS q90
FROM long WHERE v IS NOT NULL GROUP BY artist, feature
"""


def _corr_sql() -> str:
    rows = []
    for a in FEATURES:
        for b in FEATURES:
            if a == b:
                expr = f"CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
            else:
                x, y = sorted((a, b), key=FEATURES.index)
                expr = (
                    f"CASE WHEN regr_sxx({x}, {y}) * regr_syy({x}, {y}) > 0 "
                    f"THEN regr_sxy({x}, {y}) / sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})) END"
                )
            rows.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST(({expr}) AS DOUBLE) AS r FROM base")
    return f"WITH base AS ({BASE_SQL})\n" + "\nUNION ALL\n".join(rows)


FEATURE_CORRELATION_MATRIX_SQL = _corr_sql()

HIGH_CORRELATION_PAIRS_SQL = f"""
WITH m AS ({FEATURE_CORRELATION_MATRIX_SQL}),
idx AS (SELECT * FROM (VALUES {", ".join(f"('{f}', {i})" for i, f in enumerate(FEATURES))}) t(feature, i)),
p AS (
  SELECT m.feature_a, m.feature_b, abs(m.r) AS abs_r, ia.i AS ia, ib.i AS ib
  FROM m JOIN idx ia ON m.feature_a = ia.feature JOIN idx ib ON m.feature_b = ib.feature
  WHERE ia.i < ib.i AND abs(m.r) > 0.65 AND round(abs(m.r), 12) < 1
)
SELECT feature_a, feature_b, abs_r, CAST(row_number() OVER (ORDER BY abs_r, ia, ib) AS BIGINT) AS position FROM p
"""

FEATURE_TREND_SQL = f"""
SELECT year, {", ".join(f"avg({f}) AS {f}" for f in FEATURES)}
FROM ({BASE_SQL}) b WHERE year >= 2006 GROUP BY year
"""

WEIGHTED_FEATURE_TREND_SQL = f"""
SELECT year, {", ".join(f"avg({f} * popularity) AS weighted_{f}" for f in FEATURES)}
FROM ({BASE_SQL}) b WHERE year >= 2006 GROUP BY year
"""

TRACKS_PER_ARTIST_SQL = f"""
SELECT artist, CAST(count(id) AS BIGINT) AS tracks FROM ({BASE_SQL}) b
WHERE analysis_url IS NOT NULL GROUP BY artist
"""

FEATURE_HISTOGRAMS_SQL = f"""
WITH clean AS ({CLEAN_TRACK_FEATURES_SQL}),
long AS (SELECT artist, feature, v FROM (UNPIVOT clean ON {_FEATURE_LIST} INTO NAME feature VALUE v) u
         WHERE v IS NOT NULL),
rng AS (
  SELECT artist, feature,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM long GROUP BY artist, feature
),
grid AS (
  SELECT artist, feature, lo, hi, CAST(b AS INTEGER) AS bin,
         lo + (hi - lo) * CAST(b - 1 AS DOUBLE) / 50.0 AS bin_lo, lo + (hi - lo) * CAST(b AS DOUBLE) / 50.0 AS bin_hi
  FROM rng, range(1, 51) t(b)
),
counts AS (
  SELECT g.artist, g.feature, g.bin, count(l.v) AS n
  FROM grid g LEFT JOIN long l ON g.artist = l.artist AND g.feature = l.feature
   AND l.v >= g.bin_lo AND (l.v < g.bin_hi OR (g.bin = 50 AND l.v <= g.hi))
  GROUP BY g.artist, g.feature, g.bin
)
SELECT g.artist, g.feature, g.bin, g.bin_lo, g.bin_hi, CAST(c.n AS BIGINT) AS count
FROM grid g JOIN counts c ON g.artist = c.artist AND g.feature = c.feature AND g.bin = c.bin
"""
