from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import assert_same, duck, scale_dir

from tessera.operators.dedupe import keep_first, keep_last
from tessera.operators.ranking import with_running_total
from tessera.operators.stats import (
    approximate_quantile_bounds,
    correlation_matrix,
    histograms,
    quantile_bounds,
    winsorized_means,
)
from tessera.plans import features as feat
from tessera.session import run_dir
from tessera.sources.readers import read_table
from tessera.sources.schemas import AUDIO_FEATURES, TRACKS

QUERIES = [
    (feat.build_track_features_query, feat.BUILD_TRACK_FEATURES_SQL),
    (feat.tracks_with_artist_popularity_query, feat.TRACKS_WITH_ARTIST_POPULARITY_SQL),
    (feat.artist_feature_profile_query, feat.ARTIST_FEATURE_PROFILE_SQL),
    (feat.artist_feature_quantiles_query, feat.ARTIST_FEATURE_QUANTILES_SQL),
    (feat.feature_correlation_matrix_query, feat.FEATURE_CORRELATION_MATRIX_SQL),
    (feat.high_correlation_pairs_query, feat.HIGH_CORRELATION_PAIRS_SQL),
    (feat.feature_trend_query, feat.FEATURE_TREND_SQL),
    (feat.weighted_feature_trend_query, feat.WEIGHTED_FEATURE_TREND_SQL),
    (feat.tracks_per_artist_query, feat.TRACKS_PER_ARTIST_SQL),
    (feat.feature_histograms_query, feat.FEATURE_HISTOGRAMS_SQL),
    (feat.track_features_enrich_query, feat.TRACK_FEATURES_ENRICH_SQL),
    (feat.missing_features_query, feat.MISSING_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, folder, query, sql):
    root = scale_dir(folder)
    assert_same(query(spark, root), duck(root), sql)


def test_approximate_profile_within_tolerance(spark):
    root = scale_dir("sf0.01")
    con = duck(root)
    got = {r.artist: r for r in feat.artist_feature_profile_approx_query(spark, root).collect()}
    low = {r[0]: r for r in con.execute(feat._winsor_sql(0.09, 0.89)).fetchall()}
    high = {r[0]: r for r in con.execute(feat._winsor_sql(0.11, 0.91)).fetchall()}
    assert set(got) == set(low)
    for artist, row in got.items():
        for i, f in enumerate(feat.FEATURES, 1):
            lo, hi = sorted((low[artist][i], high[artist][i]))
            assert lo - 1e-9 <= row[f] <= hi + 1e-9
        assert row["rank"] == low[artist][-1]


def test_approximate_bounds_of_large_and_small_groups(spark):
    draw = np.random.default_rng(4)
    groups = {"large": draw.exponential(size=40_000), "few": draw.normal(size=7), "mostly one": np.r_[np.zeros(5000), 1.0]}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("none", None)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(9)
    found = {r.k: (r.x_lo, r.x_hi) for r in approximate_quantile_bounds(df, ["k"], ["x"]).collect()}
    assert found.pop("none") == (None, None)
    for k, bounds in found.items():
        for bound, share in zip(bounds, (0.1, 0.9), strict=True):
            away = 0.01 if len(groups[k]) > 1000 else 0
            assert np.quantile(groups[k], share - away) - 1e-12 <= bound <= np.quantile(groups[k], share + away) + 1e-12


def test_quantiles_and_winsorized_mean_known_values(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)] + [("a", None)], "k string, x double")
    b = quantile_bounds(df, ["k"], ["x"]).first()
    assert (round(b.x_lo, 9), round(b.x_hi, 9)) == (1.4, 61.6)
    assert round(winsorized_means(df, ["k"], ["x"]).first().x, 9) == 14.4


def _bounds(df, keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def _same_bounds(a, b):
    assert set(a) == set(b)
    for key, row in a.items():
        for x, y in zip(row, b[key]):
            assert (x is None and y is None) or abs(x - y) <= 1e-12 * max(1.0, abs(x))


def _aggregated(df, keys, cols):
    """The same bounds from Spark's own aggregate, which holds a group in one task."""
    ask = [F.percentile(c, F.array(F.lit(0.1), F.lit(0.9))).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*ask).select(*keys, *[F.col(c)[i].alias(f"{c}{i}") for c in cols for i in (0, 1)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_equal_the_aggregate(spark, folder):
    clean = feat.clean_track_features(read_table(spark, scale_dir(folder), "track_features"))
    exact = _aggregated(clean, ["artist"], feat.FEATURES)
    _same_bounds(_bounds(quantile_bounds(clean, ["artist"], feat.FEATURES), ["artist"]), _bounds(exact, ["artist"]))


def test_quantiles_keep_null_keys_ties_and_groups_of_mostly_one_value(spark):
    # Made-up groups for the test: a NULL key, ties, an all-NULL group, a one-value group, and one that is mostly 0.
    rows = [(None, float(v), 1.0) for v in (5, 1, 1, 3, 9, 9, 9)] + [("e", None, None), ("e", None, None)]
    rows += [("one", 2.5, None), ("t", 7.0, 7.0), ("t", 7.0, 8.0)]
    rows += [("zero", 0.0 if i % 9 else float(i), float(i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    _same_bounds(_bounds(quantile_bounds(df, ["k"], ["x", "y"]), ["k"]), _bounds(_aggregated(df, ["k"], ["x", "y"]), ["k"]))
    means = {r.k: r.x for r in winsorized_means(df, ["k"], ["x", "y"]).collect()}
    assert set(means) == {None, "e", "one", "t", "zero"} and means["e"] is None


def test_quantiles_read_their_rows_once(spark):
    landed = read_table(spark, scale_dir("sf0.001"), "track_features")
    # All rows are sorted and kept by then, so nothing is left to read for groups without values.
    assert not quantile_bounds(landed, ["artist"], feat.FEATURES).inputFiles()


def test_running_totals_of_groups_that_go_on_in_other_partitions(spark):
    # Made-up groups for the test: a large one, a NULL key and small ones, some of nothing but zeros.
    rows = [("large", i, i % 5) for i in range(4000)] + [(None, i, 2) for i in range(700)]
    rows += [(f"small {i}", k, 0 if i % 2 else k) for i in range(50) for k in range(3)]
    df = spark.createDataFrame(rows, "k string, at long, n long").repartition(7)
    found = with_running_total(df, ["k", "at"], "n", "total", ["k"], "all").collect()
    sums, expected = {}, set()
    for k, at, n in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        sums[k] = sums.get(k, 0) + n
        expected.add((k, at, n, sums[k]))
    assert {(r.k, r["at"], r.n, r.total) for r in found} == expected and len(found) == len(rows)
    assert all(r["all"] == sums[r.k] for r in found)
    overall = with_running_total(df.where("k = 'large'").select("at", "n"), ["at"], "n", "total").agg(F.max("total")).first()[0]
    assert overall == sums["large"]


def test_keep_first_carries_each_row_once_and_keeps_nested_columns(spark):
    # Made-up rows for the test: NULL keys and values, ties in the order, and a row that comes twice.
    rows = [("a", 2, "x", [1]), ("a", 1, "z", [2]), ("a", 1, "y", [3]), ("a", 1, "y", [3])]
    rows += [(None, None, None, None), (None, 5, "n", [4])]
    df = spark.createDataFrame(rows, "k string, pos int, name string, parts array<int>")
    for order in (["pos"], [F.col("pos")]):
        assert {r.k: r.parts for r in keep_first(df, ["k"], order).collect()} == {"a": [3], None: None}
        plain = df.drop("parts")
        assert {tuple(r) for r in keep_first(plain, ["k"], order).collect()} == {("a", 1, "y"), (None, None, None)}
        assert {tuple(r) for r in keep_last(plain, ["k"], order).collect()} == {("a", 2, "x"), (None, 5, "n")}
    assert "min_by" not in keep_first(plain, ["k"], ["pos"])._jdf.queryExecution().toString()


def test_an_artist_without_clean_rows_leaves_the_store(spark):
    landed = read_table(spark, scale_dir("sf0.001"), "track_features")
    store = run_dir(spark, "features")
    before = feat.build_track_features(spark, landed, store).groupBy("artist").count().collect()
    gone, kept = sorted(r["artist"] for r in before)[:2]
    run = landed.where(F.col("artist") == gone).withColumn("analysis_url", F.lit(None).cast("string"))
    after = {r["artist"]: r["count"] for r in feat.build_track_features(spark, run, store).groupBy("artist").count().collect()}
    assert after == {r["artist"]: r["count"] for r in before if r["artist"] != gone} and kept in after
    assert feat.read_artist_features(spark, store, gone).count() == 0


def test_correlation_known_pairs_and_constant_column(spark):
    rows = [(1.0, 1.0, 2.0, 5.0), (2.0, 3.0, 4.0, 5.0), (3.0, 2.0, 6.0, 5.0), (4.0, 4.0, 8.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double, k double")
    m = {(r.feature_a, r.feature_b): r.r for r in correlation_matrix(df, ["x", "y", "z", "k"]).collect()}
    assert round(m[("x", "y")], 9) == 0.8 and round(m[("y", "z")], 9) == 0.8 and m[("y", "x")] == m[("x", "y")]
    assert m[("x", "x")] == 1.0 and m[("k", "k")] is None and m[("x", "k")] is None


def test_histogram_edges_against_brute_force(spark):
    rng = np.random.default_rng(7)
    values = list(rng.normal(size=300)) + [0.0, 1.0, None]
    df = spark.createDataFrame([("a", None if v is None else float(v)) for v in values], "k string, x double")
    got = {r.bin: r["count"] for r in histograms(df, ["k"], ["x"], 50).collect()}
    xs = [v for v in values if v is not None]
    lo, hi = min(xs), max(xs)
    edges = [lo + (hi - lo) * b / 50 for b in range(51)]
    want = {b: 0 for b in range(1, 51)}
    for v in xs:
        b = next(b for b in range(1, 51) if edges[b - 1] <= v < edges[b]) if v < hi else 50
        want[b] += 1
    assert got == want and sum(got.values()) == len(xs)


def test_histogram_constant_and_small(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 0.5), ("a", 1.0), ("a", None), ("c", 3.0)], "k string, x double")
    got = {(r.k, r.bin): r["count"] for r in histograms(df, ["k"], ["x"], 50).collect() if r["count"]}
    assert got == {("a", 1): 1, ("a", 26): 1, ("a", 50): 1, ("c", 26): 1}


def test_store_rewrites_only_run_artists_and_lookup_prunes(spark, tmp_path):
    root = scale_dir("sf0.001")
    store = str(tmp_path / "store")
    raw = read_table(spark, root, "track_features")
    first = feat.build_track_features(spark, raw, store).count()
    again = feat.build_track_features(spark, raw, store).count()
    assert first == again
    one = raw.where(F.col("artist") == raw.first()["artist"])
    feat.build_track_features(spark, one, store)
    assert feat.read_feature_store(spark, store).count() == first
    assert len(list((tmp_path / "store").glob("*"))) <= feat.STORE_BUCKETS + 1
    files = {path: path.stat().st_mtime_ns for path in (tmp_path / "store").glob("bucket=*/*.parquet")}
    feat.store_track_features(feat.clean_track_features(one), store)
    kept = [path for path, written in files.items() if path.exists() and path.stat().st_mtime_ns == written]
    assert len({path.parent for path in files} - {path.parent for path in kept}) == 1
    name = raw.first()["artist"]
    lookup = feat.read_artist_features(spark, store, name)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "artist" in plan
    assert {r.artist for r in lookup.collect()} == {name} and len({os.path.dirname(f) for f in lookup.inputFiles()}) == 1


def test_publish_missing_is_idempotent(spark, tmp_path):
    src = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "artist string, v long")
    target_path = str(tmp_path / "t")
    spark.createDataFrame([("a", 9)], "artist string, v long").write.parquet(target_path)
    assert feat.publish_missing(src, target_path, spark.read.parquet(target_path)) == 1
    assert feat.publish_missing(src, target_path, spark.read.parquet(target_path)) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(target_path).collect())
    assert got == [("a", 9), ("b", 3)]


def test_enrichment_from_parts_then_cleaning(spark):
    # Made-up catalog rows for the test. Album x is listed twice under "A" and once under "a" (another display
    # name); album y has tracks but no listing; track t2 has no analysis; the t1 listing row comes in two copies.
    tracks = spark.createDataFrame([
        ("t1", "one", "x", "A", 0, 1, 1000, False, 5),
        ("t1", "one", "x", "A", 0, 1, 1000, False, 5),
        ("t2", "two", "x", "A", 1, 1, 2000, False, 5),
        ("t3", "three", "y", "A", 0, 1, 3000, False, 5),
        ("t1", "one", "x", "a", 0, 1, 1000, False, 5),
    ], TRACKS)
    listings = spark.createDataFrame(
        [("A", "x", 0, "Album X", "2020-05-01"), ("A", "x", 3, "Album X", "2020-05-01"), ("a", "x", 1, "Album X", "2020-05-01")],
        "artist string, album_id string, album_pos bigint, name string, release_date string",
    )
    features = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 120.0]
    audio = spark.createDataFrame(
        [("t1", "url1", *features, -5.0, 1, 1), ("t3", "url3", *features, -6.0, 2, 0)], AUDIO_FEATURES
    )
    enriched = feat.enrich_track_features(tracks, audio, listings)
    assert enriched.columns == feat.TRACK_FEATURES.fieldNames()
    columns = ["artist", "id", "album_pos", "track_pos", "analysis_url", "album", "track_name"]
    got = [tuple(r) for r in enriched.select(*columns).orderBy("artist", "id", "album_pos").collect()]
    assert got == [
        ("A", "t1", 0, 0, "url1", "Album X", "one"),
        ("A", "t1", 3, 0, "url1", "Album X", "one"),
        ("A", "t2", 0, 1, None, "Album X", "two"),
        ("A", "t2", 3, 1, None, "Album X", "two"),
        ("A", "t3", None, 0, "url3", None, "three"),
        ("a", "t1", 1, 0, "url1", "Album X", "one"),
    ]
    clean = feat.clean_track_features(enriched)
    # t3 sounds like t1; an album without a listing comes first in the landed order.
    assert sorted((r.artist, r.id, r.album_pos) for r in clean.collect()) == [("A", "t3", None), ("a", "t1", 1)]


def test_missing_features_skip_stored_artists_and_report_empty_ones(spark, tmp_path):
    # Made-up rows for the test: B is stored already, C has no analysed track, and t2 sounds like t1.
    tracks = spark.createDataFrame([
        (f"t{i}", f"n{i}", "x", artist, i, 1, 1000, False, 5) for i, artist in enumerate("BAAC")
    ], TRACKS)
    sound = [0.1, 0.2, 0.3, 0.4, 0.5, None, 0.7]
    audio = spark.createDataFrame([(f"t{i}", "url", *sound, 100.0 + i, -5.0, 1, 1) for i in range(3)], AUDIO_FEATURES)
    listings = spark.createDataFrame([], "artist string, album_id string, album_pos bigint, name string, release_date string")
    store, failed = str(tmp_path / "store"), str(tmp_path / "failed")
    stored = spark.createDataFrame([("B",)], "artist string")
    new = feat.build_missing_features(tracks, audio, listings, stored, store, failed)
    assert [(r.artist, r.id, r.album_pos) for r in new.collect()] == [("A", "t1", None)]
    assert [r.artist for r in spark.read.parquet(failed).collect()] == ["C"]
    again = stored.union(feat.read_feature_store(spark, store).select("artist"))
    assert feat.build_missing_features(tracks, audio, listings, again, store, failed).count() == 0
    assert feat.read_feature_store(spark, store).count() == 1
