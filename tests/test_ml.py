from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import assert_same, duck, scale_dir

from tessera.plans import ml
from tessera.sources.schemas import FEATURES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_and_standardize_match_reference_sql(spark, folder):
    root = scale_dir(folder)
    con = duck(root)
    assert_same(ml.ml_cohort_query(spark, root), con, ml.ML_COHORT_SQL)
    assert_same(ml.feature_standardize_query(spark, root), con, ml.FEATURE_STANDARDIZE_SQL)


def test_pca_matches_numpy_and_is_orthonormal(spark):
    root = scale_dir("sf0.01")
    z = ml.feature_standardize(ml._cohort(spark, root)).toPandas()[[f"z_{f}" for f in FEATURES]].to_numpy()
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False, ddof=1))
    order = np.argsort(values)[::-1]
    got = sorted(ml.feature_pca_query(spark, root).collect(), key=lambda r: r.component)
    assert [r.component for r in got] == [1, 2, 3, 4]
    loadings = np.array([r.loadings for r in got])
    assert np.allclose(loadings @ loadings.T, np.eye(4), atol=1e-9)
    for r, idx in zip(got, order[:4]):
        assert abs(r.explained_variance - values[idx]) < 1e-9
        assert abs(r.variance_ratio - values[idx] / values.sum()) < 1e-9
        vec = vectors[:, idx] * (1 if vectors[np.argmax(np.abs(vectors[:, idx])), idx] > 0 else -1)
        assert np.allclose(r.loadings, vec, atol=1e-7)


def test_split_is_repeatable_and_near_share(spark):
    root = scale_dir("sf0.01")
    cohort = ml._cohort(spark, root)
    a = {(r.artist, r.id): r.split for r in ml.cohort_split(cohort).collect()}
    b = {(r.artist, r.id): r.split for r in ml.cohort_split(cohort.repartition(7)).collect()}
    assert a == b and len(a) == cohort.count()
    big = spark.range(20000).select(F.lit("x").alias("artist"), F.col("id").cast("string").alias("id"))
    share = ml.cohort_split(big).where("split = 'test'").count() / 20000
    assert abs(share - 0.33) < 0.02


def test_metrics_known_counts(spark):
    rows = [(1, 1)] * 2 + [(1, 0)] * 2 + [(0, 1)] * 1 + [(0, 0)] * 5
    m = ml.prediction_metrics(spark.createDataFrame(rows, "label int, prediction int")).first()
    assert (m.tp, m.fn, m.fp, m.tn) == (2, 2, 1, 5)
    assert m.accuracy == 0.7 and m.recall == 0.5 and abs(m.precision - 2 / 3) < 1e-12
    assert abs(m.f1 - 4 / 7) < 1e-12 and abs(m.auc - 2 / 3) < 1e-12
    empty = ml.prediction_metrics(spark.createDataFrame([(0, 0)], "label int, prediction int")).first()
    assert empty.recall is None and empty.precision is None and empty.f1 is None


def test_forest_beats_majority_on_held_out_rows(spark, tmp_path):
    root = scale_dir("sf0.01")
    split = ml.cohort_split(ml._cohort(spark, root))
    model, pred = ml.train_and_predict(split, str(tmp_path / "model"))
    rows = pred.collect()
    assert len(rows) == split.where("split = 'test'").count()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = max(sum(r.label for r in rows), sum(1 - r.label for r in rows)) / len(rows)
    assert acc >= majority - 0.02
    assert (tmp_path / "model" / "stages").exists()


def test_a_kept_model_scores_other_rows_like_the_first_time(spark, tmp_path):
    base = ml.tracks_with_artist_popularity(*[ml.read_table(spark, scale_dir("sf0.01"), t) for t in ("track_features", "snapshots")])
    split = ml.cohort_split(ml.ml_cohort(base)).checkpoint(eager=True)
    _, tested = ml.train_and_predict(split, str(tmp_path / "model"), depth=5)
    scored = {(r.artist, r.id): (r.label, r.prediction) for r in ml.score_with_stored_model(base, str(tmp_path / "model")).collect()}
    first = {(r.artist, r.id): (r.label, r.prediction) for r in tested.collect()}
    assert len(scored) == split.count() and first and all(scored[key] == found for key, found in first.items())


def test_an_empty_cohort_has_no_model_and_no_predictions(spark):
    split = ml.cohort_split(ml._cohort(spark, scale_dir("sf0.001")).limit(0))
    model, predictions = ml.train_and_predict(split)
    assert model is None and predictions.count() == 0
    assert predictions.columns == ["artist", "id", "label", "prediction"]


def test_a_constant_feature_is_zero_even_where_it_is_missing(spark):
    rows = [("a", str(i), *[1.0 if i else None, None, *[float(i)] * 6], 0) for i in range(3)]
    cohort = spark.createDataFrame(rows, "artist string, id string, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int")
    found = ml.feature_standardize(cohort).select(f"z_{FEATURES[0]}", f"z_{FEATURES[1]}").collect()
    assert [tuple(r) for r in found] == [(0.0, None)] * 3
