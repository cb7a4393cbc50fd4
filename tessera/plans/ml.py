"""A classifier that tells one artist's tracks from those of other popular, prolific artists.

Cohort: base rows (clean, dated tracks joined to one snapshot day) of artists with more than 60 analysed
tracks and popularity above 60; label 1 for the cohort artist with the most followers. The job splits the
cohort by a hash of (artist, id) and a seed, standardizes and projects the eight features onto four principal
components fitted on training rows only, trains a 100-tree entropy forest, and reports test metrics.

Scale: statistics (means, deviations, covariances) are single aggregations whose results are fixed-size (8 or
8 x 8 numbers) and are the only values brought to the driver; the model is MLlib's distributed forest.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_ratio
from tessera.operators.ranking import top_k
from tessera.plans.features import AS_OF, BASE_SQL, tracks_with_artist_popularity
from tessera.session import run_dir
from tessera.sources.readers import read_table
from tessera.sources.schemas import FEATURES
from tessera.sources.sinks import write_parquet

MIN_TRACKS = 60
MIN_POPULARITY = 60
TEST_SHARE = 0.33
SEED = 42
COMPONENTS = 4
TREES = 100
# Levels of each tree; shallow trees hardly find the rare label.
DEPTH = 15
# Resolution of the hash split: a row is in the test set when its hash bucket falls below share * buckets.
SPLIT_BUCKETS = 1_000_000


def ml_cohort(base: DataFrame, min_tracks: int = MIN_TRACKS, min_popularity: int = MIN_POPULARITY) -> DataFrame:
    """Tracks of artists with more than ``min_tracks`` analysed tracks and popularity above ``min_popularity``.

    ``label`` is 1 for the kept artist with the most followers (ties: smallest name), else 0.
    """
    counts = (
        base.where(F.col("analysis_url").isNotNull())
        .groupBy("artist")
        .agg(F.count("id").alias("_tracks"))
        .where(F.col("_tracks") > min_tracks)
    )
    kept = base.join(counts.select("artist"), "artist", "left_semi").where(F.col("popularity") > min_popularity)
    leader = top_k(
        kept.select("artist", "followers").distinct(), [F.col("followers").desc(), F.col("artist").asc()], 1
    ).select(F.col("artist").alias("_leader"))
    labelled = kept.join(F.broadcast(leader), F.col("artist") == F.col("_leader"), "left")
    return labelled.select(
        "artist", "id", *FEATURES, F.when(F.col("_leader").isNotNull(), 1).otherwise(0).cast("int").alias("label")
    )


def feature_moments(df: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each feature (16 numbers, one aggregation)."""
    row = df.agg(*[x for f in FEATURES for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))]).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in FEATURES}


def standardize(df: DataFrame, moments: dict[str, tuple[float | None, float | None]], prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / population sd; a constant feature gives 0 on every row, one without values NULL."""
    cols = []
    for f in FEATURES:
        mean, sd = moments[f]
        if sd is None or sd == 0 or mean is None:
            cols.append(F.lit(None if mean is None else 0.0).cast("double").alias(f"{prefix}{f}"))
        else:
            cols.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f"{prefix}{f}"))
    return df.select(*[c for c in df.columns if c not in FEATURES], *cols)


def feature_standardize(cohort: DataFrame) -> DataFrame:
    z = standardize(cohort, feature_moments(cohort))
    return z.select("artist", "id", *[f"z_{f}" for f in FEATURES])


def principal_components(z: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """The top ``k`` eigenpairs of the sample covariance of the z columns.

    One aggregation computes the 36 distinct covariances; the 8 x 8 eigen-decomposition runs on the driver.
    Loadings are unit vectors with their largest-magnitude entry positive.
    """
    zcols = [f"z_{f}" for f in FEATURES]
    n = len(zcols)
    aggs = [F.covar_samp(zcols[i], zcols[j]).alias(f"c_{i}_{j}") for i in range(n) for j in range(i, n)]
    row = z.agg(*aggs).first()
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = float(values.sum())
    rows = []
    for c in range(k):
        vec = vectors[:, c]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        rows.append(F.struct(
            F.lit(c + 1).cast("int").alias("component"),
            F.lit(float(values[c])).cast("double").alias("explained_variance"),
            F.lit(float(values[c] / total) if total else None).cast("double").alias("variance_ratio"),
            F.array(*[F.lit(float(x)) for x in vec]).cast("array<double>").alias("loadings"),
        ))
    # k literal rows, planned in the JVM (no Python worker is started for them).
    return z.sparkSession.range(1).select(F.inline(F.array(*rows)))


def feature_pca(cohort: DataFrame, k: int = COMPONENTS) -> DataFrame:
    return principal_components(feature_standardize(cohort), k)


def split_bucket(seed: int = SEED) -> F.Column:
    """A uniform value in [0, 1) that depends only on (artist, id) and the seed."""
    return F.pmod(F.xxhash64(F.col("artist"), F.col("id"), F.lit(seed)), F.lit(SPLIT_BUCKETS)) / F.lit(float(SPLIT_BUCKETS))


def cohort_split(cohort: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Each cohort row with ``split`` 'train' or 'test'; repeatable under any partitioning."""
    return cohort.withColumn("split", F.when(split_bucket(seed) < test_share, "test").otherwise("train"))


def forest_pipeline(trees: int = TREES, k: int = COMPONENTS, seed: int = SEED, depth: int = DEPTH) -> Pipeline:
    """Impute -> assemble -> standardize -> project on ``k`` components -> entropy random forest.

    A missing feature takes the training mean, so every test row gets a prediction. MLlib's scaler divides by
    the sample deviation; that is a common factor on every feature, which changes neither the principal
    directions nor the forest's splits.
    """
    filled = [f"_filled_{f}" for f in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
        PCA(k=k, inputCol="_z", outputCol="_pc"),
        RandomForestClassifier(
            featuresCol="_pc", labelCol="label", numTrees=trees, maxDepth=depth, impurity="entropy", seed=seed,
            predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw_prediction",
        ),
    ])


def _predicted(scored: DataFrame) -> DataFrame:
    return scored.select("artist", "id", "label", F.col("_prediction").cast("int").alias("prediction"))


def train_and_predict(
    split: DataFrame, model_path: str | None = None, depth: int = DEPTH
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit on the training rows (scaler and components included) and predict the test rows.

    With ``model_path``, a folder that must not exist yet, the model is kept there for ``score_with_stored_model``, together
    with the artist it recognizes.
    Without training rows there is no model and no prediction.
    """
    # The same rows in the same order on every run, so that the trees draw the same samples.
    train = split.where(F.col("split") == "train").repartition("artist", "id").sortWithinPartitions("artist", "id")
    test = split.where(F.col("split") == "test")
    if train.isEmpty():
        return None, test.limit(0).select("artist", "id", "label", F.col("label").alias("prediction"))
    model = forest_pipeline(depth=depth).fit(train)
    if model_path is not None:
        model.save(model_path)
        write_parquet(split.where("label = 1").select("artist").distinct(), f"{model_path}/recognized")
    return model, _predicted(model.transform(test))


def score_with_stored_model(base: DataFrame, model_path: str) -> DataFrame:
    """Predictions of a kept model for the cohort of other base rows, such as another day's; nothing is trained.

    ``label`` still marks the artist that the model was trained to recognize.
    """
    rows, spark = ml_cohort(base).drop("label"), base.sparkSession
    recognized = spark.read.schema("artist string").parquet(f"{model_path}/recognized").withColumn("label", F.lit(1))
    labelled = rows.join(F.broadcast(recognized), "artist", "left").fillna(0, ["label"])
    return _predicted(PipelineModel.load(model_path).transform(labelled))


def prediction_metrics(predictions: DataFrame) -> DataFrame:
    """Confusion counts and accuracy, recall, precision, F1 and hard-label AUC; a zero denominator gives NULL."""
    pos_label, pos_pred = F.col("label") == 1, F.col("prediction") == 1
    counts = predictions.agg(
        F.count_if(pos_label & pos_pred).alias("tp"),
        F.count_if(~pos_label & pos_pred).alias("fp"),
        F.count_if(pos_label & ~pos_pred).alias("fn"),
        F.count_if(~pos_label & ~pos_pred).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    recall = safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    return counts.select(
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        recall.alias("recall"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ((recall + specificity) / F.lit(2.0)).alias("auc"),
    )


# --- queries over a folder of landed tables ---------------------------------------------------------------


def _cohort(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    base = tracks_with_artist_popularity(read_table(spark, root, "track_features"), read_table(spark, root, "snapshots"), as_of)
    return ml_cohort(base)


def ml_cohort_query(spark: SparkSession, root: str) -> DataFrame:
    return _cohort(spark, root)


def feature_standardize_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_standardize(_cohort(spark, root))


def feature_pca_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_pca(_cohort(spark, root))


def cohort_split_query(spark: SparkSession, root: str) -> DataFrame:
    return cohort_split(_cohort(spark, root)).select("artist", "id", "label", "split")


def random_forest_predictions_query(spark: SparkSession, root: str) -> DataFrame:
    split = cohort_split(_cohort(spark, root)).checkpoint(eager=True)
    _model, predictions = train_and_predict(split, run_dir(spark, "forest") + "/model")
    return predictions


def stored_classifier_scoring_query(spark: SparkSession, root: str) -> DataFrame:
    """The model of the usual day, kept and loaded again, on the cohort of the earliest snapshot day."""
    path = run_dir(spark, "stored-forest") + "/model"
    model, predictions = train_and_predict(cohort_split(_cohort(spark, root)).checkpoint(eager=True), path)
    snapshots = read_table(spark, root, "snapshots")
    if model is None:
        return predictions
    first_day = snapshots.agg(F.min("snapshot_date")).first()[0]
    return score_with_stored_model(
        tracks_with_artist_popularity(read_table(spark, root, "track_features"), snapshots, first_day), path
    )


def genre_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    return prediction_metrics(random_forest_predictions_query(spark, root))



# --- reference SQL (DuckDB) -------------------------------------------------------------------------------

_FEATURE_LIST = ", ".join(FEATURES)

ML_COHORT_SQL = f"""
WITH base AS ({BASE_SQL}),
counts AS (SELECT artist FROM base WHERE analysis_url IS NOT NULL GROUP BY artist HAVING count(id) > 60),
kept AS (SELECT b.* FROM base b WHERE b.artist IN (SELECT artist FROM counts) AND b.popularity > 60),
leader AS (SELECT artist FROM (SELECT DISTINCT artist, followers FROM kept) x
           ORDER BY followers DESC, artist ASC LIMIT 1)
SELECT artist, id, {_FEATURE_LIST},
       CAST(CASE WHEN artist IN (SELECT artist FROM leader) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM kept
"""

FEATURE_STANDARDIZE_SQL = f"""
WITH c AS ({ML_COHORT_SQL})
SELECT artist, id, {", ".join(
    f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 ELSE ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () END AS z_{f}"
    for f in FEATURES)}
FROM c
"""
