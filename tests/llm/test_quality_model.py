from __future__ import annotations

import os

import numpy as np
from rows import ODD_TEXTS, frame

from tessera.llm.quality_model import fit, quality_query, quality_score, train


def test_held_out_labels_are_predicted(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = quality_query(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert len(bad) > 50
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.85


def test_a_pair_of_features_that_only_matters_together():
    draw = np.random.default_rng(4)
    rows = draw.random((4000, 3))
    good = ((rows[:, 0] > 0.5) == (rows[:, 1] > 0.5)).astype(float)
    model = fit(rows[:3000], good[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == good[3000:]).mean() > 0.95


def test_odd_texts_and_no_labels(spark):
    docs = frame(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(i, None if i == 2 else i % 2) for i in range(9)], "doc_id long, quality int")
    for model in (train(docs, labels), train(docs, labels.limit(0))):
        scores = [r.s for r in docs.select(quality_score(spark, "text", model).alias("s")).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert set(scores) == {0.5}
