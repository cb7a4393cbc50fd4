from __future__ import annotations

import os

from pyspark.sql import functions as F
from rows import ODD_TEXTS, frame

from tessera.llm.language_id import UNKNOWN, language_query, predict_language, train


def test_held_out_documents_are_told_apart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    found = language_query(spark, root).join(truth, "doc_id").where("held_out").toPandas()
    right = found.lang_pred == found.lang
    assert right.mean() > 0.96 and right[found["size"] > 200].mean() > 0.99
    assert found.score.between(0, 1).all()


def test_odd_texts_and_no_training_rows(spark):
    docs = frame(spark, ODD_TEXTS)
    model = train(docs)
    rows = docs.select("text", predict_language(spark, "text", model).alias("p")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert (row.p.lang == UNKNOWN) == (not any(map(str.isalpha, row.text or "")))
    assert train(docs.limit(0)) is None
    assert {r.p.lang for r in docs.select(predict_language(spark, "text", None).alias("p")).collect()} == {UNKNOWN}
