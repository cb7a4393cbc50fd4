from __future__ import annotations

import random
import sys
from pathlib import Path

from pyspark.sql import functions as F
from rows import ODD_TEXTS, frame, sentence

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    base, item = sentence(1, 90), sentence(2, 30)
    planted = [base, base + " more", f"{sentence(3, 40)} {item} {sentence(4, 40)}", "Words, then 10.0.0.1 and a.b@example.com."]
    clean = [sentence(100 + i, 60) for i in range(20)]
    docs = frame(spark, planted + clean + ["", None, "12 34"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {0, 3, *range(4, 24)}
    assert rows[3].text == "Words, then <ip> and <email>." and rows[3].n_chars == len(rows[3].text)
    assert rows[7].text == clean[3] and rows[7].n_tokens == len(rows[7].ids) // 4 > 0


def test_stages_keep_the_columns_on_odd_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (frame(spark, ODD_TEXTS), frame(spark, [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).schema.names == docs.columns


def test_texts_stay_when_no_language_is_given(spark):
    docs = frame(spark, [sentence(1, 30), "Ja.", "12 34", "", None]).withColumn("lang", F.lit(None).cast("string"))
    rows = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in rows} == {(0, None), (1, None)}


def test_a_sure_prediction_replaces_a_wrong_language(spark):
    draw = random.Random(5)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcdefg" if i % 2 else "tuvwxyz"), "xa" if i % 2 else "xb") for i in range(80)]
    rows += [(80, text("abcdefg"), "xb"), (81, text("tuvwxyz"), None), (82, "Q.", "xa"), (83, "Q.", "xb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert found == {i: lang for i, _, lang in rows} | {80: "xa", 81: "xb"}


def test_one_row_of_a_group_stays_with_repeated_and_missing_identifiers(spark):
    copied, repeated, shared = sentence(1, 90), sentence(2, 90), sentence(3, 90)
    rows = [(None, copied), (None, copied), (None, copied + " more"), (5, repeated), (5, repeated), (6, repeated + " more")]
    rows += [(7, shared), (None, shared), (8, sentence(4, 90)), (8, sentence(5, 90)), (None, sentence(6, 90)), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_similar(spark, docs, "").collect()]
    assert sum(text.startswith(copied) for _, text in left) == 1
    assert sorted(row for row in left if row[0]) == sorted([(5, repeated), (7, shared), *rows[8:10]])
    assert left.count(rows[10]) == 1 and left.count((None, "")) == 2 and len(left) == 8
