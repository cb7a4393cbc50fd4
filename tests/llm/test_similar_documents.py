from __future__ import annotations

import random

from pyspark.sql import functions as F
from rows import ODD_TEXTS, SCHEMA, edited, frame, sentence, similar_groups

from tessera.llm import shingle_sets
from tessera.llm import similar_documents as module
from tessera.llm.components import connected_components
from tessera.llm.similar_documents import similar_documents


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw, texts = random.Random(8), list(ODD_TEXTS)
    passage = sentence(50, 60)
    for seed in range(12):
        base = sentence(100 + seed, draw.choice([6, 40, 150, 300]))
        texts += [base, base.upper()] + [edited(base, draw.randrange(9), draw) for _ in range(8)]
        texts.append(f"{passage} {sentence(seed + 900, draw.choice([5, 15, 25, 90]))}")
    chain = sentence(77, 200).split()  # neighbours are similar, the ends are not
    texts += [" ".join(chain[i : i + 120]) for i in range(0, 80, 8)]
    draw.shuffle(texts)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == similar_groups(texts, 5, 75)


def test_no_documents_and_no_words(spark):
    assert similar_documents(frame(spark, [])).count() == 0
    rows = similar_documents(frame(spark, [None, "", " "])).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(0, 0, 0), (1, 0, 1), (2, 0, 2)]


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 300)]}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_one_copy_of_a_text_meets_others(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_dir", lambda spark, label: f"{tmp_path}/{label}")
    text = sentence(9, 80)
    rows = similar_documents(frame(spark, [f"{text} more"] + [text] * 50)).collect()
    assert len(rows) == 51 and {r.component_id for r in rows} == {0}
    meetings = spark.read.parquet(f"{tmp_path}/similar/meetings")
    assert meetings.groupBy("gram").count().where("count <> 2").isEmpty() and not meetings.isEmpty()


def test_members_of_a_large_group_are_compared_with_few_others(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_dir", lambda spark, label: f"{tmp_path}/{label}")
    draw, base = random.Random(3), sentence(5, 150)
    texts = [edited(base, draw.randrange(6), draw) for _ in range(400)]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == similar_groups(texts, 5, 75)
    compared = spark.read.parquet(*map(str, tmp_path.glob("similar/pairs*"))).count()
    assert compared < 12 * len(texts)
    split = spark.read.parquet(f"{tmp_path}/similar/split")
    met = module._apart(split, split, module.FIRST_MEETING).select("a", "b")
    pairs = met.select(F.least("a", "b"), F.greatest("a", "b")).distinct()
    assert met.count() < 4 * pairs.count()


def test_texts_that_only_share_a_passage_are_not_read_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_dir", lambda spark, label: f"{tmp_path}/{label}")
    monkeypatch.setattr(module, "COUNTERS", 1)  # as over many documents, where shared shingles do not look frequent
    passages = [sentence(seed, 40) for seed in [*range(12), *range(12), 50, 50, 50, 50]]
    texts = [f"{passage} {sentence(300 + i, 60)}" for i, passage in enumerate(passages)]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == similar_groups(texts, 5, 75)
    assert not spark.read.parquet(f"{tmp_path}/similar/meetings").isEmpty()
    assert spark.read.parquet(*map(str, tmp_path.glob("similar/pairs*"))).isEmpty()
    left = spark.read.parquet(f"{tmp_path}/similar/left").groupBy("gram").count()
    assert not left.isEmpty() and left.where("count < 3").isEmpty()


def test_long_texts_that_only_share_a_passage_are_not_read_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_dir", lambda spark, label: f"{tmp_path}/{label}")
    passage, base = sentence(1, 1500), sentence(2, 4098)
    texts = [f"{passage} {sentence(300 + i, 2400 + 40 * i)}" for i in range(12)] + [base, f"{base} and some words more"]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == similar_groups(texts, 5, 75) and rows[13][1] == 12
    assert not spark.read.parquet(f"{tmp_path}/similar/meetings").isEmpty()
    assert spark.read.parquet(*map(str, tmp_path.glob("similar/pairs*"))).count() == 1


def test_shingles_that_occur_once_do_not_hide_frequent_ones(spark, monkeypatch):
    passage = sentence(1, 20)
    texts = [sentence(100 + i, 300) for i in range(40)] + [f"{passage} {sentence(200 + i, 90)}" for i in range(40)]
    counts = module._frequencies(frame(spark, texts).coalesce(1), "text")
    shared = shingle_sets.shingles(passage.encode(), 5) % module.COUNTERS
    assert counts.sum() == 40 * 16 and (counts[shared.astype(int)] >= 40).all()
    monkeypatch.setattr(module, "TOGETHER", 5000)  # less than all texts have together
    counts = module._frequencies(frame(spark, texts).coalesce(1), "text")
    assert 38 * 16 <= counts.sum() <= 40 * 16


def test_the_last_comparison_alone_finds_every_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "CLOSEST", 0)
    draw, texts = random.Random(4), []
    for seed in range(10):
        base = sentence(200 + seed, 120)
        texts += [base] + [edited(base, draw.randrange(6), draw) for _ in range(seed % 5)]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == similar_groups(texts, 5, 75)


def test_shared_and_missing_identifiers_lose_no_link(spark):
    a, b = sentence(1, 50), sentence(2, 50)
    rows = [(1, a), (1, b), (1, b), (2, f"{b} end"), (None, f"{a} end"), (None, "alone"), (None, None)]
    docs = spark.createDataFrame([(i, text, None, None, None, "own") for i, text in rows], SCHEMA)
    found = sorted((tuple(r) for r in similar_documents(docs).collect()), key=str)
    want = [(1, 46, 1), (1, 46, 1), (1, 46, 1), (2, 47, 1), (None, 47, 1), (None, 1, None), (None, 0, None)]
    assert found == sorted(want, key=str)


def test_sets_meet_under_shared_shingles_with_one_sort(spark):
    # Made-up sets for the test: a shingle of many sets, one of two, one of a single set, and one that a set holds twice.
    rows = [(1, i, i + 100) for i in range(300)] + [(2, 7, 1), (2, 9, 2), (3, 7, 3), (4, 8, 4), (4, 8, 4)]
    met = module._meetings(spark.createDataFrame(rows, "gram long, set_id long, at long").repartition(4))
    found = met.collect()
    assert sorted((r.gram, r.set_id, r["at"]) for r in found) == sorted(r for r in rows if r[0] < 3)
    for gram, more in ((1, True), (2, False)):
        (center,) = {r.x for r in found if r.gram == gram}
        assert (gram, center.set_id, center["at"]) in rows and {r.more for r in found if r.gram == gram} == {more}
    assert "Join" not in met._jdf.queryExecution().executedPlan().toString()
