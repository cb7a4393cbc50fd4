from __future__ import annotations

import random

import numpy as np
from rows import ODD_TEXTS, SCHEMA, edited, frame, sentence, similar_groups

from tessera.llm.near_duplicates import BANDS, PERMUTATIONS, band_keys, near_duplicates, signature


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw, texts = random.Random(3), list(ODD_TEXTS)
    passage = sentence(50, 60)
    for seed in range(12):
        base = sentence(100 + seed, draw.choice([4, 9, 40, 150, 300]))
        texts += [base, base.upper()] + [edited(base, draw.randrange(7), draw) for _ in range(8)]
        texts.append(f"{passage} {sentence(seed + 900, draw.choice([3, 8, 25, 90]))}")
    chain = sentence(77, 300).split()  # neighbours are similar, the ends are not
    texts += [" ".join(chain[i : i + 200]) for i in range(0, 100, 10)]
    large = sentence(78, 200)  # one large group whose members are often further apart than a link allows
    texts += [edited(large, draw.randrange(12), draw) for _ in range(60)]
    draw.shuffle(texts)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == similar_groups(texts, 3, 85)


def test_shared_and_missing_identifiers(spark):
    a, b = sentence(1, 50), sentence(2, 50)
    rows = [(1, a), (1, b), (1, b), (2, f"{b} end"), (None, f"{a} end"), (None, "alone"), (None, None), (5, None)]
    docs = spark.createDataFrame([(i, text, None, None, None, "own") for i, text in rows], SCHEMA)
    found = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted(
        [(1, 48, 1, True), (1, 48, 1, True), (1, 48, 1, True), (2, 49, 1, False), (None, 49, 1, False)]
        + [(None, 1, None, True), (None, 0, None, True), (5, 0, 5, True)],
        key=str,
    )
    assert near_duplicates(docs.limit(0)).count() == 0


def test_agreement_of_signatures_estimates_similarity():
    draw = np.random.default_rng(5)
    agreed = []
    for _ in range(200):
        both, x, y = (draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) for n in (60, 20, 20))
        agreed.append((signature(np.concatenate([both, x])) == signature(np.concatenate([both, y]))).mean())
    assert abs(np.mean(agreed) - 0.6) < 0.01
    assert np.std(agreed) < 1.1 * (0.6 * 0.4 / (2 * PERMUTATIONS)) ** 0.5


def test_band_keys_differ_by_place_and_value():
    keys = band_keys(np.array([[7] * 2 * PERMUTATIONS, [7] * (2 * PERMUTATIONS - 4) + [8] * 4], np.uint64))
    assert len(set(keys[0])) == BANDS and (keys[0] == keys[1]).sum() == BANDS - 1
