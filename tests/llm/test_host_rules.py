from __future__ import annotations

import random
import re
from collections import Counter

from rows import ODD_TEXTS, frame, sentence

from tessera.llm.host_rules import document_measures, host_rates, judge_by_host


def direct(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), failed,
    )


def test_measures_equal_a_direct_count(spark):
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choice("ab \n\t#|") for _ in range(draw.randrange(200))) for _ in range(150)]
    docs = frame(spark, texts)
    rows = document_measures(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == direct(texts[row.doc_id]), repr(texts[row.doc_id])
        assert row.score == "own"


def test_small_hosts_are_shrunk_and_bad_hosts_drop_their_documents(spark):
    good, bad = sentence(1, 80), "too short"
    rows = [(i, good, "clean") for i in range(60)] + [(100 + i, bad, "spam") for i in range(60)]
    rows += [(200, good, "spam"), (300, bad, "tiny"), (301, good, None), (302, good, "tiny"), (302, good, "tiny")]
    kept = {(r.doc_id, r.source): r.kept for r in judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept[200, "spam"] is False
    assert kept[302, "tiny"] is kept[301, None] is kept[0, "clean"] is True
    assert kept[300, "tiny"] is False


def test_equal_rates_and_empty_tables(spark):
    judged = spark.createDataFrame([("a", True), ("b", True)], "source string, base_failed boolean")
    assert [r.rate for r in host_rates(judged).collect()] == [1.0, 1.0]
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_by_host(empty).count() == 0


def test_columns_named_like_results_are_replaced(spark):
    rows = [(1, sentence(1, 80), "a", "old", "old", "old"), (2, None, "a", "old", "old", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, N_Words string, kept string, host_failure_rate string")
    assert {r.doc_id: (r.n_words, r.kept) for r in judge_by_host(docs).collect()} == {1: (80, True), 2: (0, False)}


def test_repeats_in_a_very_long_text_are_exact(spark):
    words = [f"w{i}" for i in range(300_000)]
    text = " ".join([*words, *words[:5]])
    row = document_measures(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()[0]
    assert (row.n_words, row.n_repeat_words) == (300_005, 10)
