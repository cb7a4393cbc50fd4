from __future__ import annotations

from rows import ODD_TEXTS, frame
from test_byte_bpe import reference

from tessera.llm.byte_bpe import read_ranks, vocabulary
from tessera.llm.token_lengths import length_histogram, length_quantile, token_length, tokens_within


def test_histogram_answers_equal_direct_counts(spark):
    lengths = [len(reference().encode_ordinary(text or "")) for text in ODD_TEXTS]
    docs = frame(spark, ODD_TEXTS).select(token_length(spark, "text", vocabulary()).alias("n_tokens"))
    histogram = length_histogram(docs).checkpoint()
    rows = {r.n_tokens: r for r in histogram.collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.documents == lengths.count(limit)
        assert row.longer == sum(n > limit for n in lengths)
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
        assert row.tokens == sum(lengths)
    for row in tokens_within(histogram, [0, 7, 2048, 10**9]).collect():
        assert row.longer == sum(n > row.context_limit for n in lengths)
        assert row.tokens_kept == sum(min(n, row.context_limit) for n in lengths)
    for share in (0.1, 0.5, 0.9, 1.0):
        smallest = min(n for n in lengths if sum(m <= n for m in lengths) >= share * len(lengths))
        assert length_quantile(histogram, share).collect()[0].n_tokens == smallest


def test_an_empty_table_has_an_empty_histogram(spark):
    histogram = length_histogram(spark.createDataFrame([], "n_tokens long"))
    assert histogram.count() == 0
    assert length_quantile(histogram, 0.5).collect()[0].n_tokens is None


def test_very_long_runs_of_spaces_are_measured(spark):
    docs = frame(spark, [" " * 2_000_000, "a" + " " * 2_000_000 + "b"])
    ranks = read_ranks(vocabulary())
    longest = max(n for n in range(1, 200) if b" " * n in ranks)
    lengths = [r[0] for r in docs.orderBy("doc_id").select(token_length(spark, "text", vocabulary())).collect()]
    assert lengths[0] >= 2_000_000 // longest and 0 <= lengths[1] - lengths[0] <= 3
