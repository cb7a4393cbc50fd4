from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same, duck, scale_dir

from tessera.plans import hashtags as ht

QUERIES = [
    (ht.hashtag_counts_query, ht.HASHTAG_COUNTS_SQL),
    (ht.top_hashtags_query, ht.TOP_HASHTAGS_SQL),
    (ht.hashtag_window_counts_query, ht.HASHTAG_WINDOW_COUNTS_SQL),
    (ht.trending_hashtags_query, ht.TRENDING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, folder, query, sql):
    root = scale_dir(folder)
    assert_same(query(spark, root), duck(root), sql)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id long, ts timestamp, lang string, user_name string, text string")


def test_tokens_case_punctuation_and_lone_hash(spark):
    # Made-up post text for the test.
    t = dt.datetime(2026, 1, 1)
    posts = _posts(spark, [
        (1, t, "en", "u", "#a #a  #A #a, # x#b #spark #Spark spark\n#z"),
        (2, t, "de", "u", "#a spark"),
        (3, t, None, "u", "#a spark"),
        (4, t, "en", "u", "#a no keyword"),
    ])
    got = {r.hashtag: r.total for r in ht.hashtag_counts(ht.hashtags(posts)).collect()}
    assert got == {"#a": 2, "#A": 1, "#a,": 1, "#": 1, "#Spark": 1, "#z": 1}


def test_one_tag_lands_in_sixty_windows(spark):
    posts = _posts(spark, [(1, dt.datetime(2026, 1, 1, 0, 5, 0), "en", "u", "spark #t")])
    rows = ht.hashtag_window_counts(ht.hashtags(posts)).orderBy("window_start").collect()
    assert len(rows) == 60
    assert rows[0].window_start == dt.datetime(2026, 1, 1, 0, 0, 5)
    assert rows[-1].window_start == dt.datetime(2026, 1, 1, 0, 5, 0)
    assert all(r.total == 1 and (r.window_end - r.window_start).total_seconds() == 300 for r in rows)


def test_window_counts_equal_builtin_sliding_window(spark):
    from pyspark.sql import functions as F

    tags = ht.hashtags(spark.read.parquet(f"{scale_dir('sf0.001')}/posts.parquet"))
    ours = {(r.window_start, r.hashtag): r.total for r in ht.hashtag_window_counts(tags).collect()}
    builtin = tags.groupBy(F.window("ts", "300 seconds", "5 seconds"), "hashtag").count()
    theirs = {(r.window.start, r.hashtag): r["count"] for r in builtin.collect()}
    assert ours == theirs
