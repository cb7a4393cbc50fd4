"""Trending hashtags over keyword-filtered posts, in batch; the streaming jobs reuse these transforms.

Posts are kept when their language is in the list and their text mentions the keyword in any letter case.
Tokens are split at every space and newline; a hashtag is a token starting with '#' other than the keyword's
own tag. Counting per sliding window goes through 5-second panes (see ``tessera.operators.windows``), and
the per-window top 20 is a grouped limit, which Spark applies per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import mentions, split_tokens
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.windows import sliding_window_counts
from tessera.sources.readers import read_table

KEYWORD = "spark"
LANGS = ["en"]
WINDOW_SECONDS = 300
SLIDE_SECONDS = 5
TOP = 20


def keyword_posts(posts: DataFrame, keyword: str = KEYWORD, langs: Sequence[str] = LANGS) -> DataFrame:
    """Posts in one of ``langs`` whose text mentions ``keyword`` (case-insensitive substring)."""
    return posts.where(F.col("lang").isin(list(langs)) & mentions("text", keyword))


def hashtags(posts: DataFrame, keyword: str = KEYWORD, langs: Sequence[str] = LANGS) -> DataFrame:
    """One row per hashtag occurrence of the kept posts, with the post's ``ts``; case and punctuation kept."""
    tokens = keyword_posts(posts, keyword, langs).select("ts", F.explode(split_tokens("text")).alias("hashtag"))
    return tokens.where(F.col("hashtag").startswith("#") & (F.col("hashtag") != F.lit(f"#{keyword}")))


def hashtag_counts(tags: DataFrame) -> DataFrame:
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).cast("long").alias("total"))


def top_hashtags(tags: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` most frequent hashtags (ties by hashtag, binary), ranked 1..k."""
    return top_k(hashtag_counts(tags), [F.col("total").desc(), F.col("hashtag").asc()], k).select(
        "hashtag", "total", "rank"
    )


def hashtag_window_counts(tags: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Occurrences of every hashtag in every sliding window that holds one."""
    return sliding_window_counts(tags, "ts", "hashtag", length, slide, "total")


def rank_windows(counts: DataFrame, k: int = TOP) -> DataFrame:
    """Each window's top ``k`` hashtags by total, ties by hashtag; ties at the cut are not extended."""
    ranked = top_k_per_group(counts, ["window_start"], [F.col("total").desc(), F.col("hashtag").asc()], k)
    return ranked.select("window_start", "window_end", "hashtag", "total", "rank")


def trending_hashtags(tags: DataFrame, k: int = TOP, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    return rank_windows(hashtag_window_counts(tags, length, slide), k)


# --- queries over a folder of landed tables ---------------------------------------------------------------


def _tags(spark: SparkSession, root: str) -> DataFrame:
    return hashtags(read_table(spark, root, "posts"))


def hashtag_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_counts(_tags(spark, root))


def top_hashtags_query(spark: SparkSession, root: str) -> DataFrame:
    return top_hashtags(_tags(spark, root))


def hashtag_window_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_window_counts(_tags(spark, root))


def trending_hashtags_query(spark: SparkSession, root: str) -> DataFrame:
    return trending_hashtags(_tags(spark, root))


# --- reference SQL (DuckDB) -------------------------------------------------------------------------------

HASHTAGS_SQL = """
SELECT ts, tok AS hashtag FROM (
  SELECT ts, unnest(regexp_split_to_array(text, '[ \\n]')) AS tok
  FROM posts WHERE lang = 'en' AND contains(lower(text), 'spark')
) t WHERE tok <> '' AND starts_with(tok, '#') AND tok <> '#spark'
"""

KEYWORD_POSTS_SQL = """
SELECT post_id, ts, text FROM posts WHERE lang = 'en' AND contains(lower(text), 'spark')
"""

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, CAST(count(*) AS BIGINT) AS total FROM ({HASHTAGS_SQL}) h GROUP BY hashtag
"""

TOP_HASHTAGS_SQL = f"""
SELECT hashtag, total, CAST(row_number() OVER (ORDER BY total DESC, hashtag ASC) AS BIGINT) AS rank
FROM ({HASHTAG_COUNTS_SQL}) c ORDER BY total DESC, hashtag ASC LIMIT 20
"""

HASHTAG_WINDOW_COUNTS_SQL = f"""
WITH w AS (
  SELECT (epoch_us(ts) // 5000000 - i) * 5000000 AS start_us, hashtag
  FROM ({HASHTAGS_SQL}) h CROSS JOIN range(60) r(i)
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       hashtag, CAST(count(*) AS BIGINT) AS total
FROM w GROUP BY start_us, hashtag
"""

TRENDING_HASHTAGS_SQL = f"""
SELECT window_start, window_end, hashtag, total, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, hashtag ASC) AS BIGINT) AS rank
  FROM ({HASHTAG_WINDOW_COUNTS_SQL}) c
) r WHERE rank <= 20
"""
