"""Release history: albums released per year, per month and per year-month, with the yearly change.

Rows are the album listings flattened from the landed result pages (an album listed under two artists counts
twice) of type 'album' with a full ten-character release date. Year and month are read from the text without
validating the date. The three grains are one grouping-sets aggregation; the yearly change is a lag over the
year rows only, which number at most one per calendar year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import is_full_date_text, month_from_text, year_from_text
from tessera.functions.numeric import percent_label, round_half_even
from tessera.plans.catalog import album_listings
from tessera.sources.readers import read_table

FIRST_YEAR, LAST_YEAR = 2001, 2018


def release_counts(listings: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Non-null album names per (year, month), per year and per month; empty groups are absent."""
    albums = (
        listings.where((F.col("album_type") == "album") & is_full_date_text("release_date"))
        .select("name", year_from_text("release_date").alias("year"), month_from_text("release_date").alias("month"))
        .where(F.col("year").between(first_year, last_year))
    )
    grouped = albums.groupingSets([["year", "month"], ["year"], ["month"]], "year", "month").agg(
        F.count("name").cast("long").alias("albums"), F.grouping_id().alias("_gid")
    )
    grain = F.when(F.col("_gid") == 0, "year_month").when(F.col("_gid") == 1, "year").otherwise("month")
    return grouped.select(grain.alias("grain"), F.col("year").cast("int"), F.col("month").cast("int"), "albums")


def release_history(listings: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Release counts at three grains; year rows also carry the change from the previous present year.

    change = albums / previous year's albums - 1, rounded half to even to 2 places (NULL for the first year or
    a zero base); label is that rounded change as a signed whole percent.
    """
    counts = release_counts(listings, first_year, last_year)
    years = counts.where(F.col("grain") == "year")
    previous = F.lag("albums").over(Window.orderBy("year"))
    change = round_half_even(F.try_divide(F.col("albums").cast("double"), previous.cast("double")) - F.lit(1.0), 2)
    years = years.withColumn("change", change).withColumn("label", percent_label("change"))
    others = counts.where(F.col("grain") != "year").select(
        "grain", "year", "month", "albums", F.lit(None).cast("double").alias("change"),
        F.lit(None).cast("string").alias("label"),
    )
    return years.unionByName(others)


def release_history_query(spark: SparkSession, root: str) -> DataFrame:
    return release_history(album_listings(read_table(spark, root, "album_pages")))


RELEASE_HISTORY_SQL = """
WITH latest AS (
  SELECT * FROM album_pages
  QUALIFY row_number() OVER (PARTITION BY artist_id, "offset" ORDER BY fetched_at DESC, page_id DESC) = 1
),
items AS (SELECT unnest(items) AS item FROM latest),
albums AS (
  SELECT item.name AS name, TRY_CAST(substr(item.release_date, 1, 4) AS INTEGER) AS year,
         TRY_CAST(substr(item.release_date, 6, 2) AS INTEGER) AS month
  FROM items WHERE item.album_type = 'album' AND length(item.release_date) = 10
),
kept AS (SELECT * FROM albums WHERE year BETWEEN 2001 AND 2018),
ym AS (SELECT 'year_month' AS grain, year, month, count(name) AS albums FROM kept GROUP BY year, month),
y AS (SELECT 'year' AS grain, year, CAST(NULL AS INTEGER) AS month, count(name) AS albums FROM kept GROUP BY year),
m AS (SELECT 'month' AS grain, CAST(NULL AS INTEGER) AS year, month, count(name) AS albums FROM kept GROUP BY month),
yc AS (
  SELECT *, round_even((albums / NULLIF(lag(albums) OVER (ORDER BY year), 0) - 1) * 100, 0) / 100 AS change FROM y
)
SELECT grain, year, month, CAST(albums AS BIGINT) AS albums, change,
       CASE WHEN change IS NULL THEN NULL
            ELSE printf('%+d%%', CAST(round_even(change * 100, 0) AS BIGINT)) END AS label
FROM yc
UNION ALL SELECT grain, year, month, CAST(albums AS BIGINT), NULL, NULL FROM ym
UNION ALL SELECT grain, year, month, CAST(albums AS BIGINT), NULL, NULL FROM m
"""
