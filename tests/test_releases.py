from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import assert_same, duck, scale_dir

from tessera.functions.numeric import percent_label, round_half_even
from tessera.plans import releases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    root = scale_dir(folder)
    assert_same(releases.release_history_query(spark, root), duck(root), releases.RELEASE_HISTORY_SQL)


def test_rounding_and_labels(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (0.545,), (-0.3333,), (0.0,), (None,)], "x double")
    got = [tuple(r) for r in df.select(round_half_even("x", 2), percent_label(round_half_even("x", 2))).collect()]
    assert got == [(0.12, "+12%"), (0.57, "+57%"), (0.55, "+55%"), (-0.33, "-33%"), (0.0, "+0%"), (None, None)]


def test_partial_dates_and_year_gaps(spark):
    rows = [("a", "album", d) for d in ["2018", "2018-07", "2000-12-31", "2001-01-01", "2019-01-01"]]
    rows += [("b", "album", "2002-03-01")] * 9 + [("c", "album", "2004-05-01")] * 6 + [("d", "album", "2001-02-01")] * 7
    df = spark.createDataFrame(rows, "name string, album_type string, release_date string")
    years = {r.year: (r.albums, r.change, r.label) for r in releases.release_history(df).where("grain = 'year'").collect()}
    assert years == {2001: (8, None, None), 2002: (9, 0.12, "+12%"), 2004: (6, -0.33, "-33%")}
    months = releases.release_history(df).where(F.col("grain") == "month").count()
    assert months == 4
