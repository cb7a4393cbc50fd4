"""Date column expressions for release dates stored as text (possibly partial: 'YYYY', 'YYYY-MM')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_full_date_text(c: Column | str) -> Column:
    """True for texts of exactly ten characters ('YYYY-MM-DD' shape, not validated)."""
    return F.length(_col(c)) == 10


def parse_full_date(c: Column | str) -> Column:
    """The date of a ten-character 'yyyy-MM-dd' text; NULL for partial or invalid dates, never an error."""
    column = _col(c)
    return F.when(F.length(column) == 10, F.try_to_date(column, "yyyy-MM-dd"))


def year_from_text(c: Column | str) -> Column:
    """Characters 1-4 as an integer, without validating the date; NULL when not a number."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def month_from_text(c: Column | str) -> Column:
    """Characters 6-7 as an integer, without validating the date; NULL when not a number."""
    return F.substring(_col(c), 6, 2).try_cast("int")
