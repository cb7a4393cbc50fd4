"""Text column expressions. All run inside the JVM and keep whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a job title as a data job. Matching is case-sensitive, so "DATABASE" matches and
# "Data Analyst" does not.
DATA_JOB_KEYWORDS = ["MACHINE LEARNING", "DATA", "RESEARCH SCIENTIST", "APPLIED SCIENTIST", "SQL"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_period(c: Column | str) -> Column:
    """Remove one '.' when it is the very last character; '..' keeps one, and a final newline is not skipped.

    ``\\z`` anchors at the true end of the string (Java's ``$`` would also match before a final newline).
    """
    return F.regexp_replace(_col(c), r"\.\z", "")


def collapse_first_double_space(c: Column | str) -> Column:
    """Turn the first run of two spaces into one space; later double spaces are kept.

    ``(?s)`` lets the lazy prefix cross newlines, so the first double space is found anywhere in the text.
    """
    return F.regexp_replace(_col(c), r"(?s)\A(.*?)  ", "$1 ")


def clean_title(c: Column | str) -> Column:
    return strip_final_period(c)


def clean_employer(c: Column | str) -> Column:
    return collapse_first_double_space(strip_final_period(c))


def contains_any(c: Column | str, needles: Sequence[str]) -> Column:
    """True when the text contains any of ``needles`` as a case-sensitive substring; NULL text gives false."""
    column = _col(c)
    matched = reduce(lambda a, b: a | b, [column.contains(n) for n in needles])
    return F.coalesce(matched, F.lit(False))


def is_data_job(title: Column | str, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> Column:
    return contains_any(title, keywords)


def concat_name(first: Column | str, second: Column | str, sep: str = " ") -> Column:
    """Join two parts with a separator; NULL when either part is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(first), F.lit(sep), _col(second))


def split_tokens(text: Column | str) -> Column:
    """Split text at every newline and every single space; empty tokens are dropped."""
    return F.filter(F.split(_col(text), "[ \n]"), lambda t: t != F.lit(""))


def sanitize_key(c: Column | str) -> Column:
    """A storage key for a display name: every '/' becomes '_'."""
    return F.translate(_col(c), "/", "_")


def mentions(text: Column | str, keyword: str) -> Column:
    """Case-insensitive substring test ('sparkling' mentions 'spark')."""
    return F.lower(_col(text)).contains(keyword.lower())
