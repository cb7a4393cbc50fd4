"""Column expressions used by the jobs."""

from tessera.functions.dates import is_full_date_text, month_from_text, parse_full_date, year_from_text
from tessera.functions.numeric import clip, percent_label, round_half_even, safe_ratio
from tessera.functions.text import (
    DATA_JOB_KEYWORDS,
    clean_employer,
    clean_title,
    collapse_first_double_space,
    concat_name,
    contains_any,
    is_data_job,
    mentions,
    sanitize_key,
    split_tokens,
    strip_final_period,
)

__all__ = [
    "DATA_JOB_KEYWORDS",
    "clean_employer",
    "clean_title",
    "clip",
    "collapse_first_double_space",
    "concat_name",
    "contains_any",
    "is_data_job",
    "is_full_date_text",
    "mentions",
    "month_from_text",
    "parse_full_date",
    "percent_label",
    "round_half_even",
    "safe_ratio",
    "sanitize_key",
    "split_tokens",
    "strip_final_period",
    "year_from_text",
]
