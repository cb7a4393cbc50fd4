"""Order-aware de-duplication.

"Keep the first row per key" is written as an aggregation with ``min`` / ``max`` over a struct of the
row, not as ``row_number()`` over a window. The aggregation combines on the map side, so a key that holds a
third of all rows is reduced before the shuffle instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], first: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    # Order by the given columns, then by every other column, so the choice is deterministic even when the
    # order columns tie.
    comparable = [c for c in payload if isinstance(df.schema[c].dataType, T.AtomicType)]
    names = [c if isinstance(c, str) and c in payload else f"_order_{i}" for i, c in enumerate(order)]
    given = [c.alias(name) for c, name in zip(_as_cols(order), names)]
    rank_key = F.struct(*given, *[F.col(c) for c in comparable if c not in names])
    if comparable == payload:
        # What the rows are ordered by is the whole row, so it need not travel a second time.
        row = F.min(rank_key) if first else F.max(rank_key)
    else:
        row = (F.min_by if first else F.max_by)(F.struct(*[F.col(c) for c in payload]), rank_key)
    picked = df.groupBy(*keys).agg(row.alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row that comes first in ``order`` (ascending). NULL keys form one group."""
    return _pick(df, keys, order, first=True)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row that comes last in ``order`` (the latest write wins)."""
    return _pick(df, keys, order, first=False)
