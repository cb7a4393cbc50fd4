"""Grouped statistics: quantile bounds, winsorized means, correlation, histograms.

Each statistic is one or two aggregations over the whole table, never a pandas pass over a collected group:

* exact quantiles count equal values and take positions from running totals over one distributed sort, the same way
  for groups of every size;
* a winsorized mean joins one row of bounds per group back to the rows and averages the clamped values in a
  second aggregation; the bounds side has one row per group, and adaptive execution broadcasts it when its
  measured size is small or splits a skewed group otherwise;
* the correlation matrix is one aggregation of co-moments for all feature pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import clip
from tessera.operators.ranking import with_running_total


def quantile_bounds(df: DataFrame, keys: Sequence[str], cols: Sequence[str], lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    """One row per group with ``{col}_lo`` and ``{col}_hi``: the ``lo`` and ``hi`` quantiles of non-null values."""
    return quantiles(df, keys, cols, {"lo": lo, "hi": hi})


def approximate_quantile_bounds(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], lo: float = 0.1, hi: float = 0.9,
    accuracy: int = 1000, exact_rows: int = 1000,
) -> DataFrame:
    """As ``quantile_bounds``, from one aggregation whose partial results merge before the shuffle.

    Groups of more than ``exact_rows`` rows keep a quantile summary, whose bounds are values of the group at most a share of
    1 / ``accuracy`` of its rows away from the wanted place. In smaller groups a single place can be a larger share than that,
    so those count their values, which are few, and interpolate exactly.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows")).select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_rows")
    sized = df.join(sizes, [df[k].eqNullSafe(F.col(f"_s_{k}")) for k in keys])
    wanted, small = F.array(F.lit(float(lo)), F.lit(float(hi))), F.col("_rows") <= exact_rows
    found = sized.groupBy(*keys).agg(*[
        F.coalesce(
            F.percentile(F.when(small, F.col(c).cast("double")), wanted),
            F.percentile_approx(F.when(~small, F.col(c).cast("double")), wanted, F.lit(accuracy)),
        ).alias(c)
        for c in cols
    ])
    return found.select(*keys, *[F.get(c, F.lit(i)).alias(f"{c}_{side}") for c in cols for i, side in enumerate(("lo", "hi"))])


def quantiles(df: DataFrame, keys: Sequence[str], cols: Sequence[str], wanted: Mapping[str, float]) -> DataFrame:
    """One row per group with ``{col}_{name}`` for each quantile in ``wanted`` (name to share), of non-null values.

    Quantiles interpolate linearly at position p(n - 1) of the sorted values. Equal values are counted first, so a
    value that fills most of a group is one row. The counted values are sorted as a whole and given running totals; a
    value covers the positions up to its total, and each group's few wanted positions pick theirs. No group is gathered in
    one task, whatever its size. NULL counts as no value, but keeps the row of a group that has nothing else.
    """
    group = [*keys, "_column"]
    values = F.array(*[F.col(c).cast("double") for c in cols])
    counted = df.select(*keys, F.posexplode(values).alias("_column", "_v")).groupBy(*group, "_v").agg(F.count("_v").alias("_n"))
    totals = with_running_total(counted, [*group, "_v"], "_n", "_end", group, "_size")
    holds = lambda place: (place >= F.col("_end") - F.col("_n")) & (place < F.col("_end"))
    picked = []
    for p in wanted.values():
        place = (F.col("_size") - 1).cast("double") * F.lit(float(p))
        picked.append([F.max(F.when(holds(at), F.col("_v"))) for at in (F.floor(place), F.ceil(place))] + [F.max(place)])
    names = [f"_{side}{part}" for side in wanted for part in ("_low", "_high", "_place")]
    found = totals.groupBy(*group).agg(*[x.alias(name) for x, name in zip(sum(picked, []), names)])

    def between(side: str) -> Column:
        low, high, place = (F.col(f"_{side}_{part}") for part in ("low", "high", "place"))
        mixed = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        return F.when((F.floor(place) == F.ceil(place)) | (low == high), low).otherwise(mixed)

    found = found.select(*group, *[between(side).alias(f"_{side}") for side in wanted])
    return found.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_column") == i, F.col(f"_{side}"))).alias(f"{c}_{side}")
        for i, c in enumerate(cols) for side in wanted
    ])


def quantiles_long(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], lo: float = 0.1, hi: float = 0.9,
    lo_name: str = "q10", hi_name: str = "q90", feature_name: str = "feature",
) -> DataFrame:
    """One row per (group, column) that has a non-null value, with its two quantiles."""
    wide = quantile_bounds(df, keys, cols, lo, hi)
    entries = F.array(*[
        F.struct(F.lit(c).alias(feature_name), F.col(f"{c}_lo").alias(lo_name), F.col(f"{c}_hi").alias(hi_name))
        for c in cols
    ])
    long = wide.select(*keys, F.inline(entries))
    return long.where(F.col(lo_name).isNotNull())


def winsorized_means(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    lo: float = 0.1,
    hi: float = 0.9,
    bounds: Callable[..., DataFrame] = quantile_bounds,
) -> DataFrame:
    """Per group, the mean of each column after clamping its values to the group's [lo, hi] quantiles.

    No row is removed: values outside the bounds are moved onto them. NULL values are ignored. ``bounds`` finds the quantiles.
    """
    bounds = bounds(df.select(*keys, *cols), keys, cols, lo, hi)
    bounds = bounds.select(*[F.col(k).alias(f"_b_{k}") for k in keys], *[c for c in bounds.columns if c not in keys])
    rows = df.select(*keys, *cols)
    # NULL keys form a group in the aggregation, so they must also meet their bounds (a null-safe equi-join).
    joined = rows.join(bounds, [rows[k].eqNullSafe(F.col(f"_b_{k}")) for k in keys], "inner")
    means = [F.avg(clip(F.col(c), F.col(f"{c}_lo"), F.col(f"{c}_hi"))).alias(c) for c in cols]
    return joined.groupBy(*keys).agg(*means)


def correlation_matrix(df: DataFrame, cols: Sequence[str], a_name: str = "feature_a", b_name: str = "feature_b") -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over the rows where both values are present.

    NULL when fewer than two such rows or either side is constant (never a division error). The matrix is
    symmetric by construction and its diagonal is exactly 1 where defined. One aggregation computes every pair.
    """
    aggs: list[Column] = []
    pairs = list(combinations(range(len(cols)), 2))
    for i, j in pairs:
        a, b = F.col(cols[i]), F.col(cols[j])
        r = F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
        aggs.append(r.alias(f"_r_{i}_{j}"))
    for i, c in enumerate(cols):
        col = F.col(c)
        defined = (F.count(col) >= 2) & (F.coalesce(F.var_pop(col), F.lit(0.0)) > 0)
        aggs.append(F.when(defined, F.lit(1.0)).alias(f"_r_{i}_{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            src = f"_r_{min(i, j)}_{max(i, j)}"
            entries.append(F.struct(F.lit(cols[i]).alias(a_name), F.lit(cols[j]).alias(b_name), F.col(src).cast("double").alias("r")))
    return wide.select(F.inline(F.array(*entries)))


def unpivot_features(df: DataFrame, keys: Sequence[str], cols: Sequence[str], feature_name: str = "feature") -> DataFrame:
    """(keys, feature, value) rows for every non-null value of ``cols``."""
    long = df.unpivot(list(keys), list(cols), feature_name, "value")
    return long.where(F.col("value").isNotNull())


def _edge(lo: Column, hi: Column, b: Column, bins: int) -> Column:
    return lo + (hi - lo) * b.cast("double") / F.lit(float(bins))


def histograms(df: DataFrame, keys: Sequence[str], cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width histograms of each column per group over that group's own [min, max].

    Edges are e_b = lo + (hi - lo) * b / bins; bin b (1..bins) holds [e_(b-1), e_b) and the last bin also holds
    the maximum. A constant range widens to [lo - 0.5, hi + 0.5]. All bins are returned, empty ones with 0.
    """
    group = [*keys, "feature"]
    long = unpivot_features(df, keys, cols)
    ranges = long.groupBy(*group).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    ranges = ranges.select(
        *group,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("value")
    guess = F.least(
        F.greatest(F.floor((v - lo) / (hi - lo) * F.lit(float(bins))).cast("int") + F.lit(1), F.lit(1)),
        F.lit(bins),
    )
    # The guess can be one bin off where floating rounding meets an edge; compare with the edges themselves.
    exact = (
        F.when((guess > 1) & (v < _edge(lo, hi, guess - 1, bins)), guess - 1)
        .when((guess < bins) & (v >= _edge(lo, hi, guess, bins)), guess + 1)
        .otherwise(guess)
    )
    counts = (
        long.join(ranges, group, "inner")
        .groupBy(*group, exact.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select(*group, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        *group,
        "bin",
        _edge(lo, hi, F.col("bin") - 1, bins).alias("bin_lo"),
        _edge(lo, hi, F.col("bin"), bins).alias("bin_hi"),
    )
    out = grid.join(counts, [*group, "bin"], "left")
    return out.select(
        *group, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
