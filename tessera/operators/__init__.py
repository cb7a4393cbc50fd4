"""Generic relational building blocks shared by the jobs."""

from tessera.operators.dedupe import keep_first, keep_last
from tessera.operators.ranking import (
    average_rank,
    dense_rank_desc,
    top_k,
    top_k_per_group,
    with_position,
)
from tessera.operators.stats import (
    correlation_matrix,
    histograms,
    quantile_bounds,
    quantiles_long,
    unpivot_features,
    winsorized_means,
)
from tessera.operators.windows import pane_index, sliding_window_counts

__all__ = [
    "average_rank",
    "correlation_matrix",
    "dense_rank_desc",
    "histograms",
    "keep_first",
    "keep_last",
    "pane_index",
    "quantile_bounds",
    "quantiles_long",
    "sliding_window_counts",
    "top_k",
    "top_k_per_group",
    "unpivot_features",
    "winsorized_means",
    "with_position",
]
