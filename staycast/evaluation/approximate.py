"""Approximate metrics from quantile sketches, for score sets too large to sort. Only the sketches are shuffled.

Error bounds are rank-based, so they hold even for heavily skewed or tied scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.evaluation.curve import CLASS_SUMS, N_BINS
from staycast.evaluation.ranking import AUC, KS
from staycast.functions.sql import literals, partition_by
from staycast.operators.columns import aggregate
from staycast.operators.joins import lookup_join
from staycast.operators.profiling import QUANTILE_ACCURACY
from staycast.runtime import materialize

QUANTILES_PER_CLASS = 500


def estimate_deciles(
    counts_df: DataFrame, keys: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Estimate each group's interior bin edges and return exact counts of the rows at or above each edge.

    `counts_df` must be the output of `to_class_counts`. The edges are materialized before use because sketches are
    nondeterministic and may change on recomputation.
    """
    percentiles = literals(cut / n_bins for cut in range(1, n_bins))
    edges_df = aggregate(
        counts_df,
        keys,
        "count(*) AS n",
        f"percentile_approx(score, array({percentiles}), {QUANTILE_ACCURACY}) AS edges",
    )
    cut_structs = ", ".join(
        f"struct({index + 1} AS cut_no, max(n) AS n, max(edges[{index}]) AS edge, "
        f"count_if(score >= edges[{index}]) AS n_top, sum(IF(score >= edges[{index}], n_high, 0)) AS n_top_high)"
        for index in range(n_bins - 1)
    )
    cuts_df = aggregate(
        lookup_join(counts_df, materialize(edges_df), keys),
        keys,
        f"array({cut_structs}) AS cuts",
    )
    return cuts_df.selectExpr(*keys, "inline(cuts)")


def estimate_ranking_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class sizes, `approx_auc` and `approx_ks` per group in one pass over `to_class_counts` output.

    Each class is approximated by `QUANTILES_PER_CLASS` evenly spaced quantiles, whose CDF differs from the class's
    exact CDF by at most 0.0011. Both metrics are therefore within 0.0022 of their exact values.
    """
    percentiles = literals(
        (step + 0.5) / QUANTILES_PER_CLASS for step in range(QUANTILES_PER_CLASS)
    )

    def build_points(label: int) -> str:
        sketch = f"percentile_approx(CASE WHEN n_high = {label} THEN score END, array({percentiles}), {QUANTILE_ACCURACY})"
        return f"transform(nvl({sketch}, array()), q -> struct(q AS score, {label} AS n_high, {1 - label} AS n_low))"

    sketches_df = aggregate(
        counts_df,
        keys,
        f"struct({', '.join(CLASS_SUMS)}) AS sizes",
        f"concat({build_points(1)}, {build_points(0)}) AS points",
    )
    points_df = aggregate(
        sketches_df.selectExpr(*keys, "sizes", "inline(points)"),
        [*keys, "sizes", "score"],
        *CLASS_SUMS,
    )
    partition_clause = partition_by(keys)
    curve_df = points_df.selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY score) - {name} AS {name}_before"
            for name in ("n_high", "n_low")
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS {name}_total"
            for name in ("n_high", "n_low")
        ),
    )
    metrics_df = aggregate(
        curve_df, [*keys, "sizes"], f"{AUC} AS approx_auc", f"{KS} AS approx_ks"
    )
    return metrics_df.selectExpr(*keys, "sizes.*", "approx_auc", "approx_ks")
