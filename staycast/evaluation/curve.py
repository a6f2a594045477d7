"""Class counts per score and the cumulative count curve used to compute all exact rank-based metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.operators.columns import aggregate
from staycast.operators.joins import lookup_join
from staycast.operators.ordering import add_running_totals
from staycast.runtime import materialize

N_BINS = 10
HAS_SCORE = "y_score IS NOT NULL AND NOT isnan(y_score)"
IS_EVALUABLE = f"y_true IS NOT NULL AND {HAS_SCORE}"
CLASS_SUMS = ("sum(n_high) AS n_high", "sum(n_low) AS n_low")


def to_class_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each row to a count of one for its class, dropping rows with a missing label or score."""
    return scores_df.filter(IS_EVALUABLE).selectExpr(
        *keys,
        "y_score AS score",
        "CAST(y_true AS BIGINT) AS n_high",
        "CAST(1 - y_true AS BIGINT) AS n_low",
    )


def build_score_curve(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts per distinct score, with cumulative counts below it (`_before`) and group totals (`_total`).

    Tied scores are aggregated before the shuffle, and large groups are split across tasks. Downstream functions may
    scan the curve more than once, so `materialize` it first.
    """
    counts_df = aggregate(
        to_class_counts(scores_df, keys), [*keys, "score"], *CLASS_SUMS
    )
    return add_running_totals(counts_df, keys, ["score"], ["n_high", "n_low"])


def compute_quantile_edges(
    curve_df: DataFrame, keys: Sequence[str], stretch: bool, n_bins: int = N_BINS
) -> DataFrame:
    """Compute each group's distinct, linearly interpolated score quantiles as an `edges` array.

    If `stretch` is set, the outer edges are extended to 0 and 1. Groups with fewer than three distinct edges fall
    back to equal-width bins.
    """
    steps = f"sequence(0, {n_bins})"
    rank_ranges_df = curve_df.selectExpr(
        *keys,
        "score",
        "n_high_total + n_low_total - 1 AS last_position",
        f"(n_high_before + n_low_before - 1) * {n_bins} AS opens",
        f"(n_high_before + n_low_before + n_high + n_low) * {n_bins} AS closes",
    )
    # Quantile k is at position last_position * k / n_bins, interpolated from the scores less than one position away.
    neighbors_df = rank_ranges_df.selectExpr("*", f"explode({steps}) AS k").filter(
        "last_position * k > opens AND last_position * k < closes"
    )
    quantiles_df = aggregate(
        neighbors_df,
        [*keys, "k"],
        f"min(score) + (max(score) - min(score)) * (max(last_position * k % {n_bins}) / {n_bins}) AS edge",
    )
    edges_expr = (
        "concat(array(0D), slice(found, 2, size(found) - 2), array(1D))"
        if stretch
        else "found"
    )
    return aggregate(
        quantiles_df, keys, "sort_array(collect_set(edge)) AS found"
    ).selectExpr(
        *keys,
        f"IF(size(found) < 3, transform({steps}, k -> k / {n_bins}), {edges_expr}) AS edges",
    )


def with_quantile_bins(
    curve_df: DataFrame, keys: Sequence[str], stretch: bool, n_bins: int = N_BINS
) -> DataFrame:
    """Add the group's number of quantile edges (`n_edges`) and the number at or below each score (`edges_reached`)."""
    edges_df = materialize(compute_quantile_edges(curve_df, keys, stretch, n_bins))
    return lookup_join(curve_df, edges_df, keys).selectExpr(
        "* EXCEPT (edges)",
        "size(edges) AS n_edges",
        "size(filter(edges, edge -> edge <= score)) AS edges_reached",
    )
