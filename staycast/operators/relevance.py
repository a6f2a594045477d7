"""Feature relevance: correlation and mutual information between numeric inputs and a binary (0/1) label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.functions.numeric import digamma
from staycast.functions.sql import quote_all, text_array
from staycast.operators.columns import aggregate
from staycast.operators.ordering import add_report_rank, add_running_totals
from staycast.runtime import materialize

N_BINS = 10
N_NEIGHBOURS = 3
WINDOW_ROWS = 4096


def compute_label_correlation(
    rows: DataFrame, input_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute each input's Pearson `correlation` with the label over its `n` non-null rows, ranked ascending.

    The correlation is null if the input or the label is constant.
    """
    correlations_df = aggregate(
        _unpivot_inputs(rows, input_cols, label).selectExpr(
            "slot", "value", "CASE WHEN value IS NOT NULL THEN label END AS label"
        ),
        ["slot"],
        "count(value) AS n",
        """CASE WHEN min(value) < max(value) AND min(label) < max(label)
                THEN try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label)) END AS correlation""",
    )
    return add_report_rank(
        _join_input_names(correlations_df, input_cols).fillna({"n": 0}),
        "round(correlation, 9) NULLS LAST, input_name",
    )


def binned_mutual_information(
    rows: DataFrame, input_cols: Sequence[str], label: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute the mutual information (`gain`, in nats) between the label and each quantile-binned input.

    Inputs with at most `n_bins` distinct values get one bin per value, and nulls get a separate bin. A bin edge is
    <= a value exactly when its position precedes the value's last position, so running counts determine the bins.
    """
    counts_df = aggregate(
        _unpivot_inputs(rows, input_cols, label),
        ["slot", "value"],
        "count(*) AS n",
        "sum(label) AS n_high",
        "count(value) AS known",
    ).selectExpr("*", "IF(value IS NULL, 0, 1) AS n_values")
    bin_expr = f"""
        CASE WHEN value IS NULL THEN -1
             WHEN n_values_total <= {n_bins} THEN n_values_before
             ELSE least(((known_before + known) * {n_bins} - 1) DIV (known_total - 1), {n_bins - 1}) END AS bin_no"""
    cumulative_df = add_running_totals(
        counts_df, ["slot"], ["value"], ["known", "n_values"]
    )
    bins_df = aggregate(
        cumulative_df, ["slot", bin_expr], "sum(n) AS n", "sum(n_high) AS n_high"
    )
    within_bin_entropy_expr = f"sum({_weighted_entropy_expr('n_high', 'n')})"
    gains_df = aggregate(
        bins_df,
        ["slot"],
        "CAST(count(*) AS INT) AS n_bins",
        f"greatest(({_weighted_entropy_expr('sum(n_high)', 'sum(n)')} - {within_bin_entropy_expr}) / sum(n), 0D) AS gain",
    )
    return _join_input_names(gains_df, input_cols).fillna(0)


def knn_mutual_information(
    rows: DataFrame, input_cols: Sequence[str], label: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Estimate mutual information (`gain`, in nats) by k-nearest neighbours over each input's `n` non-null rows.

    For each value, find the smallest surrounding interval with k other rows of the same class. The fewer rows of
    other classes it contains, the more informative the input (Ross, 2014). Ties are counted together (Gao et al.,
    2017), which avoids random jitter and allows the computation to run on distinct values.
    """
    counts_df = aggregate(
        _unpivot_inputs(rows, input_cols, label).filter("value IS NOT NULL"),
        ["slot", "label", "value"],
        "count(*) AS n",
    ).selectExpr("*", "1 AS n_values")
    class_counts_df = add_running_totals(
        counts_df, ["slot", "label"], ["value"], ["n", "n_values"]
    ).filter("n_total > 1")
    neighbour_counts_df = _count_rows_in_intervals(
        materialize(_neighbour_intervals(class_counts_df, k))
    )
    mean_term_expr = f"sum(n * ({digamma('n_same')} - {digamma('n_total')} - {digamma('n_any')})) / sum(n)"
    gains_df = aggregate(
        neighbour_counts_df,
        ["slot"],
        "sum(n) AS n",
        f"greatest({digamma('sum(n)')} + {mean_term_expr}, 0D) AS gain",
    )
    return _join_input_names(gains_df, input_cols).fillna(0)


def _neighbour_intervals(class_counts_df: DataFrame, k: int) -> DataFrame:
    """Compute the interval [`low`, `high`] and its same-class neighbour count `n_same` for each class and value.

    Only the k values on either side are needed, so each class's sorted values are split into window partitions
    that overlap by k values on each side.
    """
    first_chunk = f"greatest(n_values_before - {k}, 0) DIV {WINDOW_ROWS}"
    last_chunk = f"(n_values_before + {k}) DIV {WINDOW_ROWS}"
    window_spec = f"PARTITION BY slot, label, stretch ORDER BY value ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING"

    def neighbour_count_expr(condition: str) -> str:
        return f"aggregate(near, -1L, (total, other) -> total + IF({condition}, other.n, 0))"

    radius_expr = f"""array_min(filter(transform(near, other -> abs(other.value - value)),
                                  reach -> {neighbour_count_expr("abs(other.value - value) <= reach")} >= least({k}, n_total - 1)))"""
    within_radius_expr = "filter(near.value, other -> abs(other - value) <= radius)"
    return (
        class_counts_df.selectExpr(
            "*", f"explode(sequence({first_chunk}, {last_chunk})) AS stretch"
        )
        .selectExpr("*", f"collect_list(struct(value, n)) OVER ({window_spec}) AS near")
        .filter(f"stretch = n_values_before DIV {WINDOW_ROWS}")
        .selectExpr("*", f"{radius_expr} AS radius")
        .selectExpr(
            "*",
            f"concat({within_radius_expr}, array(value - radius, value + radius)) AS covered",
        )
        .selectExpr("*", "array_min(covered) AS low", "array_max(covered) AS high")
        .selectExpr(
            "*",
            f"{neighbour_count_expr('other.value >= low AND other.value <= high')} AS n_same",
        )
        .select("slot", "label", "value", "n", "n_total", "n_same", "low", "high")
    )


def _count_rows_in_intervals(intervals_df: DataFrame) -> DataFrame:
    """Count the neighbours of any class (`n_any`) in each interval by sorting endpoints and values together."""
    interval_keys = ["slot", "label", "value", "n", "n_total", "n_same"]
    sweep_events_df = intervals_df.selectExpr(
        *interval_keys,
        "stack(3, low, -1, 0L, value, 0, n, high, 1, 0L) AS (place, side, weight)",
    )
    cumulative_df = add_running_totals(
        sweep_events_df, ["slot"], ["place", "side", "label", "value"], ["weight"]
    )
    return aggregate(
        cumulative_df.filter("side != 0"),
        interval_keys,
        "sum(side * weight_before) - 1 AS n_any",
    )


def _weighted_entropy_expr(n_high: str, n: str) -> str:
    """Build a SQL expression for the label entropy over `n` rows, multiplied by `n`."""
    terms = (
        f"IF({count} > 0, {count} * ln({n} / {count}), 0D)"
        for count in (n_high, f"({n} - {n_high})")
    )
    return f"({' + '.join(terms)})"


def _unpivot_inputs(
    rows: DataFrame, input_cols: Sequence[str], label: str
) -> DataFrame:
    values_expr = f"CAST(array({quote_all(input_cols)}) AS array<double>)"
    return rows.selectExpr(
        f"{label} AS label", f"posexplode({values_expr}) AS (slot, value)"
    )


def _join_input_names(metrics_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Replace `slot` with `input_name`, returning one row per input even if it is missing from `metrics_df`."""
    indices_df = metrics_df.sparkSession.range(
        len(input_cols), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS slot")
    name_expr = f"{text_array(input_cols)}[slot] AS input_name"
    return indices_df.join(metrics_df, "slot", "left").selectExpr(
        name_expr, "* EXCEPT (slot)"
    )
