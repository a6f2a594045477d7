"""Queries for evaluating the labelled scores of previous runs, grouped by run and split."""

from pyspark.sql import DataFrame, SparkSession

from staycast.evaluation.approximate import estimate_deciles, estimate_ranking_metrics
from staycast.evaluation.calibration import (
    bin_by_size,
    bin_by_width,
    histogram,
    reliability_curve,
    reliability_errors,
)
from staycast.evaluation.curve import (
    to_class_counts,
    compute_quantile_edges,
    build_score_curve,
)
from staycast.evaluation.gains import decile_gains
from staycast.evaluation.ranking import ranking_metrics
from staycast.evaluation.summary import as_named_metrics, rounded, summarise
from staycast.evaluation.thresholds import decision_metrics, decision_sweep
from staycast.runtime import materialize
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace

GROUP_KEYS = ("run_id", "split")


def score_quantile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the score decile boundaries, spanning 0 to 1."""
    edges_df = compute_quantile_edges(
        _compute_score_curve(spark, tables_dir), GROUP_KEYS, stretch=True
    )
    return edges_df.selectExpr(*GROUP_KEYS, "posexplode(edges) AS (edge_no, edge)")


def gains_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each decile's score range, class counts, cumulative capture and lift, and write a rounded report."""
    return _reported(
        "gains_table",
        decile_gains(materialize(_compute_score_curve(spark, tables_dir)), GROUP_KEYS),
    )


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 at the decision threshold."""
    return decision_metrics(_scores(spark, tables_dir), GROUP_KEYS)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the classification metrics at each threshold from 0 to 1 in steps of 0.01."""
    return decision_sweep(_compute_score_counts(spark, tables_dir), GROUP_KEYS)


def roc_auc_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and Gini coefficient."""
    return ranking_metrics(_compute_score_curve(spark, tables_dir), GROUP_KEYS).select(
        *GROUP_KEYS, "n_high", "n_low", "auc", "gini"
    )


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact step-wise average precision."""
    return ranking_metrics(_compute_score_curve(spark, tables_dir), GROUP_KEYS).select(
        *GROUP_KEYS, "n_thresholds", "average_precision"
    )


def ks_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic between the two classes' score distributions."""
    return ranking_metrics(_compute_score_curve(spark, tables_dir), GROUP_KEYS).select(
        *GROUP_KEYS, "ks"
    )


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts, threshold metrics and ranking metrics in one row per group, and write a rounded report."""
    return _reported("performance_summary", _compute_summary(spark, tables_dir))


def log_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the summaries as named, rounded metrics, such as `test_auc`."""
    metrics_table = Workspace.scratch(spark).table("score_metrics")
    metrics_table.replace(as_named_metrics(_compute_summary(spark, tables_dir)))
    return metrics_table.read()


def calibration_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reliability curve over ten equal-width bins."""
    return reliability_curve(
        bin_by_width(_compute_score_counts(spark, tables_dir)), GROUP_KEYS
    )


def calibration_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reliability curve over approximately equal-frequency bins."""
    return reliability_curve(
        bin_by_size(materialize(_compute_score_curve(spark, tables_dir)), GROUP_KEYS),
        GROUP_KEYS,
    )


def calibration_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Brier score and the expected and maximum calibration errors."""
    return reliability_errors(
        bin_by_width(_compute_score_counts(spark, tables_dir)), GROUP_KEYS
    )


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of the scores, including unlabelled rows."""
    return histogram(_scores(spark, tables_dir), GROUP_KEYS)


def approx_score_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate decile boundaries with a quantile sketch and compute exact counts at or above each boundary."""
    return estimate_deciles(_compute_score_counts(spark, tables_dir), GROUP_KEYS)


def approx_ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate ROC AUC and the KS statistic from sketches, in a single pass without sorting."""
    return estimate_ranking_metrics(
        _compute_score_counts(spark, tables_dir), GROUP_KEYS
    )


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def _compute_score_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_class_counts(_scores(spark, tables_dir), GROUP_KEYS)


def _compute_score_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_score_curve(_scores(spark, tables_dir), GROUP_KEYS)


def _compute_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    curve_df = materialize(_compute_score_curve(spark, tables_dir))
    return summarise(curve_df, decile_gains(curve_df, GROUP_KEYS), GROUP_KEYS)


def _reported(name: str, report_df: DataFrame) -> DataFrame:
    materialized_df = materialize(report_df)
    Workspace.scratch(report_df.sparkSession).table(f"reports/{name}").replace(
        rounded(materialized_df)
    )
    return materialized_df
