"""Evaluation and feature importance queries for the stored random forest models."""

from pyspark.sql import DataFrame, SparkSession

from staycast.config import CHALLENGER
from staycast.functions.sql import literal
from staycast.models.examples import TEST, TRAIN
from staycast.models.importance import shuffle_importance, top_inputs
from staycast.models.store import ModelStore
from staycast.operators.vectors import align_inputs
from staycast.plans.evaluation import compare_forests, evaluate_forest
from staycast.runtime import run_concurrently, create_local_df
from staycast.schemas import ID
from staycast.sources.tables import read_table

_REPORT_SCHEMA = """
    split string, total_n bigint, total_bad bigint, accuracy double, precision double, recall double, f1 double,
    auc double, ks double, avgpr_prob double, brier double, ece double, mce double"""
_COMPARISON_SCHEMA = "model_name string, n bigint, champion_auc double, challenger_auc double, n_disagree bigint, winner string"
_PERMUTATION_SCHEMA = (
    "input_name string, baseline_accuracy double, importance double, rank_no int"
)


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the champion's train and test metrics, and write its gains, calibration and importance reports."""
    store = ModelStore.over_tables(spark, tables_dir)
    empty_df = create_local_df(spark, [], _REPORT_SCHEMA)
    champion = store.resolve()
    if champion is None:
        return empty_df
    encoded_df = read_table(spark, tables_dir, "encoded_rows")
    labels_df = read_table(spark, tables_dir, "occupancy_labels")
    return evaluate_forest(
        store.workspace, champion.run_id, champion.forest, encoded_df, labels_df
    ).select(empty_df.columns)


def compare_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the champion and challenger on the current test set; return the winner and disagreement count."""
    store = ModelStore.over_tables(spark, tables_dir)
    champion, challenger = run_concurrently(
        store.resolve, lambda: store.resolve(alias=CHALLENGER)
    )
    if champion is None or challenger is None:
        return create_local_df(spark, [], _COMPARISON_SCHEMA)
    test_df = read_table(spark, tables_dir, "encoded_rows").filter(TEST)
    labels_df = read_table(spark, tables_dir, "occupancy_labels")
    comparison_df = compare_forests(
        champion.forest, challenger.forest, test_df, labels_df
    )
    return comparison_df.selectExpr(f"{literal(champion.name)} AS model_name", "*")


def forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 features of each stored forest, ranked by mean decrease in impurity."""
    return top_inputs(read_table(spark, tables_dir, "forest_nodes"), ["run_id"])


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the drop in the challenger's training accuracy when each feature is permuted."""
    challenger = ModelStore.over_tables(spark, tables_dir).resolve(alias=CHALLENGER)
    if challenger is None:
        return create_local_df(spark, [], _PERMUTATION_SCHEMA)
    train_df = align_inputs(
        read_table(spark, tables_dir, "encoded_rows").filter(TRAIN),
        challenger.forest.input_names,
    )
    return shuffle_importance(
        challenger.forest,
        train_df.join(read_table(spark, tables_dir, "occupancy_labels"), ID),
    )
