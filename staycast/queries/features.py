"""Queries for train/test splitting, feature encoding and feature relevance."""

from pyspark.sql import DataFrame, SparkSession

from staycast.clock import new_run_key
from staycast.config import CHAMPION, PRODUCTION_MODEL, Config
from staycast.listings import rules
from staycast.listings.cleaning import clean_features
from staycast.models.examples import TRAIN, count_label_matches, reconcile_labels
from staycast.models.store import ModelStore
from staycast.operators import encoding, sampling
from staycast.operators.columns import aggregate
from staycast.operators.relevance import (
    binned_mutual_information,
    compute_label_correlation,
    knn_mutual_information,
)
from staycast.operators.vectors import align_inputs, input_columns
from staycast.plans.features import (
    build_features,
    encode,
    read_encoded_listings,
    load_encoder,
    split,
)
from staycast.runtime import materialize
from staycast.schemas import (
    CATEGORICAL_FEATURES,
    ID,
    NUMERIC_FEATURES,
    PASS_THROUGH_COLUMNS,
    TARGET,
)
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace

_EXACT_CATEGORIES_CONFIG = Config(slug_indicators=False)


def split_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a stratified 70/30 split of the cleaned, deduplicated listings.

    Writes the features and targets and returns each listing's split assignment.
    """
    raw_df = read_table(spark, tables_dir, "listings")
    rates_df = read_table(spark, tables_dir, "exchange_rates")
    split_df = split(
        Workspace.scratch(spark), clean_features(raw_df, rates_df), Config()
    )
    return split_df.selectExpr(ID, "scrape_id", "lat", "lon", TARGET, "split")


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit scaling and one-hot encoding on the train set, save the encoder and tables, and return all encoded rows."""
    workspace = Workspace.scratch(spark)
    features_df = read_table(spark, tables_dir, "feature_rows")
    encode(workspace, features_df, _EXACT_CATEGORIES_CONFIG)
    return load_encoder(workspace).to_array(features_df, PASS_THROUGH_COLUMNS)


def daily_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full feature job on the stored and downloaded listings and return the encoded listings."""
    workspace = Workspace.scratch(spark)
    build_features(workspace, tables_dir, _EXACT_CATEGORIES_CONFIG, new_run_key())
    return read_encoded_listings(
        workspace, [ID, "scrape_id", "split", "lat", "lon", "price", TARGET]
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count high- and low-occupancy listings, using each listing's earliest usable scrape."""
    usable_df = read_table(spark, tables_dir, "listings").filter(rules.IS_USABLE)
    labels_df = aggregate(
        usable_df, ["id"], f"min_by({rules.HIGH_OCCUPANCY}, scrape_id) AS {TARGET}"
    )
    return sampling.class_balance(labels_df, TARGET)


def scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the train-set mean and standard deviation used to standardize each numeric feature."""
    return encoding.compute_scaler_statistics(
        read_table(spark, tables_dir, "feature_rows").filter(TRAIN), NUMERIC_FEATURES
    )


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each category is one-hot encoded, dropped as the reference level, or unseen in training."""
    return encoding.summarize_category_encoding(
        read_table(spark, tables_dir, "feature_rows"), CATEGORICAL_FEATURES
    )


def feature_target_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return listings with features but no label, or vice versa, and write a report of the overall match counts."""
    encoded_df = read_table(spark, tables_dir, "encoded_rows")
    labels_df = read_table(spark, tables_dir, "occupancy_labels")
    reconciled_df = materialize(reconcile_labels(encoded_df, labels_df))
    Workspace.scratch(spark).table("reports/label_matches").replace(
        count_label_matches(reconciled_df)
    )
    return reconciled_df.filter("problem IS NOT NULL")


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return feature arrays aligned to the champion model's inputs, or an empty DataFrame if there is no champion."""
    champion = ModelStore.over_tables(spark, tables_dir).holder(
        PRODUCTION_MODEL, CHAMPION
    )
    encoded_df = read_table(spark, tables_dir, "encoded_rows")
    aligned_df = (
        align_inputs(encoded_df, champion.input_names)
        if champion
        else align_inputs(encoded_df.limit(0), [])
    )
    return aligned_df.select(ID, "features")


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the encoded features by their correlation with the target on the train set."""
    return compute_label_correlation(*_read_train_inputs(spark, tables_dir), TARGET)


def information_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each feature's mutual information with the target on the train set, using decile bins."""
    return binned_mutual_information(*_read_train_inputs(spark, tables_dir), TARGET)


def information_gain_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each feature's mutual information with the target on the train set, using k-nearest neighbours."""
    return knn_mutual_information(*_read_train_inputs(spark, tables_dir), TARGET)


def _read_train_inputs(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, list[str]]:
    encoded_df = read_table(spark, tables_dir, "encoded_rows")
    return encoded_df.filter(TRAIN).join(
        read_table(spark, tables_dir, "occupancy_labels"), ID
    ), input_columns(encoded_df)
