"""Class weighting, fold assignment, oversampling and feature permutation for the training set."""

from pyspark.sql import DataFrame, SparkSession

from staycast.models.examples import TRAIN, read_examples
from staycast.models.importance import N_REPEATS
from staycast.models.search import N_FOLDS
from staycast.operators import sampling
from staycast.operators.neighbours import nearest_neighbours
from staycast.operators.oversampling import N_NEIGHBOURS, minority_rows, oversample
from staycast.runtime import materialize
from staycast.schemas import ID, TARGET
from staycast.sources.tables import read_table


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight each training row so that both classes have the same total weight."""
    labels_df = read_examples(spark, tables_dir).filter(TRAIN).select(ID, TARGET)
    return sampling.with_class_weights(
        labels_df, TARGET, sampling.count_by_class(labels_df, TARGET)
    )


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomly assign the training rows to five folds, preserving class proportions."""
    labels_df = read_examples(spark, tables_dir).filter(TRAIN).select(ID, TARGET)
    return sampling.stratified_folds(materialize(labels_df), ID, TARGET, N_FOLDS)


def minority_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five nearest same-class neighbours of each minority-class training row."""
    train_df = read_examples(spark, tables_dir).filter(TRAIN)
    return nearest_neighbours(
        minority_rows(train_df, ID, TARGET, sampling.count_by_class(train_df, TARGET)),
        ID,
        N_NEIGHBOURS,
    )


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance the training set with SMOTE, interpolating synthetic rows between minority-class neighbours."""
    return oversample(
        materialize(read_examples(spark, tables_dir).filter(TRAIN)), ID, TARGET
    )


def permute_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each training row's original and shuffled price for ten permutations of the whole column."""
    prices_df = (
        read_table(spark, tables_dir, "encoded_rows").filter(TRAIN).select(ID, "price")
    )
    pairs_df = sampling.pair_with_donors(prices_df, ID, "price", N_REPEATS)
    return pairs_df.selectExpr(
        "repeat_no", ID, "price", "donor_id", "donor_value AS shuffled_price"
    )
