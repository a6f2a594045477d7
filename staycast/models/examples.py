"""Join encoded rows to their labels, always by id and never by row position."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators.vectors import align_inputs, input_columns
from staycast.schemas import ID, TARGET
from staycast.sources.tables import read_table

TRAIN = "split = 'train'"
TEST = "split = 'test'"


def build_labelled_examples(
    encoded: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the id, split, label and a `features` array of all inputs, with null inputs filled with 0.

    A left join also keeps unlabelled rows.
    """
    features = align_inputs(encoded, input_columns(encoded))
    return features.join(labels, ID, how).selectExpr(ID, "split", TARGET, "features")


def read_examples(
    spark: SparkSession, tables_dir: str, how: str = "inner"
) -> DataFrame:
    """Read the `encoded_rows` and `occupancy_labels` tables and join them with `build_labelled_examples`."""
    encoded = read_table(spark, tables_dir, "encoded_rows")
    return build_labelled_examples(
        encoded, read_table(spark, tables_dir, "occupancy_labels"), how
    )


def reconcile_labels(encoded: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer join features and labels, setting `problem` to `no_label`, `no_features`, or null if matched."""
    features = encoded.selectExpr(ID, "split", "true AS encoded")
    joined = features.join(labels.selectExpr("*", "true AS labelled"), ID, "full")
    problem_expr = "CASE WHEN labelled IS NULL THEN 'no_label' WHEN encoded IS NULL THEN 'no_features' END AS problem"
    return joined.selectExpr(ID, problem_expr, "split", TARGET)


def count_label_matches(reconciled: DataFrame) -> DataFrame:
    """Count the feature rows, labels and matched rows in the output of `reconcile_labels`."""
    return reconciled.selectExpr(
        "count_if(problem IS DISTINCT FROM 'no_features') AS n_feature_rows",
        "count_if(problem IS DISTINCT FROM 'no_label') AS n_labels",
        "count_if(problem IS NULL) AS n_matched",
    )
