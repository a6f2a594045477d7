"""Classify document quality with boosted trees trained on full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from staycast.llm.blocks import to_list_array, map_blocks, sanitize_text
from staycast.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from staycast.llm.examples import sample_labelled_texts
from staycast.llm.text_statistics import build_statistics_matrix

MIN_QUALITY = 0.3


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a quality classifier on at most `max_rows` labelled documents.

    `labels_df` has columns `doc_id` and `label`, where 1 means high quality. Text statistics are computed on the
    executors, so the raw text is never collected. Null labels are ignored; with no labels the model always scores 0.5.
    """
    examples_df = sample_labelled_texts(docs_df, labels_df, max_rows)
    features_df = examples_df.select(
        xxhash64("text", "label").alias("draw"),
        "label",
        map_blocks(_statistics_list_array, col("text"), "array<float>").alias(
            "statistics"
        ),
    )
    sample = features_df.orderBy("draw").limit(max_rows).toArrow()
    values = sample["statistics"].combine_chunks().flatten().to_numpy()
    return fit_trees(
        values.reshape(len(sample), -1 if len(sample) else 0),
        sample["label"].to_numpy(),
        params,
    )


def score_quality(
    docs_df: DataFrame, model: BoostedTrees, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return `doc_id`, `score` (probability of label 1) and `predicted` (1 if `score >= threshold`), without a shuffle.

    Produces one row per input row, including duplicates and rows with a null id. Null texts are scored as empty
    strings, and long texts are not truncated. Columns other than `doc_id` and `text` are ignored.
    """
    scored_df = docs_df.select("doc_id", _score_column(model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs_df: DataFrame, model: BoostedTrees, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Keep the rows that `score_quality` classifies as high quality, with all columns unchanged."""
    return docs_df.filter(_score_column(model) >= threshold)


def _score_column(model: BoostedTrees) -> Column:
    return map_blocks(
        lambda texts: pa.array(model.probabilities(build_statistics_matrix(texts))),
        sanitize_text(),
        "double",
    )


def _statistics_list_array(texts: pa.Array) -> pa.Array:
    matrix = build_statistics_matrix(texts)
    return to_list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
