"""Sample and deduplicate labelled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, explode_outer, xxhash64

from staycast.llm.blocks import to_list_array, map_blocks, sanitize_text
from staycast.llm.similarity_sketch import sketch_sets
from staycast.llm.words import build_shingle_sets
from staycast.operators.sampling import sample_bottom_k
from staycast.runtime import materialize

_SKETCH_BINS = 4


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_rows` labelled ids, sampled by a hash of the id.

    `labels` has columns `doc_id` and `label`. Labels other than 0 and 1 are ignored, and an id with both is labelled
    1. Exact duplicates are removed so that a frequently repeated text cannot dominate the sample.
    """
    valid = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled = sample_bottom_k(valid, valid.count(), "xxhash64(doc_id)", max_rows)
    joined = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return joined.select(sanitize_text().alias("text"), "label").distinct()


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Reduce the output of `sample_labelled_texts` to about one example per group of near-duplicates.

    Otherwise every rare word in a heavily duplicated text would appear predictive of its label. A text is kept if, in
    all but at most one bin of a small similarity sketch, it has the lowest digest among texts with the same label and
    bin value.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        values = sketch_sets(*build_shingle_sets(texts, 5), _SKETCH_BINS).view(np.int64)
        return to_list_array(values.ravel(), np.arange(len(texts) + 1) * _SKETCH_BINS)

    keyed = examples.withColumn("digest", xxhash64("text", "label"))
    bins = keyed.select(
        "digest",
        "label",
        explode_outer(map_blocks(compute_sketches, col("text"), "array<bigint>")),
    )
    min_digests = bins.groupBy("label", "col").agg(F.min("digest").alias("digest"))
    representatives = (
        min_digests.groupBy("digest").count().filter(col("count") >= _SKETCH_BINS - 1)
    )
    return keyed.join(broadcast(materialize(representatives)), "digest", "semi").drop(
        "digest"
    )
