"""Derive weak token-level labels from document-level labels.

A cue is a word, prefix or suffix that occurs mostly in positive documents (label 1), at a statistically significant
rate. Tokens that match a cue inherit their document's label; all others are labelled 0.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from staycast.llm.blocks import Batches, map_text_blocks, offsets_to_row_indices
from staycast.llm.counting import aggregate_partial_sums
from staycast.llm.crf import tokenize
from staycast.runtime import materialize

PASSAGE_TOKENS = 8
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def select_cue_features(
    examples: DataFrame, max_cues: int = 100_000, min_llr: float = 11.0
) -> np.ndarray:
    """Return the feature hashes of the strongest cues in `examples` (`text`, `label`).

    A cue's positive rate must be at least halfway between the base rate and 1. Cues are filtered and ranked by the
    log-likelihood ratio (LLR) of their positive rate against the base rate. Each word is counted once per document.
    """
    partial_counts = map_text_blocks(
        examples, _count_features, "feature bigint, marked bigint, total bigint"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("marked", "total")]
    counts = materialize(partial_counts.groupBy("feature").agg(*sum_exprs))
    n_positive, n_total = counts.agg(*sum_exprs).first()
    base_rate = ((n_positive or 0) + 1) / ((n_total or 0) + 2)

    def llr_term(count: Column, expected_rate: float) -> Column:
        return count * log(greatest(count, lit(1)) / col("total") / expected_rate)

    llr = llr_term(col("marked"), base_rate) + llr_term(
        col("total") - col("marked"), 1 - base_rate
    )
    cues = counts.filter(
        (col("marked") >= col("total") * (1 + base_rate) / 2) & (llr >= min_llr)
    )
    return (
        cues.orderBy(llr.desc(), "feature")
        .limit(max_cues)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def label_passages(examples: DataFrame, cues: np.ndarray) -> DataFrame:
    """Extract short passages as `text`, with the `spans` of their positive tokens.

    Includes every passage that contains a cue, regardless of document label, plus the middle passage of each document.
    """
    return map_text_blocks(
        examples,
        partial(_extract_passages, cues=cues),
        f"text string, spans {SPANS_TYPE}",
    )


def _count_features(blocks: Batches) -> Batches:
    def extract_occurrences(block: pa.RecordBatch) -> pa.Table:
        tokens = tokenize(block["text"])
        row_indices = offsets_to_row_indices(tokens.offsets)
        first_indices = np.unique(
            tokens.features[0] + row_indices.astype(np.uint64), return_index=True
        )[1]
        features = tokens.features[:, first_indices].ravel().view(np.int64)
        labels = np.tile(
            block["label"].to_numpy().astype(np.int64)[row_indices[first_indices]],
            len(tokens.features),
        )
        return pa.table(
            {"feature": features, "marked": labels, "total": np.ones_like(labels)}
        )

    return aggregate_partial_sums(map(extract_occurrences, blocks), ["feature"])


def _extract_passages(blocks: Batches, cues: np.ndarray) -> Batches:
    for block in blocks:
        tokens = tokenize(block["text"])
        cue_mask = pc.is_in(tokens.features.ravel(), pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        has_cue = cue_mask.reshape(tokens.features.shape).any(axis=0)
        row_indices = offsets_to_row_indices(tokens.offsets)
        is_positive = has_cue & (block["label"].to_numpy()[row_indices] == 1)
        positions = np.arange(len(row_indices)) - tokens.offsets[row_indices]
        anchors = np.flatnonzero(
            has_cue | (positions == np.diff(tokens.offsets)[row_indices] // 2)
        )
        texts = block["text"].to_pylist()
        passages = []
        spans = []
        for start in np.unique(anchors - positions[anchors] % PASSAGE_TOKENS):
            token_range = range(
                start,
                min(start + PASSAGE_TOKENS, tokens.offsets[row_indices[start] + 1]),
            )
            offset = tokens.starts[start]
            passages.append(
                texts[row_indices[start]][offset : tokens.ends[token_range[-1]]]
            )
            spans.append(
                [
                    (tokens.starts[i] - offset, tokens.ends[i] - offset)
                    for i in token_range
                    if is_positive[i]
                ]
            )
        yield pa.record_batch(
            {
                "text": pa.array(passages, pa.string()),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
        )
