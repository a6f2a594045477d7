"""Detect toxic spans with a conditional random field (CRF) and score documents by their amount of toxic content."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, xxhash64

from staycast.llm.blocks import (
    to_list_array,
    map_blocks,
    offsets_to_row_indices,
    reduce_rows,
    to_struct_array,
    sanitize_text,
)
from staycast.llm.boosting import sigmoid
from staycast.llm.crf import SpanTagger, Tokens, fit_tagger, tokenize
from staycast.llm.examples import sample_labelled_texts, deduplicate_examples
from staycast.llm.weak_labels import SPANS_TYPE, select_cue_features, label_passages
from staycast.runtime import materialize

MIN_TOXICITY = 0.5
# Smoothing term added to the token count, so one ambiguous word does not give a very short text a high toxic density.
LENGTH_PRIOR = 50
# Marginals only count above this floor; otherwise those of benign tokens would add up to a high score in a long text.
NOISE_FLOOR = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that map the peak and density of its marginals to a score."""

    tagger: SpanTagger
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        marginals = self.tagger.marginals(tokens)
        return to_struct_array(
            score=sigmoid(
                (_build_score_features(marginals, tokens) * self.calibration).sum(
                    axis=1
                )
            ),
            toxic_tokens=reduce_rows(marginals, tokens.offsets),
            spans=_extract_spans(marginals >= 0.5, tokens),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    tagger: SpanTagger | None = None,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is toxic) using at most `max_rows` labelled documents.

    If manually annotated spans are available, pass a `tagger` fitted on them; otherwise token labels are inferred from
    the document labels. Null labels are ignored, and a model fitted without any labels flags nothing as toxic.
    """
    examples = deduplicate_examples(
        materialize(sample_labelled_texts(docs, labels, max_rows))
    )
    tagger = tagger or fit_span_tagger(
        label_passages(examples, select_cue_features(examples))
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        return pa.array(
            _build_score_features(tagger.marginals(tokens), tokens).tolist()
        )

    features_col = map_blocks(extract_features, col("text"), "array<double>")
    featurized = examples.select(
        xxhash64("text", "label").alias("draw"), "label", features_col.alias("evidence")
    )
    sample = featurized.orderBy("draw").limit(max_rows).toArrow()
    features = sample["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
    return ToxicityModel(tagger, _calibrate(features, sample["label"].to_numpy()))


def fit_span_tagger(passages: DataFrame, max_rows: int = 40_000) -> SpanTagger:
    """Fit the CRF on a hash-based sample of at most `max_rows` sentence-length `passages`.

    Each passage has a `text` and its toxic `spans`, given as zero-based character offsets `start` and `end`
    (exclusive). Null means no spans. A token is labelled toxic if it starts within a span.
    """
    non_null_spans = array_compact(col("spans").cast(SPANS_TYPE))
    annotated = passages.select(
        sanitize_text().alias("text"), non_null_spans.alias("spans")
    )
    sample = annotated.orderBy(xxhash64("text", "spans")).limit(max_rows).toArrow()
    tokens = tokenize(sample["text"].combine_chunks())
    spans = sample["spans"].combine_chunks()
    token_keys = offsets_to_row_indices(tokens.offsets) << 32 | tokens.starts
    row_prefixes = spans.value_parent_indices().to_numpy() << 32
    n_started, n_ended = (
        np.searchsorted(
            np.sort(row_prefixes | bounds.fill_null(0).to_numpy()),
            token_keys,
            side="right",
        )
        for bounds in spans.flatten().flatten()
    )
    return fit_tagger(tokens, n_started > n_ended)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = MIN_TOXICITY
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` (1 if score >= `threshold`), the expected `toxic_tokens` and `spans`.

    Spans are runs of tokens with a toxic probability of at least 0.5, given as zero-based, end-exclusive character
    offsets. Returns one row per input row without a shuffle, including duplicates and rows with a null id. Null text
    is treated as empty and has no spans, and long texts are tagged as a single sequence. Columns other than `doc_id`
    and `text` are ignored.
    """
    scored = docs.select("doc_id", _toxicity_column(model).alias("found")).select(
        "doc_id", "found.*"
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "score", predicted.alias("predicted"), "toxic_tokens", "spans"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = MIN_TOXICITY
) -> DataFrame:
    """Return the rows that `score_toxicity` predicts as non-toxic, with all columns unchanged."""
    return docs.filter(_toxicity_column(model)["score"] < threshold)


def _toxicity_column(model: ToxicityModel) -> Column:
    return map_blocks(
        model.assess,
        sanitize_text(),
        f"score double, toxic_tokens double, spans {SPANS_TYPE}",
    )


def _build_score_features(marginals: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Return features per text: an intercept, the log-scaled peak marginal and the log-scaled toxic percentage."""
    expected_count = reduce_rows(
        np.maximum(marginals - NOISE_FLOOR, 0) / (1 - NOISE_FLOOR), tokens.offsets
    )
    toxic_pct = 100 * expected_count / (np.diff(tokens.offsets) + LENGTH_PRIOR)
    peak = reduce_rows(marginals, tokens.offsets, np.maximum)
    return np.column_stack(
        [np.ones(len(expected_count)), -np.log1p(-0.999 * peak), np.log1p(toxic_pct)]
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, l2: float = 0.3, n_steps: int = 25
) -> np.ndarray:
    """Fit a logistic regression using Newton's method.

    Weights are L2-regularised towards a prior that classifies texts without toxic tokens as non-toxic.
    """
    prior = np.array([-3.0, 0.5, 3.0])
    weights = np.zeros(3)
    for _ in range(n_steps):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2 * np.eye(3)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2 * (weights - prior)
        )
    return weights


def _extract_spans(is_toxic: np.ndarray, tokens: Tokens) -> pa.Array:
    extends_span = is_toxic & np.roll(is_toxic, 1) & tokens.follows
    first_idx = np.flatnonzero(is_toxic & ~extends_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(extends_span, -1))
    spans = to_struct_array(start=tokens.starts[first_idx], end=tokens.ends[last_idx])
    return to_list_array(spans, np.searchsorted(first_idx, tokens.offsets))
