"""Identify a text's language by choosing the compression model that encodes it in the fewest bits."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from staycast.llm.blocks import (
    Batches,
    map_blocks,
    map_text_blocks,
    reduce_rows,
    to_struct_array,
    sanitize_text,
)
from staycast.llm.counting import aggregate_partial_sums
from staycast.llm.ppm import (
    ContextLevel,
    build_tree,
    extract_byte_ngrams,
    compute_code_lengths,
)
from staycast.runtime import collect_bounded, create_local_df, materialize

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 2_000

_N_FREQUENCY_BUCKETS = 64


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths by text (rows) and language (columns). Each distinct n-gram is looked up once."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct, indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        indices = indices[encoded.indices.to_numpy()]
        return np.array(
            [
                reduce_rows(compute_code_lengths(tree, distinct)[indices], offsets)
                for tree in self.trees.values()
            ]
        ).T

    def identify(self, texts: pa.Array) -> pa.Array:
        bits = self.text_bits(texts) if self.trees else np.zeros((len(texts), 1))
        detected = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        min_bits = bits.min(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.trees, UNDETERMINED]).take(
                np.where(detected, bits.argmin(1), len(self.trees))
            ),
            score=detected / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~detected,
            ),
        )


def fit_language_model(
    docs: DataFrame, order: int = 3, max_ngrams: int = 8_000_000
) -> LanguageModel:
    """Fit a model on the byte n-gram counts of rows with a `lang` and a `text`, using contexts of up to `order` bytes.

    The model grows with the corpus but is capped at `max_ngrams` because it is shipped to every executor. Above the
    cap, the n-grams with the lowest relative frequency in their language are pruned and encoded with an escape instead.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter("lang IS NOT NULL")
    partial_counts = map_text_blocks(
        labelled,
        partial(_count_ngrams, order=order),
        "lang string, ngram bigint, n bigint",
    )
    max_order_counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    sizes = collect_bounded(
        max_order_counts.groupBy("lang").agg(F.sum("n").alias("n_bytes")),
        MAX_LANGUAGES,
        "languages",
    )

    suffixes = max_order_counts.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    )
    counts = suffixes.groupBy(
        "lang", "depth", expr("ngram & (shiftleft(256L, 8 * depth) - 1) AS ngram")
    ).sum("n")
    sizes_df = create_local_df(
        docs.sparkSession,
        (row.asDict() for row in sizes),
        "lang string, n_bytes bigint",
    )
    counts_with_sizes = counts.toDF("lang", "depth", "ngram", "n").join(
        broadcast(sizes_df), "lang"
    )
    top_ngrams = _prune_rare_ngrams(counts_with_sizes, max_ngrams).toArrow()
    languages = sorted(row.lang for row in sizes)
    return LanguageModel(
        order,
        {
            lang: _build_context_tree(
                top_ngrams.filter(pc.field("lang") == lang), order
            )
            for lang in languages
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred`, its posterior probability `score` and `bits_per_byte`.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    are broken alphabetically. Each input row produces one output row, including duplicates and rows with a null id.
    Long texts are not truncated, no shuffle is needed, and columns other than `doc_id` and `text` are ignored.
    """
    prediction = map_blocks(
        model.identify,
        sanitize_text(),
        "lang_pred string, score double, bits_per_byte double",
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _count_ngrams(blocks: Batches, order: int) -> Batches:
    def count_for_language(block: pa.RecordBatch, lang: pa.Scalar) -> pa.Table:
        ngrams, _ = extract_byte_ngrams(
            block["text"].filter(pc.equal(block["lang"], lang)), order
        )
        distinct, counts = np.unique(ngrams, return_counts=True)
        return pa.table(
            {"lang": pa.repeat(lang, len(distinct)), "ngram": distinct, "n": counts}
        )

    tables = (
        count_for_language(block, lang)
        for block in blocks
        for lang in block["lang"].unique()
    )
    return aggregate_partial_sums(tables, ["lang", "ngram"])


def _prune_rare_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep as many whole frequency buckets as fit within `max_ngrams`, most frequent first.

    A suffix is never rarer than its n-gram, so the trees remain suffix-closed.
    """
    bucketed = materialize(
        counts.withColumn("grade", expr("int(log2(n_bytes / n))")).drop("n_bytes")
    )
    bucket_sizes = dict(
        collect_bounded(
            bucketed.groupBy("grade").count(), _N_FREQUENCY_BUCKETS, "grades of rarity"
        )
    )
    totals = np.cumsum(
        [bucket_sizes.get(bucket, 0) for bucket in range(_N_FREQUENCY_BUCKETS)]
    )
    if totals[-1] > max_ngrams:
        logger.warning(
            "the corpus has %d n-grams; the model keeps at most the %d commonest",
            totals[-1],
            max_ngrams,
        )
    return bucketed.filter(col("grade") < int((totals <= max_ngrams).sum())).drop(
        "grade"
    )


def _build_context_tree(counts: pa.Table, order: int) -> list[ContextLevel]:
    levels = (
        counts.filter(pc.field("depth") == depth).sort_by("ngram")
        for depth in range(order + 1)
    )
    return build_tree(
        [(level["ngram"].to_numpy(), level["n"].to_numpy()) for level in levels]
    )
