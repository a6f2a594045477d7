"""Language-agnostic character, word and line statistics for text quality filtering."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm.blocks import flatten_code_points, offsets_to_row_indices, reduce_rows
from staycast.llm.words import EncodedSegments, mix64, split_lines, split_words

CHARACTER_KINDS = ("letter", "capital", "digit", "space", "stop", "pause", "symbol")
SHORT_WORD, LONG_WORD, SHORT_LINE = 3, 20, 30

_ITEM_BITS = 40


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the statistics keyed by name, with one value per text. All are 0 for an empty text."""
    return {
        **_compute_character_stats(texts),
        **_compute_word_stats(split_words(texts)),
        **_compute_line_stats(split_lines(texts)),
    }


def build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return the statistics as a feature matrix with one row per text."""
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def _compute_character_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, offsets = flatten_code_points(texts)
    kind_lookup = np.bincount(code_points)
    distinct_codes = np.flatnonzero(kind_lookup)
    kind_lookup[distinct_codes] = [
        CHARACTER_KINDS.index(_classify_character(chr(code))) for code in distinct_codes
    ]
    flat_indices = (
        offsets_to_row_indices(offsets) * len(CHARACTER_KINDS)
        + kind_lookup[code_points]
    )
    counts = np.bincount(
        flat_indices, minlength=len(texts) * len(CHARACTER_KINDS)
    ).reshape(len(texts), -1)
    sizes = np.diff(offsets)
    shares = {
        f"{kind}_share": count / np.maximum(sizes, 1)
        for kind, count in zip(CHARACTER_KINDS, counts.T)
    }
    return {"characters": sizes, **shares}


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capital" if category == "Lu" else "letter"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    if character in ".!?。！？":
        return "stop"
    return "pause" if character in ",;:'’，、" else "symbol"


def _compute_word_stats(words: EncodedSegments) -> dict[str, np.ndarray]:
    offsets = words.offsets
    sizes = np.diff(words.offsets)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    codes = words.codes.astype(np.uint64) + 1
    prev_codes = _lag_within_rows(codes, offsets)
    bigrams = mix64(codes) + prev_codes
    trigrams = mix64(bigrams) + _lag_within_rows(prev_codes, offsets)
    return {
        "words": sizes,
        "word_length": _row_means(lengths, offsets),
        "short_word_share": _row_means(lengths <= SHORT_WORD, offsets),
        "long_word_share": _row_means(lengths >= LONG_WORD, offsets),
        "letterless_word_share": _row_means(~_regex_mask(words, r"\pL"), offsets),
        "plain_word_share": _row_means(_regex_mask(words, r"^\pL+[.,;:!?]?$"), offsets),
        "stutter_share": _row_means(codes == prev_codes, offsets),
        "top_word_share": reduce_rows(*_row_value_counts(codes, offsets), np.maximum)
        / np.maximum(sizes, 1),
        "repeated_word_share": _duplicate_ratio(codes, offsets),
        "repeated_pair_share": _duplicate_ratio(bigrams, offsets),
        "repeated_triple_share": _duplicate_ratio(trigrams, offsets),
    }


def _compute_line_stats(lines: EncodedSegments) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(lines.distinct).to_numpy()[lines.codes]
    return {
        "lines": np.diff(lines.offsets),
        "line_length": _row_means(lengths, lines.offsets),
        "short_line_share": _row_means(lengths <= SHORT_LINE, lines.offsets),
        "finished_line_share": _row_means(
            _regex_mask(lines, r"[.!?。！？\"]\s*$"), lines.offsets
        ),
        "repeated_line_share": _duplicate_ratio(
            lines.codes.astype(np.uint64), lines.offsets
        ),
    }


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(values, offsets) / np.maximum(np.diff(offsets), 1)


def _regex_mask(segments: EncodedSegments, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(segments.distinct, pattern).to_numpy(
        zero_copy_only=False
    )[segments.codes]


def _lag_within_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag the values by one position within each row, filling the first position with 0."""
    shifted = np.insert(values, 0, 0)
    shifted[offsets] = 0
    return shifted[:-1]


def _row_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each distinct value per row, and the row offsets into those counts."""
    keys = offsets_to_row_indices(offsets) << _ITEM_BITS | (
        mix64(values) >> (64 - _ITEM_BITS)
    ).astype(np.int64)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return counts, np.searchsorted(distinct_keys, np.arange(len(offsets)) << _ITEM_BITS)


def _duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    return (sizes - np.diff(_row_value_counts(values, offsets)[1])) / np.maximum(
        sizes, 1
    )
