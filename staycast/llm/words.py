"""Word tokenization, shingling and 64-bit hashing for blocks of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staycast.llm.blocks import sizes_to_offsets, offsets_to_row_indices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class EncodedSegments(NamedTuple):
    """Dictionary-encoded words or lines of a block, where `codes` index into `distinct`."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> EncodedSegments:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    return _encode_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_lines(texts: pa.Array) -> EncodedSegments:
    return _encode_non_empty(pc.split_pattern(texts, "\n"))


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and the per-text offsets.

    A text with fewer than `width` words yields a single shingle of all its words; a text with no words yields none.
    """
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.offsets + width * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[
        np.arange(len(words.codes)) + width * offsets_to_row_indices(words.offsets)
    ] = word_hashes[words.codes]
    shingle_hashes = padded[:-width]
    for shift in range(1, width):
        shingle_hashes = mix64(shingle_hashes) + padded[shift : shift - width]

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    sets = [
        _sorted_unique(shingle_hashes[start : start + n])
        for start, n in zip(starts.tolist(), n_shingles.tolist())
    ]
    return np.concatenate(sets), sizes_to_offsets(
        np.array([len(shingles) for shingles in sets])
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _encode_non_empty(lists: pa.ListArray) -> EncodedSegments:
    segments = lists.flatten()
    non_empty = pc.binary_length(segments).to_numpy() > 0
    encoded = segments.dictionary_encode()
    return EncodedSegments(
        encoded.indices.to_numpy()[non_empty],
        sizes_to_offsets(non_empty)[lists.offsets.to_numpy()],
        encoded.dictionary,
    )
