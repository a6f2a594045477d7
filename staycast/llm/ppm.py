"""Byte-level prediction by partial matching (PPM) with escape method C, full exclusion and static counts.

Each n-gram is encoded as an integer with its last byte in the least significant position. Dropping that byte gives its
context, and dropping the most significant byte gives the next lower-order n-gram.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staycast.llm.blocks import flatten_bytes

# Byte used to left-pad the context at the start of each text.
PADDING = ord(" ")


class ContextLevel(NamedTuple):
    """One level of a context tree, with code lengths in bits for each observed n-gram and each context's escape."""

    ngrams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte (that byte and the `order` preceding bytes), along with the text offsets."""
    data, offsets = flatten_bytes(texts)
    ngrams = data.astype(np.int64)
    for lag in range(1, order + 1):
        data = np.insert(data, 0, PADDING)
        data[offsets] = PADDING
        data = data[:-1]
        ngrams |= data.astype(np.int64) << 8 * lag
    return ngrams, offsets


def build_tree(
    ngram_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[ContextLevel]:
    """Build a context tree from the sorted n-grams and counts for orders 0, 1, and so on.

    Every n-gram's suffix must also be present, so the bytes seen after a context are a subset of those seen after its
    suffix. The symbols an escape excludes then depend only on the context being escaped, which lets the exclusion
    adjustment be precomputed in that context's escape cost.
    """
    levels: list[ContextLevel] = []
    lower_counts = lower_totals = np.zeros(0)
    for order, (ngrams, counts) in enumerate(ngram_counts):
        if not len(ngrams):
            break
        contexts, first_indices, context_indices, n_symbols = np.unique_all(ngrams >> 8)
        totals = np.bincount(context_indices, counts) + n_symbols
        if order:
            suffix_indices = np.searchsorted(
                levels[-1].ngrams, _last_bytes(ngrams, order)
            )
            remaining_mass = (
                1
                - np.bincount(context_indices, lower_counts[suffix_indices])
                / lower_totals[suffix_indices[first_indices]]
            )
        else:
            remaining_mass = 1 - n_symbols / 256
        escape_bits = np.log2(totals / n_symbols * remaining_mass)
        levels.append(
            ContextLevel(
                ngrams, np.log2(totals[context_indices] / counts), contexts, escape_bits
            )
        )
        lower_counts = counts
        lower_totals = totals[context_indices]
    return levels


def compute_code_lengths(
    tree: Sequence[ContextLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, backing off to the longest context that predicts it."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for order, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams[pending], order + 1)
        indices, ngram_found = _search_sorted(level.ngrams, suffixes)
        bits[pending[ngram_found]] += level.bits[indices[ngram_found]]
        pending = pending[~ngram_found]
        indices, context_found = _search_sorted(
            level.contexts, suffixes[~ngram_found] >> 8
        )
        bits[pending[context_found]] += level.escape_bits[indices[context_found]]
    bits[pending] += 8
    return bits


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (256**n - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
