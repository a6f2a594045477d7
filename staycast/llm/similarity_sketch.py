"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) with LSH banding.

Each round hashes every element of a set to a bin, and each bin keeps the minimum hash from the first round that hit
it. After `n_bins` rounds, each bin that is still empty gets a dedicated round that assigns all elements to it. As a
result, every bin is filled, two sets match in a bin with probability equal to their Jaccard similarity, the number of
matching bins satisfies Chernoff bounds, and a large set needs one round instead of one per bin.
"""

import math

import numpy as np

from staycast.llm.blocks import offsets_to_row_indices
from staycast.llm.words import GOLDEN_GAMMA, mix64

_EMPTY = np.iinfo(np.uint64).max
_HASH_BITS = 48


def compute_band_count(similarity: float, band_size: int, max_miss_rate: float) -> int:
    """Return the number of bands needed to keep the false negative rate at `similarity` within `max_miss_rate`."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(max_miss_rate) / math.log1p(-(similarity**band_size)))
    )


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Return one row of `n_bins` values per set. The high bits hold the round, so earlier rounds take precedence."""
    if 2 * n_bins >= 2 ** (64 - _HASH_BITS):
        raise ValueError(
            f"{n_bins} bins are too many; use smaller bands for so low a similarity"
        )
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY)
    set_ids = offsets_to_row_indices(offsets)
    has_empty_bins = np.diff(offsets) > 0
    for round_no, salt in enumerate(
        np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not len(elements):
            break
        hashes = mix64(elements + salt)
        bins = (
            ((hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
            if round_no < n_bins
            else round_no - n_bins
        )
        np.minimum.at(
            sketches.ravel(),
            set_ids * n_bins + bins,
            hashes >> 64 - _HASH_BITS | round_no << _HASH_BITS,
        )
        has_empty_bins[has_empty_bins] = sketches[has_empty_bins].max(axis=1) == _EMPTY
        is_active = has_empty_bins[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def compute_band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Return one signed 64-bit key per row and band, salted so that keys differ across bands."""
    salted = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(len(sketches), -1, band_size).sum(axis=2).view(np.int64)
