"""Pack token ids into binary values and tokenize blocks of text with a segment cache.

Ids are stored as little-endian unsigned 32-bit integers, which trainers read with `numpy.frombuffer(ids, "<u4")`.
"""

import os
from collections.abc import Callable, Iterable, Sequence
from struct import pack

import numpy as np
import pyarrow as pa

from staycast.llm.blocks import to_binary_array, flatten_bytes

ID_TYPE = "<u4"
ID_BYTES = 4
CACHE_BYTES = 96 * 2**20
ENTRY_OVERHEAD_BYTES = 150


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class SegmentCache:
    """Splits texts at boundaries that no token can span and caches the token ids of each segment.

    Segments are roughly word-sized and repeat often, so only a small fraction of the text reaches the tokenizer.
    """

    def __init__(self) -> None:
        self._ids: dict[str, bytes] = {}
        self._held_bytes = 0

    def encode(
        self,
        texts: pa.Array,
        can_split: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> pa.Array:
        """Encode each text as packed ids. `can_split` flags whether each byte after the first can start a segment."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct_segments = (
            segments.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, id_offsets = flatten_bytes(
            self._look_up(distinct_segments, encode_segments).take(segments.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(
        self,
        segments: list[str],
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> pa.Array:
        if self._held_bytes > CACHE_BYTES:
            self._ids, self._held_bytes = {}, 0
        packed_ids = list(map(self._ids.get, segments))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            cache_misses, encode([segments[index] for index in cache_misses])
        ):
            packed_ids[index] = self._ids[segments[index]] = pack_ids(ids)
            self._held_bytes += (
                ENTRY_OVERHEAD_BYTES + len(segments[index]) + len(packed_ids[index])
            )
        return pa.array(packed_ids, pa.large_binary())


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer, with the earlier byte in the high bits."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]
