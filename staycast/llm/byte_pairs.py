"""Tokenize blocks of texts with a byte-level BPE tokenizer file from the `tokenizers` library."""

import codecs
import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from staycast.llm.token_ids import SegmentCache, byte_pairs

_MAX_WHITESPACE_CODE_POINT = 0x3000
# Added tokens matching this pattern contain no segment boundary and are never mistaken for a word.
_ADDED_TOKEN = re.compile(r"<[^\s.,]*>")


class BytePairEncoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    The tokenizer file is read at construction, so executors do not need a copy. It must use the standard byte-level
    pre-tokenizer regex, which splits text into runs of letters, digits, other symbols or whitespace.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        splitter = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        is_standard = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }.items() <= splitter.items()
        has_unsupported_options = any(
            config[step] for step in ("normalizer", "truncation", "padding")
        ) or any(
            token["rstrip"]
            or token["lstrip"]
            or not _ADDED_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        if has_unsupported_options or not is_standard:
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )

        # The vocabulary maps printable bytes to themselves and all other bytes to code points from 256 upwards.
        alphabet = set(ByteLevel.alphabet())
        remapped = iter(
            sorted(character for character in alphabet if ord(character) >= 256)
        )
        self._characters = "".join(
            chr(byte) if chr(byte) in alphabet else next(remapped)
            for byte in range(256)
        )
        # Lookup tables for whether a byte pair may end a whitespace character, and whether it must end a letter.
        self._ends_space, self._ends_letter = np.zeros((2, 256, 256), bool)
        for space in filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        ):
            self._ends_space[..., *space.encode()[-2:]] = True
        for letter in filter(str.isalpha, map(chr, range(0x800))):
            self._ends_letter[..., *letter.encode()] = True
        self._cache = SegmentCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return self._cache.encode(texts, self._may_cut, self._encode_segments)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe segment boundaries.

        These fall before a whitespace run, between a letter and a period or comma, and after an isolated newline.
        """
        prev_pair = byte_pairs(np.insert(data, 0, 0))[:-1]
        next_byte = data[1:]
        starts_space = (
            (next_byte == ord(" ")) | (next_byte == ord("\n"))
        ) & ~self._ends_space.take(prev_pair)
        mask = starts_space | (
            (next_byte == ord(".")) | (next_byte == ord(","))
        ) & self._ends_letter.take(prev_pair)
        is_printable = (next_byte > ord(" ")) & (next_byte <= ord("~"))
        mask[1:] |= (starts_space & (next_byte == ord("\n")))[:-1] & is_printable[1:]
        return mask

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each segment.

        A word is a single pre-token, so it is passed directly to the BPE model, which is several times faster.
        """
        bpe_tokenize = self._tokenizer.model.tokenize
        for segment in segments:
            if segment.removeprefix(" ").isalpha():
                pre_token, _ = codecs.charmap_decode(
                    segment.encode(), "strict", self._characters
                )
                yield [token.id for token in bpe_tokenize(pre_token)]
            else:
                yield self._tokenizer.encode(segment, add_special_tokens=False).ids
