"""Encode and decode text exactly like a SentencePiece BPE model, using the library only to load and validate it."""

import re
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from staycast.llm.backtracking import BacktrackingTokenizer
from staycast.llm.blocks import (
    TaskLocalCacheMixin,
    to_binary_array,
    flatten_bytes,
    map_blocks,
    to_struct_array,
    sanitize_text,
)
from staycast.llm.token_ids import ID_BYTES, ID_TYPE, SegmentCache, byte_pairs, pack_ids

SPACE_MARK = "▁"

# Encodes differently under Unicode normalisation, whitespace collapsing, a missing prefix space or a unigram model.
_VALIDATION_TEXT = (
    "  Ｆull-width ﬁt,\tunbelievably  OVERCOMPLICATED tokenizations \U0010fffd 1984  "
)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec(TaskLocalCacheMixin):
    """Codec for BPE models with byte fallback, preserved whitespace and no normalisation. Rejects other models."""

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(id_).replace(SPACE_MARK, " ") for id_ in ids]
        self._begin = pack_ids([model.bos_id()])
        self._end = pack_ids([model.eos_id()])
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._is_byte = np.array([model.is_byte(id_) for id_ in ids])
        self._is_control = np.array([model.is_control(id_) for id_ in ids])
        special_ids = {
            model.unk_id(),
            *np.flatnonzero(self._is_byte | self._is_control).tolist(),
        }
        self._ids = {pieces[id_]: id_ for id_ in ids if id_ not in special_ids}
        self._scores = {piece: model.get_score(id_) for piece, id_ in self._ids.items()}

        self._surfaces = [
            (model.decode([id_]) if id_ in special_ids else pieces[id_]).encode()
            for id_ in ids
        ]
        for byte, id_ in enumerate(self._byte_ids):
            self._surfaces[id_] = bytes([byte])
        self._opens_word = np.array([piece.startswith(" ") for piece in pieces])

        # It is safe to split at a character boundary if the byte pair spanning it never occurs within a piece.
        self._separable = np.arange(2**16) & 0xC0 != 0x80
        vocab_pairs = [
            first << 8 | second
            for piece in self._ids
            for first, second in pairwise(piece.encode())
        ]
        self._separable[vocab_pairs] = False
        self._cache = SegmentCache()
        if self._to_ids(
            BacktrackingTokenizer(self._scores).split(f" {_VALIDATION_TEXT}")
        ) != model.encode(_VALIDATION_TEXT):
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and without normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, wrapped in BOS and EOS."""
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(unescaped, ""), "", pc.binary_join_element_wise("", unescaped, " ")
        )
        ids = self._cache.encode(
            prefixed,
            lambda data: self._separable[byte_pairs(data)],
            lambda segments: (
                self._to_ids(self._splitter.split(segment)) for segment in segments
            ),
        )
        return pc.binary_join_element_wise(self._begin, ids, self._end, b"")

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"packed ids take {ID_BYTES} bytes each")
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_BYTES
        surfaces, surface_offsets = flatten_bytes(self._surface_table.take(ids))
        row_bytes = to_binary_array(surfaces, surface_offsets[offsets]).to_pylist()
        return pa.array(
            map(self._to_text, np.split(ids, offsets[1:-1]), row_bytes), pa.string()
        )

    @cached_property
    def _splitter(self) -> BacktrackingTokenizer:
        return BacktrackingTokenizer(self._scores)

    @cached_property
    def _surface_table(self) -> pa.Array:
        return pa.array(self._surfaces, pa.large_binary())

    def _to_ids(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    def _to_text(self, ids: np.ndarray, row_bytes: bytes) -> str:
        """Decode one row, stripping the prefix space added by encoding and replacing each invalid UTF-8 byte."""
        content_indices = np.flatnonzero(~self._is_control[ids])
        if not len(content_indices):
            return ""
        runs = [row_bytes]
        if content_indices[-1] - content_indices[0] >= len(content_indices):
            # Bytes separated by a control token must not combine into one character.
            runs = [
                b"".join(self._surfaces[id_] for id_ in run)
                for _, run in groupby(ids, self._is_byte.__getitem__)
            ]
        return "".join(map(_decode_bytes, runs))[
            int(self._opens_word[ids[content_indices[0]]]) :
        ]


def encode_texts(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return `doc_id` and the packed token `ids` of each document's full text, without a shuffle.

    Null or empty text encodes to just BOS and EOS. Returns one row per input row, including duplicates and rows with
    a null id. Columns other than `doc_id` and `text` are ignored.
    """
    return docs.select(
        "doc_id", map_blocks(codec.encode, sanitize_text(), "binary").alias("ids")
    )


def decode_ids(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return `doc_id` and the decoded `text` of each row. Null `ids` decode to empty text; unknown ids raise."""
    return encoded.select(
        "doc_id",
        map_blocks(codec.decode, coalesce("ids", lit(b"")), "string").alias("text"),
    )


def encode_and_decode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return the output of `encode_texts` plus the `decoded` text that a model will see, in a single pass."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return to_struct_array(ids=ids, decoded=codec.decode(ids))

    result_col = map_blocks(round_trip, sanitize_text(), "ids binary, decoded string")
    return docs.select("doc_id", result_col.alias("coded")).select("doc_id", "coded.*")


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
