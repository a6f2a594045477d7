"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

The packing plan is computed once for the whole corpus from a histogram of piece lengths. Each piece is then assigned a
position by its length and its rank among pieces of that length, so the result does not depend on partitioning.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from staycast.llm.blocks import (
    Batches,
    Kernel,
    to_binary_array,
    flatten_bytes,
    map_text_blocks,
    sizes_to_offsets,
    offsets_to_row_indices,
    sanitize_text,
)
from staycast.llm.packing_plan import Placement, plan_packing
from staycast.llm.token_ids import ID_BYTES, ID_TYPE, pack_ids
from staycast.operators.ordering import add_row_numbers
from staycast.runtime import collect_bounded, create_local_df, materialize

SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs_df: DataFrame, encode: Kernel, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the packed `ids`. Only a document's first piece can be
    shorter than `capacity`. A null or empty text yields one piece containing only `eos_id`. Duplicate rows and rows
    with a null id are treated as separate documents. Columns other than `doc_id` and `text` are ignored.
    """

    def chunk_blocks(blocks: Batches) -> Batches:
        for block in blocks:
            data, offsets = flatten_bytes(
                pc.binary_join_element_wise(
                    encode(block["text"]), pack_ids([eos_id]), b""
                )
            )
            offsets = offsets // ID_BYTES
            piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(row_indices))
            boundaries = np.insert(
                offsets[row_indices + 1]
                - (piece_offsets[row_indices + 1] - 1 - piece_indices) * capacity,
                0,
                0,
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "piece": (piece_indices - piece_offsets[row_indices]).astype(
                        np.int32
                    ),
                    "start": boundaries[:-1] - offsets[row_indices],
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(data.view(ID_TYPE), boundaries),
                }
            )

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_text_blocks(
        texts_df,
        chunk_blocks,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, with no gaps between pieces.

    Pieces longer than a third of `capacity` are paired greedily, at most two per sequence. The rest are packed using
    best-fit decreasing, with ties broken by `doc_id` and `piece`. Existing `sequence_id` and `offset` columns are
    replaced and all others are preserved. Omit `ids` from the input if only the layout is needed.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    materialized_df = materialize(
        input_df.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    histogram = collect_bounded(
        materialized_df.groupBy(coalesce("length", lit(0))).count(),
        capacity,
        "piece lengths",
    )
    placements = (
        placement._asdict() for placement in plan_packing(dict(histogram), capacity)
    )
    plan_df = create_local_df(
        pieces_df.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )
    ranked_df = add_row_numbers(
        materialized_df, ["length"], ["doc_id", "piece"], "rank"
    )
    assigned_df = ranked_df.join(broadcast(plan_df), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed `ids`, plus per-piece `doc_ids` and `lengths` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
