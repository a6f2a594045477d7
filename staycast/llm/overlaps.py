"""Exact Jaccard comparison of shingle sets within tiles of bounded size.

Each tile emits one component label per member instead of all matching pairs, so output size stays linear no matter how
many members match.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.blocks import flatten_bytes, offsets_to_row_indices

MATRIX_CELLS = 2**22


def label_tiles(
    members_df: DataFrame, tile_cols: Sequence[str], percent: int
) -> DataFrame:
    """Replace each member's packed `shingles` with `label`, the smallest `doc_id` in its connected component.

    Components are computed per tile. Two members share an edge if their Jaccard similarity is at least `percent`%.
    """
    key_cols = [*tile_cols, "doc_id"]

    def label_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        data, offsets = flatten_bytes(table["shingles"].combine_chunks())
        roots = _label_components(
            _build_adjacency_matrix(data.view(np.uint64), offsets // 8, percent)
        )
        return table.select(key_cols).append_column(
            "label", table["doc_id"].take(roots)
        )

    schema = ", ".join(f"{name} bigint" for name in [*key_cols, "label"])
    return (
        members_df.select(*key_cols, "shingles")
        .groupBy(*tile_cols)
        .applyInArrow(label_tile, schema)
    )


def _build_adjacency_matrix(
    shingles: np.ndarray, offsets: np.ndarray, percent: int
) -> np.ndarray:
    """Build the adjacency matrix, computing intersection sizes by multiplying binary matrices of shared shingles."""
    sizes = np.diff(offsets)
    order = np.argsort(shingles, kind="stable")
    adjacent_equal = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, adjacent_equal)
    is_shared = equals_previous | np.append(adjacent_equal, False)
    row_indices = offsets_to_row_indices(offsets)[order[is_shared]]
    col_indices = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    n_columns = col_indices.max(initial=-1) + 1
    chunk_width = MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_width]))
        matrix = np.zeros((len(sizes), min(chunk_width, n_columns - start)), np.float32)
        matrix[row_indices[chunk], col_indices[chunk] - start] = 1
        intersections += matrix @ matrix.T
    return 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
