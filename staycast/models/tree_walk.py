"""Vectorised tree traversal for scoring a batch of rows within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Traversals run in tiles small enough for their rows and nodes to stay in the CPU cache.
_ROWS_PER_TILE = 1024
_TREES_PER_TILE = 20


class FlatTrees(NamedTuple):
    """The nodes of all trees in flat arrays.

    From node i, traversal moves to `successors[2 * i + 1]` if feature `slots[i]` is at most `thresholds[i]`, else to
    `successors[2 * i]`. A leaf is its own successor, so every traversal is at a leaf after `depth` steps.
    """

    roots: np.ndarray
    slots: np.ndarray
    thresholds: np.ndarray
    successors: np.ndarray
    shares: np.ndarray
    depth: int


def flatten(nodes: pa.Table) -> FlatTrees:
    """Build `FlatTrees` from rows of `tree_no`, `node_no`, `slot`, `threshold`, `left_node`, `right_node`, `share`."""
    sorted_nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {
        name: sorted_nodes[name].to_numpy() for name in sorted_nodes.column_names
    }
    is_root = columns["node_no"] == 0
    is_leaf = columns["left_node"] < 0
    children = np.column_stack([columns["right_node"], columns["left_node"]])
    roots = np.flatnonzero(is_root)
    successors = np.empty_like(children)
    for start, end in pairwise([*roots, len(sorted_nodes)]):
        successors[start:end] = start + np.searchsorted(
            columns["node_no"][start:end], children[start:end]
        )
    successors[is_leaf] = np.flatnonzero(is_leaf)[:, None]

    depth, internal_nodes = 0, roots[~is_leaf[roots]]
    while len(internal_nodes):
        next_level = np.unique(successors[internal_nodes])
        depth = depth + 1
        internal_nodes = next_level[~is_leaf[next_level]]
        if depth > len(sorted_nodes):
            raise ValueError("the nodes of the forest form a cycle")
    return FlatTrees(
        roots,
        columns["slot"].astype(np.intp),
        columns["threshold"],
        successors.ravel(),
        columns["share"],
        depth,
    )


def add_leaf_probabilities(
    total: np.ndarray, trees: FlatTrees, rows: np.ndarray
) -> None:
    """Add every tree's predicted probability of class 1 to each row's `total`, in place."""
    values = rows.ravel()
    for tile, offsets, nodes in _iter_tiles(trees, rows):
        for _ in range(trees.depth):
            goes_left = values.take(
                offsets + trees.slots.take(nodes)
            ) <= trees.thresholds.take(nodes)
            nodes = trees.successors.take(2 * nodes + goes_left)
        _accumulate_in_tree_order(total[tile], trees.shares.take(nodes))


def sum_permuted_probabilities(
    trees: FlatTrees, rows: np.ndarray, permuted_rows: np.ndarray
) -> np.ndarray:
    """Sum leaf probabilities with each feature permuted in turn.

    Entry (i, j) is the sum for row i with only feature j replaced by `permuted_rows[i, j]`. A tree is traversed again
    only for the few features whose replacement changes the row's decision path.
    """
    values = np.concatenate([rows.ravel(), permuted_rows.ravel()])
    n_features = rows.shape[1]
    total = np.zeros(len(rows))
    deltas = np.zeros(rows.size)
    for tile, offsets, roots in _iter_tiles(trees, rows):
        nodes = roots
        changes_path = np.zeros((len(roots), n_features), dtype=bool)
        for _ in range(trees.depth):
            split_features = trees.slots.take(nodes)
            thresholds = trees.thresholds.take(nodes)
            goes_left = values.take(offsets + split_features) <= thresholds
            diverged = np.flatnonzero(
                goes_left
                != (values.take(offsets + split_features + rows.size) <= thresholds)
            )
            changes_path[diverged, split_features.take(diverged)] = True
            nodes = trees.successors.take(2 * nodes + goes_left)
        baseline_probs = trees.shares.take(nodes)
        _accumulate_in_tree_order(total[tile], baseline_probs)

        traversals, permuted_features = np.divmod(
            np.flatnonzero(changes_path), n_features
        )
        nodes = roots.take(traversals)
        diverged_offsets = offsets.take(traversals)
        for _ in range(trees.depth):
            split_features = trees.slots.take(nodes)
            inputs = values.take(
                diverged_offsets
                + split_features
                + (split_features == permuted_features) * rows.size
            )
            nodes = trees.successors.take(
                2 * nodes + (inputs <= trees.thresholds.take(nodes))
            )
        np.add.at(
            deltas,
            diverged_offsets + permuted_features,
            trees.shares.take(nodes) - baseline_probs.take(traversals),
        )
    return total[:, None] + deltas.reshape(rows.shape)


def _iter_tiles(
    trees: FlatTrees, rows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice, plus the flattened row offset and root node for each of its (tree, row) pairs."""
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    for first_row in range(0, len(rows), _ROWS_PER_TILE):
        tile = slice(first_row, first_row + _ROWS_PER_TILE)
        for first_tree in range(0, len(trees.roots), _TREES_PER_TILE):
            roots = trees.roots[first_tree : first_tree + _TREES_PER_TILE]
            yield tile, np.tile(row_offsets[tile], len(roots)), roots.repeat(
                len(row_offsets[tile])
            )


def _accumulate_in_tree_order(total: np.ndarray, probs: np.ndarray) -> None:
    """Add probabilities to `total` in a fixed tree order, so a row's score does not depend on its batch."""
    for tree_probs in probs.reshape(-1, len(total)):
        total += tree_probs
