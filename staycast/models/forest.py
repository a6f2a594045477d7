"""Batch scoring with a random forest stored as a table of nodes."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from staycast.functions.sql import text_array
from staycast.models import tree_walk
from staycast.operators.vectors import to_matrix
from staycast.runtime import materialize


class Forest:
    """A random forest in the `forest_nodes` schema, with the ordered input names of the `features` array.

    A row takes the left branch when its input is at most the threshold. Its score is the leaf probability
    `n_high / n_rows` averaged over all trees. Inputs used by the trees but missing from `input_names` default to 0.

    Trees are broadcast one group at a time, about `nodes_per_group` nodes each, and every row accumulates its leaf
    probabilities across groups. Rows are never shuffled or duplicated. A single tree must fit in memory.
    """

    # About 40 MB as arrays.
    nodes_per_group = 1_000_000

    def __init__(self, nodes: DataFrame, input_names: Sequence[str]) -> None:
        self.nodes = nodes
        self.input_names = list(input_names)

    @cached_property
    def tree_sizes(self) -> dict[int, int]:
        """The node count of each tree, ordered by tree number."""
        return dict(sorted(self.nodes.groupBy("tree_no").count().collect()))

    @property
    def n_nodes(self) -> int:
        return sum(self.tree_sizes.values())

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each row's score as `output_col`. The `features` array must not contain nulls."""

        def accumulate_group(trees: Broadcast) -> Column:
            @arrow_udf("double")
            def add_probabilities(
                features: pa.Array, partial_sums: pa.Array
            ) -> pa.Array:
                totals = partial_sums.to_numpy().copy()
                tree_walk.add_leaf_probabilities(
                    totals,
                    tree_walk.FlatTrees(*trees.value),
                    _append_zero_column(features),
                )
                return pa.array(totals)

            return add_probabilities("features", output_col)

        summed = self._sum_over_groups(
            df.withColumn(output_col, lit(0.0)), output_col, accumulate_group
        )
        return summed.withColumn(output_col, col(output_col) / len(self.tree_sizes))

    def score_swaps(self, pairs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Compute a `score` per row and input `slot`, replacing that one feature with its `donor_features` value."""

        def accumulate_group(trees: Broadcast) -> Column:
            @arrow_udf("array<double>")
            def add_probabilities(
                features: pa.Array, donor_features: pa.Array, partial_sums: pa.Array
            ) -> pa.Array:
                rows = _append_zero_column(features)
                donors = _append_zero_column(donor_features)
                totals = (
                    to_matrix(partial_sums)
                    + tree_walk.sum_permuted_probabilities(
                        tree_walk.FlatTrees(*trees.value), rows, donors
                    )[:, :-1]
                )
                return pa.ListArray.from_arrays(
                    np.arange(len(totals) + 1) * totals.shape[1], totals.ravel()
                )

            return add_probabilities("features", "donor_features", "sums")

        initial = pairs.selectExpr(
            *keep_cols,
            "features",
            "donor_features",
            "array_repeat(0D, size(features)) AS sums",
        )
        summed = self._sum_over_groups(initial, "sums", accumulate_group)
        # With a non-outer explode, Spark would add a filter for empty arrays and evaluate the scoring UDF twice.
        exploded = summed.selectExpr(
            *keep_cols, "posexplode_outer(sums) AS (slot, total)"
        )
        return exploded.selectExpr(
            *keep_cols, "slot", f"total / {len(self.tree_sizes)} AS score"
        )

    def _sum_over_groups(
        self, df: DataFrame, sum_col: str, accumulate: Callable[[Broadcast], Column]
    ) -> DataFrame:
        for group in self._groups[:-1]:
            trees = self._broadcast(group)
            df = materialize(df.withColumn(sum_col, accumulate(trees)))
            trees.destroy()
        return df.withColumn(sum_col, accumulate(self._last_group))

    @cached_property
    def _groups(self) -> list[np.ndarray]:
        sizes = np.array(list(self.tree_sizes.values()))
        group_starts = (
            np.flatnonzero(np.diff((sizes.cumsum() - sizes) // self.nodes_per_group))
            + 1
        )
        return np.split(np.array(list(self.tree_sizes)), group_starts)

    @cached_property
    def _last_group(self) -> Broadcast:
        return self._broadcast(self._groups[-1])

    def _broadcast(self, group: np.ndarray) -> Broadcast:
        """Broadcast a group of trees, with input names resolved to indices into `features`.

        The index one past the last feature represents a constant 0.
        """
        position_expr = (
            f"nullif(array_position({text_array(self.input_names)}, input_name), 0)"
        )
        group_nodes = self.nodes.filter(
            f"tree_no BETWEEN {group[0]} AND {group[-1]}"
        ).selectExpr(
            "tree_no",
            "node_no",
            f"CAST(coalesce(IF(left_node < 0, NULL, {position_expr} - 1), {len(self.input_names)}) AS INT) AS slot",
            "threshold",
            "left_node",
            "right_node",
            "n_high / n_rows AS share",
        )
        return self.nodes.sparkSession.sparkContext.broadcast(
            tuple(tree_walk.flatten(group_nodes.toArrow()))
        )


def _append_zero_column(features: pa.Array) -> np.ndarray:
    return np.pad(to_matrix(features), ((0, 0), (0, 1)))
