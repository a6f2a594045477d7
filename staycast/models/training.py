"""Distributed random forest training based on PLANET (Panda et al., 2009), with forests stored as node tables.

Features are binned once. The roots, and then level by level all nodes too large for a single task, are split using
histograms aggregated across partitions. Only these top trees (`Crown`) are collected to the driver. The rows of each
remaining subtree are shuffled to one task, which trains it locally. Subtrees in the same task share their rows, and
only a few copies of the data are on disk at a time, regardless of the number of trees. The result does not depend on
partitioning or on where local training starts. A shallow forest on a large dataset is trained entirely from
aggregated histograms and shuffles no rows.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Row

from staycast.config import SEED
from staycast.functions.sql import text_array
from staycast.models import tree_growth
from staycast.models.forest import Forest
from staycast.models.tree_growth import LEAF, N_BINS, Rules, Walks
from staycast.operators.columns import aggregate
from staycast.operators.sampling import count_by_class, sample_bottom_k
from staycast.operators.vectors import to_matrix
from staycast.runtime import materialize, materialize_and_release
from staycast.schemas import TARGET

# Heap indices of deeper nodes would overflow a bigint.
MAX_DEPTH = 62
# Maximum bytes of binned rows per subtree training task.
BRANCH_BYTES = 128 * 2**20
# Subtrees are trained in batches. Each shuffles about this many copies of the data, or enough to occupy every task.
COPIES_PER_WAVE = 4
# The bin edges are quantiles of a sample of at most this many rows and values.
EDGE_SAMPLE_ROWS = 20_000
EDGE_SAMPLE_VALUES = 2**24

_TRAVERSALS_PER_CHUNK = 2**17
# Approximate minimum rows per histogram aggregation task, and maximum histogram cells a task holds per pass.
_ROWS_PER_SUM, _CELLS_PER_PASS = 2**18, 2**24
_HISTOGRAMS_PER_BATCH = 4096
_MAX_FEATURES_FUNCTIONS = {"sqrt": math.sqrt, "log2": math.log2}
_NODE_SCHEMA = "tree_no bigint, node_no bigint, slot int, threshold double, n_rows double, n_high double"
_VOTE_SCHEMA = "key bigint, label int, votes bigint"


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters, as recorded in the experiment log."""

    n_estimators: int = 100
    max_depth: int = 6
    min_samples_split: int = 2
    min_samples_leaf: int = 16
    max_features: str = "sqrt"
    bootstrap: bool = True
    class_weight: str | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_depth <= MAX_DEPTH
            or min(self.n_estimators, self.min_samples_leaf) < 1
        ):
            raise ValueError(f"no forest can be grown with {self}")

    @classmethod
    def from_log(cls, params: Row) -> "ForestParams":
        """Load logged hyperparameters, using defaults for missing values."""
        return cls(
            **{
                name: value
                for name, value in params.asDict().items()
                if value is not None
            }
        )


class Crown(NamedTuple):
    """The top trees: the upper levels of every tree in the forest, stored roots first."""

    nodes: np.ndarray
    rules: Rules

    @property
    def for_scoring(self) -> "Crown":
        """The same top trees with bootstrap sampling disabled, so every tree scores every row."""
        return Crown(self.nodes, self.rules._replace(bootstrap=False))

    def reach(self, rows: np.ndarray, targets: np.ndarray) -> Walks:
        """Return the traversals of sampled rows that end at `targets`, the positions of unsplit nodes.

        Each traversal's resulting position is an index into `targets`.
        """
        traversals = tree_growth.samples(
            rows, np.unique(self.nodes["tree"][targets]), self.rules
        )
        indices = np.full(len(self.nodes), LEAF)
        indices[targets] = np.arange(len(targets))
        return traversals.moved(
            indices.take(tree_growth.descend(rows, traversals, self.nodes))
        )

    def branches(
        self, rows: np.ndarray, subtree_roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Train subtrees a few trees at a time, yielding each chunk's root positions and trained nodes."""
        grower = tree_growth.Grower(rows, self.rules)
        for chunk_roots in (
            subtree_roots[chunk] for chunk in self.runs(subtree_roots, len(rows))
        ):
            yield chunk_roots, grower.grow(
                self.nodes[chunk_roots], self.reach(rows, chunk_roots)
            )

    def by_tree(self, positions: np.ndarray) -> np.ndarray:
        return positions[np.argsort(self.nodes["tree"][positions], kind="stable")]

    def runs(self, positions: np.ndarray, n_rows: int) -> list[np.ndarray]:
        """Split the indices of `positions` (sorted by tree) into chunks of trees that can process `n_rows` at once."""
        chunk_ids = self.nodes["tree"][positions] // max(
            _TRAVERSALS_PER_CHUNK // n_rows, 1
        )
        return np.split(
            np.arange(len(positions)), np.flatnonzero(np.diff(chunk_ids)) + 1
        )


class SubtreeBatch(NamedTuple):
    """A batch of subtrees trained in parallel.

    `buds` holds their root positions in the top trees, and `bundles` holds their task IDs, ascending from 0.
    If `is_routed`, each task receives only the rows that reach its subtrees.
    """

    buds: np.ndarray
    bundles: np.ndarray
    is_routed: bool

    def buds_of(self, task_blocks: pa.Table) -> np.ndarray:
        return self.buds[self.bundles == task_blocks["bundle"][0].as_py()]

    def grouped(self, routed_df: DataFrame) -> GroupedData:
        return routed_df.repartitionById(int(self.bundles[-1]) + 1, "bundle").groupBy(
            "bundle"
        )


class TrainingSet:
    """Labelled `features`, binned once and reused across fits."""

    def __init__(self, examples: DataFrame, input_names: Sequence[str]) -> None:
        self.examples = materialize(
            examples.selectExpr(TARGET, "features", "xxhash64(*) AS key")
        )
        self.counts = count_by_class(self.examples, TARGET)
        if not self.counts:
            raise ValueError("there are no labelled training rows to fit a model on")
        if not self.counts.keys() <= {0, 1}:
            raise ValueError(f"labels must be 0 or 1, not {set(self.counts)}")
        self.input_names = list(input_names)
        self.n_rows = sum(self.counts.values())
        n_sampled = min(EDGE_SAMPLE_ROWS, EDGE_SAMPLE_VALUES // len(input_names))
        sample = to_matrix(
            sample_bottom_k(self.examples, self.n_rows, "key", n_sampled).toArrow()[
                "features"
            ]
        )
        self._edges = np.array([_compute_bin_edges(values) for values in sample.T])
        n_partitions = max(
            2 * examples.sparkSession.sparkContext.defaultParallelism,
            self.n_rows // _ROWS_PER_SUM,
        )
        self._blocks = materialize(_bin_features(self.examples, self._edges)).coalesce(
            n_partitions
        )

    def fit_forest(
        self,
        params: ForestParams,
        seed: int = SEED,
        max_task_rows: int | None = None,
        n_tasks: int | None = None,
    ) -> Forest:
        """Fit a forest and materialize its nodes in shared storage.

        Each task holds at most about `max_task_rows` rows, and subtrees are distributed over at least `n_tasks` tasks
        (one per core by default). Neither setting affects the result.
        """
        top_trees, subtree_roots, subtree_batches = self._fit_crown(
            params, seed, max_task_rows, n_tasks
        )
        top_nodes = _nodes_to_arrow(
            np.delete(top_trees.nodes, subtree_roots), self._edges, top_trees.rules
        )
        raw_nodes = self.examples.sparkSession.createDataFrame(top_nodes).coalesce(1)
        for batch in subtree_batches:
            raw_nodes = raw_nodes.union(
                materialize_and_release(
                    _train_subtrees(self._blocks, top_trees, batch, self._edges)
                )
            )
        nodes = raw_nodes.selectExpr(
            "tree_no",
            "node_no",
            f"coalesce(get({text_array(self.input_names)}, slot), '') AS input_name",
            "threshold",
            f"IF(slot = {LEAF}, -1L, 2 * node_no + 1) AS left_node",
            f"IF(slot = {LEAF}, -1L, 2 * node_no + 2) AS right_node",
            "n_rows",
            "n_high",
        )
        return Forest(materialize(nodes), self.input_names)

    def hold_out(self, examples: DataFrame) -> DataFrame:
        """Bin a labelled holdout set with the training bin edges, for reuse across `fit_and_score` calls."""
        keyed_df = examples.selectExpr(
            TARGET, "features", "monotonically_increasing_id() AS key"
        )
        return materialize(_bin_features(keyed_df, self._edges))

    def fit_and_score(
        self,
        holdout_df: DataFrame,
        params: ForestParams,
        seed: int = SEED,
        max_task_rows: int | None = None,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Return the label and `score` of each row from `hold_out`, using the forest `fit_forest` would produce.

        Each subtree scores its rows in the task that trained it, so its nodes are never stored, collected or broadcast.
        """
        top_trees, subtree_roots, subtree_batches = self._fit_crown(
            params, seed, max_task_rows, n_tasks
        )

        def aggregate_votes(votes: DataFrame) -> DataFrame:
            return materialize_and_release(
                aggregate(votes, ["key", "label"], "sum(votes) AS votes")
            )

        votes = _compute_top_tree_votes(holdout_df, top_trees, subtree_roots)
        for batch in subtree_batches:
            votes = aggregate_votes(
                votes.union(
                    _compute_subtree_votes(self._blocks, holdout_df, top_trees, batch)
                )
            )
        score_expr = f"votes / {params.n_estimators * _vote_scale(top_trees)}D AS score"
        return (votes if subtree_batches else aggregate_votes(votes)).selectExpr(
            f"label AS {TARGET}", score_expr
        )

    def _fit_crown(
        self,
        params: ForestParams,
        seed: int,
        max_task_rows: int | None,
        n_tasks: int | None,
    ) -> tuple[Crown, np.ndarray, list[SubtreeBatch]]:
        """Fit the top trees and return them with the remaining subtrees' root positions and training batches."""
        rules = self._rules(params, seed)
        max_task_rows = (
            max_task_rows
            or BRANCH_BYTES // tree_growth.row_type(rules.n_inputs).itemsize
        )
        frontier = np.arange(params.n_estimators)
        top_trees = Crown(tree_growth.new_nodes(frontier, 0, 0), rules)
        roots = []
        nodes_per_pass = max(_CELLS_PER_PASS // (rules.n_tried * N_BINS), 1)
        is_fully_distributed = (
            self.n_rows > max_task_rows
            and params.n_estimators * 2**params.max_depth <= 2 * nodes_per_pass
        )
        while len(frontier):
            level_start = len(top_trees.nodes)
            for start in range(0, len(frontier), nodes_per_pass):
                top_trees = _split_nodes_distributed(
                    self._blocks, top_trees, frontier[start : start + nodes_per_pass]
                )
            splittable = level_start + np.flatnonzero(
                tree_growth.may_split(top_trees.nodes[level_start:], rules)
            )
            is_distributed = is_fully_distributed | (
                top_trees.nodes["counts"][splittable].sum(axis=1) > max_task_rows
            )
            frontier = splittable[is_distributed]
            roots = [*roots, splittable[~is_distributed]]

        # A bootstrap sample of very few rows may be empty; such a tree falls back to the overall class distribution.
        top_trees.nodes["counts"][~top_trees.nodes["counts"].any(axis=1)] = [
            self.counts.get(label, 0) for label in (0, 1)
        ]
        roots = top_trees.by_tree(np.concatenate(roots))
        n_tasks = n_tasks or self.examples.sparkSession.sparkContext.defaultParallelism
        return (
            top_trees,
            roots,
            (
                _plan_subtree_batches(
                    top_trees, roots, self.n_rows, max_task_rows, n_tasks
                )
                if len(roots)
                else []
            ),
        )

    def _rules(self, params: ForestParams, seed: int) -> Rules:
        balanced_weights = tuple(
            self.n_rows / len(self.counts) / self.counts.get(label, 1)
            for label in (0, 1)
        )
        return Rules(
            n_trees=params.n_estimators,
            n_inputs=len(self.input_names),
            n_tried=max(
                int(
                    _MAX_FEATURES_FUNCTIONS[params.max_features](len(self.input_names))
                ),
                1,
            ),
            max_depth=params.max_depth,
            min_split=params.min_samples_split,
            min_leaf=params.min_samples_leaf,
            bootstrap=params.bootstrap,
            class_weights=(
                balanced_weights if params.class_weight == "balanced" else (1.0, 1.0)
            ),
            seed=seed,
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as midpoints between adjacent distinct values.

    Low-cardinality features get an edge after each value, others after each quantile. The last edge is inf.
    """
    distinct = np.unique(values)
    quantile_levels = np.arange(1, N_BINS + 1) / N_BINS
    bin_maxima = np.quantile(
        distinct if len(distinct) <= N_BINS else values,
        quantile_levels,
        method="inverted_cdf",
    )
    return (
        bin_maxima / 2
        + np.append(distinct, np.inf)[
            np.searchsorted(distinct, bin_maxima, side="right")
        ]
        / 2
    )


def _bin_features(examples: DataFrame, edges: np.ndarray) -> DataFrame:
    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.empty(len(batch), tree_growth.row_type(len(edges)))
            rows["key"], rows["label"] = (
                batch["key"].to_numpy(),
                batch[TARGET].to_numpy(),
            )
            for feature_index, values in enumerate(to_matrix(batch["features"]).T):
                rows["bins"][:, feature_index] = np.searchsorted(
                    edges[feature_index, :-1], values
                )
            yield pa.record_batch({"rows": [rows.tobytes()]})

    return examples.mapInArrow(bin_and_pack, "rows binary")


def _unpack_blocks(blocks: pa.RecordBatch | pa.Table, rules: Rules) -> np.ndarray:
    return np.frombuffer(
        b"".join(blocks["rows"].to_pylist()), tree_growth.row_type(rules.n_inputs)
    )


def _split_nodes_distributed(
    blocks: DataFrame, top_trees: Crown, frontier: np.ndarray
) -> Crown:
    """Split the `frontier` nodes in one pass. Histograms are shuffled by node, and only the splits are collected."""
    rules = top_trees.rules

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = np.zeros((len(frontier), rules.n_tried * N_BINS), np.int64)
        candidates = tree_growth.tried_inputs(top_trees.nodes[frontier], rules)
        for rows in (_unpack_blocks(batch, rules) for batch in batches):
            for chunk in (
                slice(indices[0], indices[-1] + 1)
                for indices in top_trees.runs(frontier, len(rows))
            ):
                tree_growth.add_histograms(
                    packed[chunk].ravel(),
                    rows,
                    top_trees.reach(rows, frontier[chunk]),
                    candidates[:, chunk],
                )
        for start in range(0, len(frontier), _HISTOGRAMS_PER_BATCH):
            chunk = slice(start, start + _HISTOGRAMS_PER_BATCH)
            yield pa.record_batch(
                {
                    "position": frontier[chunk],
                    "counts": [hist.tobytes() for hist in packed[chunk]],
                }
            )

    def find_best_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for position, counts in zip(*batch.to_pydict().values()):
                totals[position] = totals.get(position, 0) + tree_growth.by_class(
                    np.frombuffer(counts, np.int64)
                )
        if totals:
            nodes = top_trees.nodes[list(totals)]
            counts = np.hstack(list(totals.values()))
            nodes["counts"] = [
                histograms[:, :N_BINS].sum(axis=1) for histograms in totals.values()
            ]
            candidates = tree_growth.tried_inputs(nodes, rules)
            nonempty_cells = np.flatnonzero(counts.any(axis=0))
            children = tree_growth.split_nodes(
                nodes, candidates, nonempty_cells, counts[:, nonempty_cells], rules
            )
            children_by_node = np.split(
                children, 2 * np.cumsum(nodes["slot"] != LEAF)[:-1]
            )
            splits = [
                node.tobytes() + node_children.tobytes()
                for node, node_children in zip(nodes, children_by_node)
            ]
            yield pa.record_batch({"position": list(totals), "family": splits})

    partial_counts = blocks.mapInArrow(
        build_histograms, "position bigint, counts binary"
    ).repartition("position")
    splits = sorted(
        partial_counts.mapInArrow(
            find_best_splits, "position bigint, family binary"
        ).collect()
    )
    nodes = [top_trees.nodes.copy()]
    n_nodes = len(top_trees.nodes)
    for position, packed in splits:
        parent_and_children = np.frombuffer(packed, tree_growth.NODE)
        nodes[0][position] = parent_and_children[0]
        if len(parent_and_children) > 1:
            nodes.append(parent_and_children[1:])
            nodes[0]["first_child"][position], n_nodes = n_nodes, n_nodes + 2
    return Crown(np.concatenate(nodes, dtype=tree_growth.NODE), rules)


def _plan_subtree_batches(
    top_trees: Crown, roots: np.ndarray, n_rows: int, max_task_rows: int, n_tasks: int
) -> list[SubtreeBatch]:
    """Assign subtrees to tasks and group the tasks into batches.

    A row is sent to a task only once, so data that fits in one task can be shared by any number of its trees.
    """
    sizes = top_trees.nodes["counts"][roots].sum(axis=1)
    is_routed = n_rows > max_task_rows
    avg_task_rows = math.ceil(sizes.sum() / n_tasks)
    task_rows = min(max_task_rows, avg_task_rows) if is_routed else avg_task_rows
    tasks_per_batch = max(n_tasks, COPIES_PER_WAVE * n_rows // task_rows)
    batch_ids, task_ids = np.divmod(
        np.unique_inverse((sizes.cumsum() - sizes) // task_rows).inverse_indices,
        tasks_per_batch,
    )
    return [
        SubtreeBatch(roots[batch_ids == i], task_ids[batch_ids == i], is_routed)
        for i in np.unique(batch_ids)
    ]


def _route_rows_to_tasks(
    blocks: DataFrame, top_trees: Crown, subtree_batch: SubtreeBatch
) -> DataFrame:
    """Return the packed `rows` each task needs, keyed by task ID in the `bundle` column."""
    subtree_roots, task_ids, is_routed = subtree_batch
    if not is_routed:
        return blocks.selectExpr(
            f"explode(sequence(0, {task_ids[-1]})) AS bundle", "rows"
        )

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (_unpack_blocks(batch, top_trees.rules) for batch in batches):
            pending = np.zeros(0, np.int64)
            for chunk in top_trees.runs(subtree_roots, len(rows)):
                offsets, root_indices, _ = top_trees.reach(rows, subtree_roots[chunk])
                pending = np.sort(
                    np.append(
                        pending,
                        task_ids[chunk][root_indices] * np.int64(len(rows))
                        + offsets // rows.itemsize,
                    )
                )
                pending = pending[np.diff(pending, prepend=-1) > 0]
                # Keep the last task's rows pending, since that task may continue in the next chunk.
                complete, pending = np.split(
                    pending,
                    [
                        np.searchsorted(
                            pending, task_ids[chunk[-1]] * np.int64(len(rows))
                        )
                    ],
                )
                yield _pack_rows_by_task(rows, complete)
            yield _pack_rows_by_task(rows, pending)

    return blocks.mapInArrow(route_rows, "bundle int, rows binary")


def _train_subtrees(
    blocks: DataFrame, top_trees: Crown, subtree_batch: SubtreeBatch, edges: np.ndarray
) -> DataFrame:
    """Train one batch of subtrees and return their nodes."""

    def train(task_blocks: pa.Table) -> pa.Table:
        subtrees = top_trees.branches(
            _unpack_blocks(task_blocks, top_trees.rules),
            subtree_batch.buds_of(task_blocks),
        )
        return pa.concat_tables(
            _nodes_to_arrow(nodes, edges, top_trees.rules) for _, nodes in subtrees
        )

    return subtree_batch.grouped(
        _route_rows_to_tasks(blocks, top_trees, subtree_batch)
    ).applyInArrow(train, _NODE_SCHEMA)


def _compute_top_tree_votes(
    holdout_df: DataFrame, top_trees: Crown, subtree_roots: np.ndarray
) -> DataFrame:
    """Compute each holdout row's votes from the leaves of the top trees, excluding subtree roots."""
    leaves = top_trees.by_tree(
        np.setdiff1d(np.flatnonzero(top_trees.nodes["slot"] == LEAF), subtree_roots)
    )

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _sum_votes(
                _unpack_blocks(batch, top_trees.rules),
                top_trees,
                [(leaves, top_trees.nodes[leaves])],
            )

    return holdout_df.mapInArrow(compute_votes, _VOTE_SCHEMA)


def _compute_subtree_votes(
    blocks: DataFrame,
    holdout_df: DataFrame,
    top_trees: Crown,
    subtree_batch: SubtreeBatch,
) -> DataFrame:
    """Train one batch of subtrees and return each task's votes for the holdout rows."""

    def compute_votes(task_blocks: pa.Table) -> pa.Table:
        train, holdout = (
            _unpack_blocks(
                task_blocks.filter(pc.field("is_held") == flag), top_trees.rules
            )
            for flag in (False, True)
        )
        return pa.table(
            _sum_votes(
                holdout,
                top_trees,
                (
                    top_trees.branches(train, subtree_batch.buds_of(task_blocks))
                    if len(holdout)
                    else []
                ),
            )
        )

    train_blocks = _route_rows_to_tasks(blocks, top_trees, subtree_batch).selectExpr(
        "*", "false AS is_held"
    )
    holdout_blocks = _route_rows_to_tasks(
        holdout_df, top_trees.for_scoring, subtree_batch
    ).selectExpr("*", "true AS is_held")
    return subtree_batch.grouped(train_blocks.union(holdout_blocks)).applyInArrow(
        compute_votes, _VOTE_SCHEMA
    )


def _sum_votes(
    rows: np.ndarray,
    top_trees: Crown,
    subtrees: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Sum each row's leaf probabilities over the subtrees from `Crown.branches`.

    Probabilities are scaled to fixed-point integers so the result does not depend on summation order.
    """
    votes = np.zeros(len(rows), np.int64)
    for subtree_roots, nodes in subtrees:
        negative_weight, positive_weight = (
            nodes["counts"] * np.array(top_trees.rules.class_weights)
        ).T
        node_votes = np.rint(
            positive_weight
            / (negative_weight + positive_weight)
            * _vote_scale(top_trees)
        ).astype(np.int64)
        for chunk in top_trees.runs(subtree_roots, len(rows)):
            traversals = top_trees.for_scoring.reach(rows, subtree_roots[chunk])
            leaves = tree_growth.descend(
                rows, traversals.moved(chunk.take(traversals.places)), nodes
            )
            np.add.at(
                votes, traversals.starts // rows.itemsize, node_votes.take(leaves)
            )
    keys = rows["key"].astype(np.int64)
    labels = rows["label"].astype(np.int32)
    return pa.record_batch({"key": keys, "label": labels, "votes": votes})


def _vote_scale(top_trees: Crown) -> int:
    return 2 ** (62 - top_trees.rules.n_trees.bit_length())


def _pack_rows_by_task(rows: np.ndarray, assignments: np.ndarray) -> pa.RecordBatch:
    """Pack rows into one block per task, given sorted `assignments` encoded as `task_id * len(rows) + row_index`."""
    task_ids, row_indices = np.divmod(assignments, len(rows))
    task_starts = np.flatnonzero(np.diff(task_ids, prepend=-1))
    blocks = [
        rows.take(indices).tobytes()
        for indices in np.split(row_indices, task_starts)[1:]
    ]
    return pa.record_batch(
        {
            "bundle": task_ids[task_starts].astype(np.int32),
            "rows": pa.array(blocks, pa.binary()),
        }
    )


def _nodes_to_arrow(nodes: np.ndarray, edges: np.ndarray, rules: Rules) -> pa.Table:
    weighted_counts = nodes["counts"] * np.array(rules.class_weights)
    return pa.table(
        {
            "tree_no": nodes["tree"].copy(),
            "node_no": nodes["number"].copy(),
            "slot": nodes["slot"].astype(np.int32),
            "threshold": np.where(
                nodes["slot"] == LEAF, -2.0, edges[nodes["slot"], nodes["last_left"]]
            ),
            "n_rows": weighted_counts.sum(axis=1),
            "n_high": weighted_counts[:, 1].copy(),
        }
    )
