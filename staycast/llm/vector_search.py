"""Approximate nearest neighbour search over balanced posting lists, based on SPANN (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to a few more.
A query searches the centroid graph and probes the lists whose centroids are within a distance ratio of the nearest.
The number of probes needed depends on the data, so it is tuned against the exact neighbours of a sample of queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from staycast.llm.blocks import to_list_array, sizes_to_offsets
from staycast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest,
    squared_distances,
    relative_neighbour_mask,
)
from staycast.operators.columns import aggregate
from staycast.runtime import create_local_df, materialize

logger = logging.getLogger(__name__)

MIN_BEAM_WIDTH = 32

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexParams:
    """Parameters for building and searching the index.

    Each posting list is the primary list for about `list_size` vectors. Once there are `max_lists`, the lists grow
    instead. Centroids are fitted on `sample_per_list` vectors per list, capped at `max_sample_values` scalar values.
    A vector is assigned to up to `replicas` lists whose centroids are within `boundary_ratio` of the nearest. A task
    compares up to roughly `block_size` vectors with as many queries at a time.
    """

    list_size: int = 256
    max_lists: int = 16_384
    sample_per_list: int = 128
    max_sample_values: int = 2**23
    replicas: int = 8
    boundary_ratio: float = 1.2
    block_size: int = 2048


@dataclass(frozen=True)
class Router:
    """Routes a query to the `probes` nearest lists found in the graph, pruned to those within `ratio` of the nearest.

    Regardless of these limits, lists are added until they hold `min_vectors` primary assignments, so that every query
    gets enough neighbours.
    """

    graph: CentroidGraph
    home_sizes: np.ndarray
    min_vectors: int
    probes: int
    ratio: float

    def select(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query row indices and the ids of the lists to probe."""
        min_lists = (
            np.searchsorted(np.sort(self.home_sizes).cumsum(), self.min_vectors) + 1
        )
        list_ids, distances = self.graph.search(
            queries, max(self.probes, MIN_BEAM_WIDTH, min_lists)
        )
        is_near = (np.arange(list_ids.shape[1]) < self.probes) & (
            distances <= self.ratio * distances[:, :1]
        )
        sizes = self.home_sizes[list_ids]
        rows, ranks = np.nonzero(
            is_near | (sizes.cumsum(axis=1) - sizes < self.min_vectors)
        )
        return rows, list_ids[rows, ranks]


@dataclass(frozen=True)
class VectorIndex:
    """A posting list index. `vectors` holds each `vec_id` and `embedding` once, with its `lists`, nearest first."""

    vectors: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    home_sizes: np.ndarray
    params: IndexParams


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.96,
    params: IndexParams = IndexParams(),
) -> DataFrame:
    """Return each query's approximate `k` nearest `vectors` as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the Euclidean distance in double
    precision, ties go to the smaller id, and a query never matches its own id. If there are fewer than `k` candidates,
    all are returned. Duplicate rows count once. Rows are skipped if the id is null or the embedding is null, is all
    zeros, contains a null or non-finite value, or does not have the most common dimension in `vectors`.
    """
    dim_counts = (
        filter_valid_vectors(vectors).groupBy(size("embedding").alias("length")).count()
    )
    modal_dim = dim_counts.orderBy(desc("count"), "length").first()
    if modal_dim is None:
        return _select_top_k(
            create_local_df(vectors.sparkSession, [], _MATCH_SCHEMA), k
        )
    vectors, queries = (
        filter_valid_vectors(df).filter(size("embedding") == modal_dim["length"])
        for df in (vectors, queries)
    )
    index = build_index(vectors, modal_dim["count"], modal_dim["length"], params)
    return search_index(
        index, queries, tune_router(index, queries, k, target_recall), k
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the searchable ids and embeddings. Single precision is preserved because it halves the shuffle size."""
    dtype = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed = vectors.select(col("vec_id").cast("bigint"), col("embedding").cast(dtype))
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return typed.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def build_index(
    vectors: DataFrame, n_vectors: int, n_dimensions: int, params: IndexParams
) -> VectorIndex:
    """Fit centroids on valid `vectors` sampled by a hash of the id, then assign every vector to its posting lists."""
    n_lists = min(-(-n_vectors // params.list_size), params.max_lists)
    n_sampled = min(
        n_lists * params.sample_per_list, params.max_sample_values // n_dimensions
    )
    # Prefilter to about twice the sample size so that tasks on a large table send few rows to the final sort.
    candidates = vectors.filter(
        pmod(xxhash64("vec_id", lit(1)), lit(n_vectors)) < 2 * n_sampled + 100
    )
    sample = (
        candidates.orderBy(xxhash64("vec_id"), "embedding").limit(n_sampled).toArrow()
    )
    centroids = fit_balanced_centroids(_to_matrix(sample["embedding"]), n_lists)

    @arrow_udf("array<bigint>")
    def assign_posting_lists(embeddings: pa.Array) -> pa.Array:
        list_ids, distances = find_nearest(
            _to_matrix(embeddings), centroids, params.replicas
        )
        # Skip replicas in lists whose centroid is close to one already selected, since queries probe both together.
        mask = (
            distances <= params.boundary_ratio * distances[:, :1]
        ) & relative_neighbour_mask(centroids, list_ids, distances / 2)
        return to_list_array(list_ids[mask], sizes_to_offsets(mask.sum(axis=1)))

    assigned = materialize(
        vectors.withColumn("lists", assign_posting_lists("embedding"))
    )
    postings = assigned.selectExpr("posexplode(lists) AS (rank, list)")
    counts = aggregate(
        postings, ["list"], "count(*) AS all", "count_if(rank = 0) AS home"
    ).toArrow()
    sizes = (
        np.bincount(counts["list"], counts[name], len(centroids)).astype(np.int64)
        for name in ("all", "home")
    )
    return VectorIndex(assigned, CentroidGraph.over(centroids), *sizes, params)


def tune_router(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    max_queries: int = 256,
) -> Router:
    """Tune a router to reach `target_recall` with few probes on a sample of up to `max_queries` queries."""
    sample = (
        queries.orderBy(xxhash64("vec_id"), "embedding").limit(max_queries).toArrow()
    )
    ground_truth = find_exact_neighbours(index.vectors, sample, k)
    postings = (
        index.vectors.select("vec_id", "lists")
        .join(broadcast(ground_truth), "vec_id")
        .distinct()
        .collect()
    )
    query_ids = sample["vec_id"].to_numpy()
    n_lists = len(index.home_sizes)
    make_router = partial(Router, index.graph, index.home_sizes, k + 1)
    if not postings:
        return make_router(1, 1.0)

    def recall(probes: int, ratio: float) -> float:
        rows, list_ids = make_router(probes, ratio).select(
            _to_matrix(sample["embedding"])
        )
        probed = set(zip(query_ids[rows].tolist(), list_ids.tolist()))
        return np.mean(
            [
                any((row.query_id, list_id) in probed for list_id in row.lists)
                for row in postings
            ]
        )

    # Split the recall loss budget: up to half for the probe limit and the rest for pruning by distance ratio.
    probes, max_ratio = 1, 1e100
    while probes < n_lists and recall(probes, max_ratio) < (1 + target_recall) / 2:
        probes += max(probes // 3, 1)
    ratios = (1 + 0.02 * 1.25 ** np.arange(30)).tolist()
    ratio = next(
        (ratio for ratio in ratios if recall(probes, ratio) >= target_recall), max_ratio
    )
    logger.info(
        "%d of %d lists within a ratio of %.3g: recall %.3f",
        probes,
        n_lists,
        ratio,
        recall(probes, ratio),
    )
    return make_router(probes, ratio)


def search_index(
    index: VectorIndex, queries: DataFrame, router: Router, k: int
) -> DataFrame:
    """Search the lists that `router` selects. Large lists and large groups of queries are both salted into blocks."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, list_ids = router.select(_to_matrix(batch["embedding"]))
            yield batch.append_column(
                "lists",
                to_list_array(list_ids, np.searchsorted(rows, range(len(batch) + 1))),
            )

    block_size = index.params.block_size
    routed = materialize(queries.mapInArrow(route_queries, index.vectors.schema))
    probes, postings = (
        df.selectExpr("*", "explode(lists) AS list") for df in (routed, index.vectors)
    )
    shards = pa.table(
        {
            "list": np.arange(len(index.list_sizes)),
            "n_shards": -(-index.list_sizes // block_size),
        }
    )
    query_buckets = probes.groupBy("list").agg(
        ceil(count("*") / block_size).alias("n_crowds")
    )
    non_empty_lists = queries.sparkSession.createDataFrame(shards).filter(
        "n_shards > 0"
    )
    salt_counts = broadcast(
        materialize(query_buckets.join(broadcast(non_empty_lists), "list"))
    )

    def salt_and_group(df: DataFrame, salt: str, other_salt: str) -> DataFrame:
        salted = df.join(salt_counts, "list").selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), n_{salt}s) AS {salt}",
            f"explode(sequence(0L, n_{other_salt}s - 1)) AS {other_salt}",
        )
        return salted.select("list", "shard", "crowd", "vec_id", "embedding").groupBy(
            "list", "shard", "crowd"
        )

    blocks = salt_and_group(probes, "crowd", "shard").cogroup(
        salt_and_group(postings, "shard", "crowd")
    )
    return _select_top_k(
        blocks.applyInArrow(
            lambda left, right: _search_block(left, right, k), _MATCH_SCHEMA
        ),
        k,
    )


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force search for a small set of `queries` in a single pass over the valid `vectors`."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(queries, pa.table(batch), k).to_batches()

    return _select_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(search_batches, _MATCH_SCHEMA),
        k,
    )


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest vectors in the block.

    A matrix product selects candidates, with a tolerance for rounding error. They are then reranked by exact distance.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    matches = [(query_ids[:0], ids[:0], np.zeros(0))]
    if len(queries) and len(vectors):
        ids, first_idx = np.unique(ids, return_index=True)
        query_matrix = _to_matrix(queries["embedding"])
        vector_matrix = _to_matrix(vectors["embedding"])[first_idx]
        sq_distances = np.where(
            query_ids[:, None] == ids,
            np.inf,
            squared_distances(query_matrix, vector_matrix),
        )
        kth = min(k, len(ids)) - 1
        tolerance = 1e-12 * (
            np.vecdot(query_matrix, query_matrix)
            + np.vecdot(vector_matrix, vector_matrix).max()
        )
        candidate_masks = ~(
            sq_distances
            > (np.partition(sq_distances, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        for query_id, query, is_candidate in zip(
            query_ids, query_matrix, candidate_masks
        ):
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            scores = np.sqrt(np.square(vector_matrix[candidates] - query).sum(axis=1))
            top_k = np.argsort(scores, kind="stable")[:k]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query.

    Uses a dense rank because a vector may match in several lists. Spark also applies the limit before the shuffle.
    """
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
