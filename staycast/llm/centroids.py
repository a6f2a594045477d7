"""In-memory part of a vector index: balanced cluster centroids and a proximity graph for searching them."""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 24
MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class CentroidGraph:
    """Proximity graph with one row of `neighbours` indices per centroid and evenly spaced search entry points."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Link each centroid to near neighbours in diverse directions, adding a ring to keep the graph connected."""
        knn, distances = find_nearest(centroids, centroids, 2 * GRAPH_DEGREE + 1)
        diverse_first = np.argsort(
            ~relative_neighbour_mask(centroids, knn[:, 1:], distances[:, 1:]),
            axis=1,
            kind="stable",
        )
        selected = np.take_along_axis(
            knn[:, 1:], diverse_first[:, :GRAPH_DEGREE], axis=1
        )
        successors = np.roll(np.arange(len(centroids)), -1)
        ring = np.where(
            (selected == successors[:, None]).any(axis=1),
            np.arange(len(centroids)),
            successors,
        )
        return cls(centroids, np.column_stack([selected, ring]))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` nearest centroids found by best-first search for each query, with distances."""
        beam_width = min(beam_width, len(self.centroids))
        cells_per_row = max(
            len(self.centroids), self.centroids.shape[1] * max(beam_width, GRAPH_DEGREE)
        )
        results = [
            self._walk(queries[rows], beam_width)
            for rows in _row_chunks(len(queries), cells_per_row)
        ]
        return np.concatenate([beam for beam, _ in results]), np.concatenate(
            [distances for _, distances in results]
        )

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        beam = np.tile(
            np.arange(beam_width) * len(self.centroids) // beam_width, (len(queries), 1)
        )
        distances = np.linalg.norm(self.centroids[beam] - queries[:, None], axis=2)
        rows = np.arange(len(queries))[:, None]
        visited, expanded = np.zeros((2, len(queries), len(self.centroids)), bool)
        visited[rows, beam] = True
        while not (done := expanded[rows, beam]).all():
            best = beam[rows, np.where(done, np.inf, distances).argmin(axis=1)[:, None]]
            expanded[rows, best] = True
            candidates = self.neighbours[best[:, 0]]
            candidate_distances = np.linalg.norm(
                self.centroids[candidates] - queries[:, None], axis=2
            )
            candidate_distances[visited[rows, candidates]] = np.inf
            visited[rows, candidates] = True
            beam = np.hstack([beam, candidates])
            distances = np.hstack([distances, candidate_distances])
            closest = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = beam[rows, closest]
            distances = distances[rows, closest]
        return beam, distances


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, n_refinements: int = 4
) -> np.ndarray:
    """Bisect the sample into `n_clusters` equal clusters with balanced 2-means, then refine with Lloyd iterations.

    Identical centroids, such as those produced by many duplicates of one vector, are deduplicated.
    """
    centroids = np.array(_bisect_clusters(sample, min(n_clusters, len(sample))))
    for _ in range(n_refinements):
        assignments = find_nearest(sample, centroids, 1)[0][:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in sample.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]


def find_nearest(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's `k` nearest targets, nearest first."""
    k = min(k, len(targets))
    indices = np.empty((len(points), k), np.intp)
    distances = np.empty((len(points), k))
    for rows in _row_chunks(len(points), len(targets)):
        sq_distances = squared_distances(points[rows], targets)
        top_k = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        order = np.lexsort((top_k, np.take_along_axis(sq_distances, top_k, axis=1)))
        indices[rows] = np.take_along_axis(top_k, order, axis=1)
        distances[rows] = np.sqrt(
            np.take_along_axis(sq_distances, indices[rows], axis=1)
        )
    return indices, distances


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices or batches of matrices."""
    sq_norm_sums = (
        np.vecdot(points, points)[..., :, None]
        + np.vecdot(targets, targets)[..., None, :]
    )
    return np.maximum(sq_norm_sums - 2 * points @ targets.mT, 0)


def relative_neighbour_mask(
    centroids: np.ndarray, candidates: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return a mask of each point's `candidates` that are closer to it than to every nearer selected candidate."""
    selected = np.ones(candidates.shape, bool)
    for rows in _row_chunks(
        len(candidates),
        candidates.shape[1] * max(candidates.shape[1], centroids.shape[1]),
    ):
        sq_distances = squared_distances(
            centroids[candidates[rows]], centroids[candidates[rows]]
        )
        for rank in range(1, candidates.shape[1]):
            occluded_by = selected[rows, :rank] & (
                sq_distances[:, rank, :rank] < distances[rows, rank, None] ** 2
            )
            selected[rows, rank] = ~occluded_by.any(axis=1)
    return selected


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, n_steps: int = 5
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [points.mean(axis=0)]
    n_left = n_clusters // 2
    direction = points[-1] - points[0]
    split_index = len(points) * n_left // n_clusters
    for _ in range(n_steps):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, n_left) + _bisect_clusters(right, n_clusters - n_left)


def _row_chunks(n_rows: int, cells_per_row: int) -> list[slice]:
    chunk_size = max(MATRIX_CELLS // max(cells_per_row, 1), 1)
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(n_rows, 1), chunk_size)
    ]
