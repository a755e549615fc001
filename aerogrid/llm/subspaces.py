"""Range joins of unit vectors in low-dimensional rotated subspaces. Runs on executors.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If that
distance budget is split among subspaces in proportion to their dimensions, a similar pair must be
within budget in at least one. A random rotation first spreads any structure in the vectors evenly
across the subspaces.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tolerance added to every distance budget so that float32 rounding cannot drop a pair.
_MARGIN = 1e-5

# Maximum vectors per bounding box in the range join, and probes per matrix product with a box.
_BOX_VECTORS, _PROBE_VECTORS = 128, 4096

# Maximum number of vector components gathered at once when verifying candidate pairs.
_MAX_GATHERED_VALUES = 1 << 20


class SubspaceGrid:
    """A grid of about ``cells`` equal-frequency cells per subspace, fitted to a ``sample``.

    The sample only affects cell balance: every similar pair is found regardless of its contents.
    Vectors are truncated or padded to the sample's dimension, which never increases distances.
    """

    def __init__(
        self, sample: np.ndarray, threshold: float, subspace_dim: int, cells: float
    ):
        self._threshold, dim = threshold, sample.shape[1]
        self._rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim)))[
            0
        ]
        self._edges = (
            np.linspace(0, dim, math.ceil(dim / subspace_dim) + 1).round().astype(int)
        )
        self._budgets = (2 - 2 * threshold) * np.diff(self._edges) / dim + _MARGIN
        num_splits = math.ceil(math.log2(max(cells, 1)))
        self._cuts = [
            [
                _quantile_boundaries(
                    values, 2 ** len(range(axis, num_splits, points.shape[1]))
                )
                for axis, values in enumerate(points.T[:num_splits])
            ]
            for points in np.split(
                self._rotate(rescale_vectors(sample)), self._edges[1:-1], axis=1
            )
        ]

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each ``node`` to its primary cell per subspace and to higher-index cells in range.

        Replicas in those higher cells are flagged ``visitor``. The ``group`` id encodes the cell,
        the subspace and the vector dimension.
        """
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims).tolist():
                dim_batch = batch.filter(dims == dim)
                rotated = self._rotate(rescale_vectors(_to_matrix(dim_batch["vector"])))
                for subspace, points in enumerate(
                    np.split(rotated, self._edges[1:-1], axis=1)
                ):
                    row, cell, is_replica = self._cells_in_reach(subspace, points)
                    group = ((dim << 32) + cell) * len(self._budgets) + subspace
                    yield pa.record_batch(
                        {
                            "node": dim_batch["node"].take(row),
                            "group": group,
                            "weight": np.full(len(row), max(dim, len(self._rotation))),
                            "visitor": is_replica,
                        }
                    )

    def compare(
        self, tile: pa.Table, left_rows: range, right_rows: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs in a tile that meet the similarity threshold.

        To avoid duplicates, a pair is emitted only by the first subspace where it is within budget.
        """
        subspace = tile["group"][0].as_py() % len(self._budgets)
        vectors = rescale_vectors(_to_matrix(tile["vector"].combine_chunks()))
        norms = np.linalg.norm(vectors, axis=1)
        rotated = self._rotate(vectors)
        points = rotated[:, self._edges[subspace] : self._edges[subspace + 1]].astype(
            np.float32
        )
        chunk_size = max(
            1, _MAX_GATHERED_VALUES // max(vectors.shape[1], rotated.shape[1])
        )
        for pairs in _range_join(
            points, left_rows, right_rows, self._budgets[subspace] + _MARGIN
        ):
            for start in range(0, pairs.shape[1], chunk_size):
                a, b = pairs[:, start : start + chunk_size]
                sq_diffs = (rotated[a] - rotated[b]) ** 2
                in_budget = (
                    np.add.reduceat(sq_diffs, self._edges[:-1], axis=1) <= self._budgets
                )
                is_first_match = in_budget[:, subspace] & ~in_budget[:, :subspace].any(
                    axis=1
                )
                a, b = a[is_first_match], b[is_first_match]
                cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                    norms[a] * norms[b]
                )
                yield a[cosines >= self._threshold], b[cosines >= self._threshold]

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        normalized = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[
            :, : len(self._rotation)
        ]
        return normalized @ self._rotation[: normalized.shape[1]]

    def _cells_in_reach(
        self, subspace: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row = np.arange(len(points))
        sq_dist = np.zeros(len(points))
        primary_cell = cell = np.zeros(len(points), np.int64)
        for boundaries, values in zip(self._cuts[subspace], points.T):
            low = np.append(-np.inf, boundaries)
            high = np.append(boundaries, np.inf)
            coords = values[row, None]
            next_sq_dist = sq_dist[:, None] + (coords - np.clip(coords, low, high)) ** 2
            in_range, bin_idx = np.nonzero(
                next_sq_dist <= self._budgets[subspace] + _MARGIN
            )
            row = row[in_range]
            cell = cell[in_range] * len(low) + bin_idx
            sq_dist = next_sq_dist[in_range, bin_idx]
            primary_cell = primary_cell * len(low) + np.searchsorted(boundaries, values)
        row, cell = row[cell >= primary_cell[row]], cell[cell >= primary_cell[row]]
        return row, cell, cell > primary_cell[row]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _quantile_boundaries(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantiles, offset slightly from the sample values so no vector lies on a boundary."""
    return np.unique(np.quantile(values, np.arange(1, num_bins) / num_bins)) + _MARGIN


def _range_join(
    points: np.ndarray, left_rows: range, right_rows: range, budget: float
) -> Iterator[np.ndarray]:
    """Yield chunks of (left, right) row pairs whose squared distance is at most ``budget``."""
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    ones = np.ones_like(points[:, 0])
    # With these two extra columns, a dot product is non-negative iff the pair is within budget.
    left = np.column_stack([points, np.float32(budget / 2) - half_sq_norms, ones])
    right = np.column_stack([points, ones, -half_sq_norms])
    is_visited = np.zeros(len(points), bool)
    initial_sq_dist = np.zeros(len(right_rows), np.float32)
    for box, candidates in _split_into_boxes(
        points, np.array(left_rows), np.array(right_rows), initial_sq_dist, budget
    ):
        candidates = candidates[~is_visited[candidates]]
        is_visited[box] = True
        for start in range(0, len(candidates), _PROBE_VECTORS):
            probes = candidates[start : start + _PROBE_VECTORS]
            box_idx, probe_idx = np.divmod(
                np.flatnonzero(left[box] @ right[probes].T >= 0), len(probes)
            )
            a, b = box[box_idx], probes[probe_idx]
            yield np.stack([a, b])[:, (a < b) | ~is_visited[b]]


def _split_into_boxes(
    points: np.ndarray,
    rows: np.ndarray,
    probes: np.ndarray,
    sq_dist: np.ndarray,
    budget: float,
    axis: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect ``rows`` along successive axes, yielding each box with the ``probes`` in its range."""
    if len(rows) <= _BOX_VECTORS or axis == points.shape[1]:
        for start in range(0, len(rows), _BOX_VECTORS):
            yield rows[start : start + _BOX_VECTORS], probes
        return
    coords = points[probes, axis]
    for half in np.array_split(rows[np.argsort(points[rows, axis], kind="stable")], 2):
        next_sq_dist = (
            sq_dist + (coords - np.clip(coords, *points[half[[0, -1]], axis])) ** 2
        )
        in_range = next_sq_dist <= budget
        yield from _split_into_boxes(
            points, half, probes[in_range], next_sq_dist[in_range], budget, axis + 1
        )
