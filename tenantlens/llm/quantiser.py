"""A product quantiser for unit vectors: coarse centroids, and subspace codes for the residuals.

The method is from Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search"
(2011).
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SUBSPACE_DIMENSIONS = 4
NUM_CODEWORDS = 256

_ITERATIONS = 8
_RESIDUALS_PER_CODEWORD = 16
_ROW_BATCH_SIZE = 1024
_LIST_ITERATIONS = 2
_PROBES_PER_ROOT = 3
# The offset to a neighbour is assumed to be isotropic in at most this many dimensions.
_FREE_DIMENSIONS = 64
_MARGIN_DEVIATIONS = 2.5


class Quantiser(NamedTuple):
    """Unit `centroids` (list, dimension) and `codebooks` (subspace, codeword, dimension)."""

    centroids: np.ndarray
    codebooks: np.ndarray

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's code within its inverted list, and its reconstruction error."""
        residuals = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.array([*map(_assign_clusters, residuals, self.codebooks)])
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((residuals - decoded) ** 2).sum(axis=(0, 2))
        )

    def residuals(self, codes: np.ndarray) -> np.ndarray:
        """Decode `codes` into approximate residuals from their coarse centroid."""
        return self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )

    def squared_distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Return squared distances from a list's codes to exact queries, using lookup tables."""
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        subvectors = _split_subspaces(residuals)
        for subvector, codebook, code in zip(
            subvectors, self.codebooks, codes.T, strict=True
        ):
            table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvector.T
            distances += table[code]
        return distances


def fit_quantiser(sample: np.ndarray, num_lists: int, threshold: float) -> Quantiser:
    """Train a quantiser on a shuffled sample of unit vectors.

    Centroids whose cosine similarity to an earlier one is at least `threshold` are dropped.
    Otherwise a large group of near-duplicates would span more lists than a search probes.
    """
    centroids = sample[:num_lists]
    for _ in range(_ITERATIONS):
        centroids = _deduplicate_centroids(centroids, threshold)
        means = _kmeans_step(sample, centroids)
        norms = np.linalg.norm(means, axis=1, keepdims=True)
        centroids = np.divide(means, norms, out=centroids.copy(), where=norms > 0)
    centroids = _deduplicate_centroids(centroids, threshold)

    subset = sample[: NUM_CODEWORDS * _RESIDUALS_PER_CODEWORD]
    codebooks = []
    for residuals in _split_subspaces(
        subset - centroids[_assign_clusters(subset, centroids)]
    ).astype(np.float32):
        codebook = residuals[:NUM_CODEWORDS]
        for _ in range(_ITERATIONS):
            codebook = _kmeans_step(residuals, codebook)
        codebooks.append(codebook)
    return Quantiser(centroids, np.array(codebooks, np.float32))


def build_inverted_lists(
    members: np.ndarray,
    query_batches: Iterable[np.ndarray],
    rows_per_list: int,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cluster residuals by direction and yield each inverted list's member and query indices.

    With n lists, a query probes the 3 * sqrt(n) highest-scoring ones. It also probes any list that
    could plausibly be the nearest for a neighbour within `radius`, which in a dense cluster is
    nearly all of them. A single list is used if n is so small that all would be probed anyway.
    """
    num_lists = math.ceil(len(members) / rows_per_list)
    num_lists = num_lists if num_lists > _PROBES_PER_ROOT**2 else 1
    sample = members[:: max(1, rows_per_list // _RESIDUALS_PER_CODEWORD)]
    centres = _l2_normalize(sample[:num_lists])
    for _ in range(_LIST_ITERATIONS if num_lists > 1 else 0):
        centres = _l2_normalize(_kmeans_step(sample, centres))
    nprobe = min(num_lists, math.ceil(_PROBES_PER_ROOT * math.sqrt(num_lists)))
    margin = (
        _MARGIN_DEVIATIONS
        * radius
        * math.sqrt(2 / min(members.shape[1], _FREE_DIMENSIONS))
    )

    def build_probe_mask(batch: np.ndarray) -> np.ndarray:
        scores = batch @ centres.T
        cutoff = np.minimum(
            np.partition(scores, -nprobe, axis=1)[:, -nprobe],
            scores.max(axis=1) - margin,
        )
        return np.packbits(scores >= cutoff[:, None], axis=1, bitorder="little")

    list_ids = _assign_clusters(members, centres)
    probe_mask = np.concatenate([*map(build_probe_mask, query_batches)]).T.copy()
    for list_id in np.unique(list_ids):
        yield np.flatnonzero(list_ids == list_id), np.flatnonzero(
            probe_mask[list_id // 8] >> list_id % 8 & 1
        )


def padded_width(dimensions: int) -> int:
    """Round `dimensions` up to a multiple of the subspace size."""
    return math.ceil(dimensions / SUBSPACE_DIMENSIONS) * SUBSPACE_DIMENSIONS


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    subvectors = vectors.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS)
    return np.ascontiguousarray(subvectors.transpose(1, 0, 2))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [(batch @ centres.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans_step(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Empty clusters keep their current centre."""
    labels = _assign_clusters(points, centres)
    counts = np.bincount(labels, minlength=len(centres))[:, None]
    sums = np.array(
        [np.bincount(labels, values, len(centres)) for values in points.T]
    ).T
    return np.where(counts > 0, sums / np.maximum(counts, 1), centres).astype(
        centres.dtype
    )
