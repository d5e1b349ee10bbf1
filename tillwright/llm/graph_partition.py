"""Balanced partitioning of the k-nearest-neighbour graph of a bounded sample of vectors."""

import numpy as np

_ROWS_PER_BATCH = 512
_DIFFUSION_STEPS = 40


def build_knn_graph(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each unit vector's ``k`` nearest neighbours, including itself."""
    k = min(k, len(unit_vectors))
    batches = np.array_split(unit_vectors, -(-len(unit_vectors) // _ROWS_PER_BATCH))
    neighbours = [
        np.argpartition(batch @ unit_vectors.T, -k)[:, -k:].copy() for batch in batches
    ]
    return np.vstack(neighbours)


def partition_graph(neighbours: np.ndarray, depth: int, seed: int = 0) -> np.ndarray:
    """Assign each node to one of ``2 ** depth`` partitions whose sizes differ by at most one.

    Uses recursive spectral bisection: power iteration approximates the second eigenvector of each
    partition's random walk matrix, and splitting at the median of that vector cuts few edges.
    """
    n_nodes = len(neighbours)
    node_ids = np.arange(n_nodes).repeat(neighbours.shape[1])
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    rng = np.random.default_rng(seed)
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(depth):
        is_internal_edge = partition_ids[src] == partition_ids[dst]
        src = src[is_internal_edge]
        dst = dst[is_internal_edge]
        degree = np.bincount(src, minlength=n_nodes)
        sizes = np.bincount(partition_ids)
        eigvec = rng.normal(size=n_nodes)
        for _ in range(_DIFFUSION_STEPS):
            # Regularise by the mean degree so low-degree nodes do not dominate the eigenvector.
            eigvec = (eigvec + np.bincount(src, eigvec[dst], n_nodes)) / (
                degree + degree.mean()
            )
            eigvec -= (
                np.bincount(partition_ids, eigvec)[partition_ids] / sizes[partition_ids]
            )
            eigvec /= (
                np.sqrt(np.bincount(partition_ids, eigvec**2))[partition_ids] + 1e-30
            )
        rank = (
            np.argsort(np.lexsort((eigvec, partition_ids)))
            - (np.cumsum(sizes) - sizes)[partition_ids]
        )
        partition_ids = 2 * partition_ids + (2 * rank >= sizes[partition_ids])
    return partition_ids
