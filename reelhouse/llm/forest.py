"""Random-projection spill tree forest, with overlapping splits (Dasgupta and Sinha, 2013)."""

import math
from typing import NamedTuple

import numpy as np

_MIN_SAMPLES_PER_NODE = 128
_TRIAL_PAIRS = 2048
_TRIAL_TREES = 4
_QUANTIZATION_BITS = 20


class SpillTree(NamedTuple):
    """A tree with one projection direction per level and a ``(low, high)`` overlap band around each node's median.

    A vector goes left if its projection is at most ``high`` and right if it is above ``low``, so vectors
    within the band go to both children. Levels too deep to fit from the sample use one band per ancestor node.
    """

    directions: np.ndarray
    bands: list[np.ndarray]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors, quantizing them to integers so that routing is deterministic across machines."""
        return np.rint(vectors * 2**_QUANTIZATION_BITS) @ self.directions

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(row, leaf)`` assignments for the given unit vectors."""
        projections = self.project(vectors)
        return self.descend(projections, projections)

    def descend(
        self, min_projections: np.ndarray, max_projections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every ``(row, leaf)`` reached by both vectors of a pair, given their min and max projections."""
        rows = np.arange(len(min_projections))
        nodes = np.zeros(len(min_projections), np.int64)
        for level, bands in enumerate(self.bands):
            low, high = bands[nodes * len(bands) >> level].T
            left = max_projections[rows, level] <= high
            right = min_projections[rows, level] > low
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes

    def shared_leaves(
        self, vectors: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every ``(pair, leaf)`` where the leaf contains both rows of the pair."""
        projections = self.project(vectors)
        projections_a = projections[rows_a]
        projections_b = projections[rows_b]
        return self.descend(
            np.minimum(projections_a, projections_b),
            np.maximum(projections_a, projections_b),
        )


def build_forest(
    sample: np.ndarray,
    n_vectors: int,
    *,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int
) -> list[SpillTree]:
    """Build enough trees for a pair with cosine similarity ``threshold`` to share a leaf with probability ``recall``.

    The per-tree collision probability is estimated by pairing sample vectors with random vectors at that similarity.
    """
    rng = np.random.default_rng(seed)
    depth = max(1, math.ceil(math.log(n_vectors / leaf_size, 2 / (1 + spill))))
    trial_trees = [_build_tree(sample, depth, spill, rng) for _ in range(_TRIAL_TREES)]

    anchors = sample[rng.integers(len(sample), size=_TRIAL_PAIRS)]
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    vectors = np.vstack(
        [anchors, threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal]
    )
    pairs = np.arange(_TRIAL_PAIRS)
    n_collisions = sum(
        len(np.unique(tree.shared_leaves(vectors, pairs, pairs + _TRIAL_PAIRS)[0]))
        for tree in trial_trees
    )

    collision_prob = (n_collisions + 1) / (_TRIAL_PAIRS * _TRIAL_TREES + 2)
    n_trees = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    return [_build_tree(sample, depth, spill, rng) for _ in range(n_trees)]


def _build_tree(
    sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
) -> SpillTree:
    tree = SpillTree(np.rint(rng.standard_normal((sample.shape[1], depth)) * 2**10), [])
    projections = tree.project(sample)
    fitted_levels = int(math.log2(max(len(sample) // _MIN_SAMPLES_PER_NODE, 1)))
    for level in range(depth):
        fit_depth = min(level, fitted_levels)
        rows, nodes = tree._replace(bands=tree.bands[:fit_depth]).descend(
            projections, projections
        )
        node_values = [
            projections[rows[nodes == node], level] for node in range(2**fit_depth)
        ]
        quantiles = [(1 - spill) / 2, (1 + spill) / 2]
        tree.bands.append(
            np.array(
                [
                    np.quantile(values if len(values) else [0], quantiles)
                    for values in node_values
                ]
            )
        )
    return tree
