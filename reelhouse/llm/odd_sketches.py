"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of a bitmap. Samples shared by two documents cancel in the XOR of
their bitmaps, so the Hamming distance depends only on the few samples in which near-duplicates differ.
At high similarity, a 64-byte sketch is almost as accurate as the full 256-sample signature.
"""

import math
from typing import NamedTuple

import numpy as np

from reelhouse.llm.text import (
    Texts,
    lengths_to_offsets,
    hash_texts,
    concat_ranges,
    splitmix64,
    sum_segments,
)

N_SAMPLES = 256
N_BANDS = 32
SKETCH_WORDS = 8

_SKETCH_BITS = 64 * SKETCH_WORDS
# The allowed LSH false-negative rate at the threshold, and the sketch's margin in standard deviations.
_MISS_RATE = 1e-4
_MARGIN = 4.5


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes for each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.bounds[1:-1])

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit words per set. Equal sets have equal fingerprints."""
        return np.column_stack(
            [
                sum_segments(values, self.bounds)
                for values in (self.hashes, splitmix64(self.hashes))
            ]
        )

    def samples(self, seed: int) -> np.ndarray:
        """Return one MinHash signature per set, with each sample hashed together with its index."""
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        elements = (self.hashes >> 32).astype(np.uint32) | 1
        min_hashes = np.zeros((len(self.sizes), N_SAMPLES), np.uint64)
        for i, multiplier in enumerate(
            np.random.default_rng(seed).integers(2**32, size=N_SAMPLES, dtype=np.uint32)
        ):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                elements * (multiplier | 1), starts
            )
        return splitmix64(min_hashes << 32 | np.arange(N_SAMPLES, dtype=np.uint64))


def build_shingle_sets(texts: Texts, shingle_size: int) -> ShingleSets:
    """Build each text's set of hashed shingles of ``shingle_size`` lowercased words.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words, word_offsets = texts.lowered().words()
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that its last shingle cannot include words from the next text.
    padded = np.insert(
        hash_texts(words), np.repeat(word_offsets[1:], shingle_size - 1), 0
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        hashes = splitmix64(hashes + padded[i : i + len(hashes)])

    n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = hashes[
        concat_ranges(
            word_offsets[:-1] + np.arange(texts.n_texts) * (shingle_size - 1),
            n_shingles,
        )
    ]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[: len(shingles)])
    return ShingleSets(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets)
    )


def compute_band_keys(signatures: np.ndarray, threshold: float) -> np.ndarray:
    """Return one LSH bucket key per band, using the largest band size that meets ``_MISS_RATE`` at ``threshold``."""
    band_sizes = range(1, N_SAMPLES // N_BANDS + 1)
    band_size = max(
        (n for n in band_sizes if (1 - threshold**n) ** N_BANDS <= _MISS_RATE),
        default=1,
    )
    return (
        signatures[:, : N_BANDS * band_size]
        .reshape(len(signatures), N_BANDS, band_size)
        .sum(axis=2)
    )


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return ``SKETCH_WORDS`` words per signature. Each bit is the parity of the number of samples mapped to it."""
    bits = (signatures % _SKETCH_BITS).astype(np.int64) + _SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    is_odd = np.bincount(bits.ravel(), minlength=_SKETCH_BITS * len(signatures)) & 1
    return (
        np.packbits(is_odd.astype(np.uint8))
        .view(np.uint64)
        .reshape(len(signatures), SKETCH_WORDS)
    )


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between two arrays of sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between sketches."""
    parity_bias = np.maximum(1 - 2 * distances / _SKETCH_BITS, 1e-9)
    return np.maximum(1 + _SKETCH_BITS / (4 * N_SAMPLES) * np.log(parity_bias), 0)


def max_hamming_distance(threshold: float) -> int:
    """Return the largest Hamming distance whose estimated similarity is at least ``threshold`` minus the margin."""
    n_flips = 2 * N_SAMPLES * (1 - threshold)
    squared_bias = math.exp(-4 * n_flips / _SKETCH_BITS)
    sketch_variance = (_SKETCH_BITS / 4 * (1 / squared_bias - 1) - n_flips) / (
        2 * N_SAMPLES
    ) ** 2
    sampling_variance = threshold * (1 - threshold) / N_SAMPLES
    lower_bound = threshold - _MARGIN * math.sqrt(sketch_variance + sampling_variance)
    return int(
        np.flatnonzero(estimate_similarity(np.arange(_SKETCH_BITS + 1)) >= lower_bound)[
            -1
        ]
    )
