"""Store a task's batch of texts as one contiguous byte array for vectorized processing with NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**19


class Texts(NamedTuple):
    """Concatenated UTF-8 texts with their offsets: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.bounds)

    def words(self) -> tuple["Texts", np.ndarray]:
        """Return all matches of ``WORD_PATTERN`` in order, and each text's offsets into them."""
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        prev_in_word = np.concatenate([[False], in_word])
        next_in_word = np.concatenate([in_word, [False]])
        continues_word = prev_in_word & next_in_word
        continues_word[self.bounds] = False
        starts = np.flatnonzero(next_in_word ^ continues_word)
        ends = np.flatnonzero(prev_in_word ^ continues_word)
        return Texts(
            self.data[in_word], lengths_to_offsets(ends - starts)
        ), np.searchsorted(starts, self.bounds)

    def grams(self, size: int, pad_byte: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams ending at each byte and at each end-of-text marker, and each text's offsets.

        An n-gram packs 2 to 7 bytes into a little-endian integer. ``pad_byte`` left-pads a text and marks its end.
        """
        padded = np.insert(self.data, np.repeat(self.bounds, size - 1), pad_byte)
        ends = self.bounds[1:] + np.arange(self.n_texts) * (size - 1)
        cross_boundary_indices = (ends[:, None] + np.arange(1, size - 1)).ravel()
        ngrams = np.delete(
            read_uint64_windows(padded)[: 1 - size] & np.uint64(256**size - 1),
            cross_boundary_indices,
        )
        return ngrams, self.bounds + np.arange(self.n_texts + 1)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.n_texts, buffers)


def iter_text_chunks(texts: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[Texts]:
    """Yield chunks of texts in order, treating nulls as empty. A text over ``max_bytes`` gets its own chunk."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    for start, end in iter_chunk_ranges(offsets, max_bytes):
        yield Texts(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive segments totaling at most ``max_size`` items. A larger segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_size, side="right") - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. An empty segment sums to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at every position as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_texts(texts: Texts) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each full text."""
    lengths = np.diff(texts.bounds)
    n_blocks = (lengths + 7) // 8
    block_offsets = lengths_to_offsets(n_blocks)
    starts = np.repeat(
        texts.bounds[:-1] - 8 * block_offsets[:-1], n_blocks
    ) + np.arange(0, 8 * block_offsets[-1], 8)
    remaining_bytes = (np.repeat(texts.bounds[1:], n_blocks) - starts).view(np.uint64)
    blocks = read_uint64_windows(texts.data)[starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return sum_segments(splitmix64(splitmix64(blocks) + remaining_bytes), block_offsets)
