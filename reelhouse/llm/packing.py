"""Pack documents into training sequences ordered by a space-filling curve.

Each document's bag of token ids is feature-hashed, projected to a few dimensions and mapped to a
Hilbert curve index. Documents with similar vocabulary are close on the curve, so they share sequences
without any pairwise comparison. The sorted documents are concatenated and split at every multiple
of the sequence length, so only the final sequence needs padding.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.llm.ordering import with_prefix_sum
from reelhouse.llm.text import (
    Texts,
    iter_text_chunks,
    to_list_array,
    offsets_to_segment_ids,
    splitmix64,
)
from reelhouse.llm.tokenizing import BatchTokenizer, TokenizerFiles, read_tokenizer
from reelhouse.storage import materialize

_FEATURES = 1024
_KEY_BITS = 60
_DOCUMENTS_PER_BATCH = 2048


def pack_documents(
    docs: DataFrame,
    *,
    sequence_length: int = 2048,
    end_id: int = 1,
    dimensions: int = 4,
    epoch: str = "0",
    tokenizer_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences, returning one row per document chunk.

    Each document is encoded as its token ids followed by ``end_id``. The output columns are ``doc_id``,
    ``epoch``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence), ``curve_key`` and ``ids``. Sequence ids are consecutive from 0, and
    the result does not depend on how the input is partitioned.

    ``epoch`` is an integer SQL expression. Documents are sorted by epoch before curve key, which keeps
    intentional repeats of a document out of each other's context.

    Null or empty text is encoded as just ``end_id``, and long documents span sequences. Invalid UTF-8
    is replaced with U+FFFD. Curve key ties are broken by ascending ``doc_id``, nulls first. Duplicate
    rows are each packed. Other columns are ignored, and empty input produces empty output.
    """
    files = read_tokenizer(tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(files.definition).get_vocab().values()
    )
    id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    texts = docs.selectExpr(
        "doc_id", f"bigint({epoch}) AS epoch", "make_valid_utf8(text) AS text"
    )
    tokenized_df = materialize(
        _tokenize_documents(texts, files, end_id, id_type, dimensions, seed)
    )
    sorted_df = with_prefix_sum(
        tokenized_df, ["epoch", "curve_key", "doc_id"], "doc_tokens", "position"
    )

    first = f"position DIV {sequence_length}"
    last = f"(position + doc_tokens - 1) DIV {sequence_length}"
    start = f"greatest(s * {sequence_length} - position, 0)"
    length = f"least((s + 1) * {sequence_length} - position, doc_tokens) - {start}"
    chunk = (
        f"struct({start} AS start, {length} AS length, doc_tokens, s AS sequence_id, "
        f"(position + {start}) % {sequence_length} AS offset, curve_key, "
        f"substring(ids, int({start}) * {id_type.itemsize} + 1, int({length}) * {id_type.itemsize}) AS ids)"
    )
    chunks = sorted_df.selectExpr(
        "doc_id", "epoch", f"inline(transform(sequence({first}, {last}), s -> {chunk}))"
    )

    @F.arrow_udf("array<int>")
    def unpack_ids(ids: pa.Array) -> pa.Array:
        (packed,) = iter_text_chunks(ids, ids.nbytes)
        return to_list_array(
            packed.data.view(id_type).astype(np.int32),
            packed.bounds // id_type.itemsize,
        )

    return chunks.withColumn("ids", unpack_ids("ids"))


def assemble_sequences(
    chunks: DataFrame, *, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Group chunks into sequences with ``sequence_id``, ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``sequence_length`` unless ``n_tokens`` is a power of two. ``offsets`` holds
    the start of each chunk, which a trainer uses to build its attention mask.
    """
    sorted_chunks = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    sequences = chunks.groupBy("sequence_id").agg(
        *to_aliased_columns(pieces=sorted_chunks, n_tokens="sum(length)")
    )
    pad_length = f"if(bit_count(n_tokens) = 1, 0, int({sequence_length} - n_tokens))"
    ids = f"concat(flatten(pieces.ids), array_repeat({pad_id}, {pad_length})) AS ids"
    return sequences.selectExpr(
        "sequence_id",
        ids,
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each chunk's token ids as little-endian 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().view("<u4")
        offsets = ids.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return chunks.withColumn("ids_crc32", checksum("ids"))


def compute_hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code, so each decoded bit depends on the previous one.
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


def _tokenize_documents(
    texts: DataFrame,
    files: TokenizerFiles,
    end_id: int,
    id_type: np.dtype,
    dimensions: int,
    seed: int,
) -> DataFrame:
    broadcast_files = texts.sparkSession.sparkContext.broadcast(tuple(files))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(*broadcast_files.value)
        features = (
            splitmix64(np.arange(tokenizer.n_ids, dtype=np.uint64)) % _FEATURES
        ).astype(np.int16)
        projection = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (_FEATURES, dimensions)
        )
        for batch in batches:
            row_offset = 0
            for ids, offsets in tokenizer.encode(batch["text"]):
                n_docs = len(offsets) - 1
                ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
                offsets_with_eos = offsets + np.arange(n_docs + 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, n_docs),
                        "epoch": batch["epoch"].slice(row_offset, n_docs),
                        "curve_key": _compute_curve_keys(
                            features[ids], offsets, projection
                        ),
                        "doc_tokens": np.diff(offsets_with_eos),
                        "ids": Texts(
                            ids_with_eos.view(np.uint8),
                            offsets_with_eos * id_type.itemsize,
                        )
                        .to_arrow()
                        .cast("binary"),
                    }
                )
                row_offset += n_docs

    passthrough_schema = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        tokenize,
        f"{passthrough_schema}, curve_key bigint, doc_tokens bigint, ids binary",
    )


def _compute_curve_keys(
    features: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    batches = (
        offsets[i : i + _DOCUMENTS_PER_BATCH + 1]
        for i in range(0, len(offsets) - 1, _DOCUMENTS_PER_BATCH)
    )
    points = np.concatenate(
        [
            _project_features(features[batch[0] : batch[-1]], batch, projection)
            for batch in batches
        ]
    )
    bits = _KEY_BITS // projection.shape[1]
    # Coordinates are approximately standard normal; map them onto the grid without clipping.
    return compute_hilbert_keys(
        (points / np.sqrt(1 + points**2) + 1) * 2 ** (bits - 1), bits
    )


def _project_features(
    features: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    n_docs = len(offsets) - 1
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * _FEATURES + features,
        minlength=n_docs * _FEATURES,
    )
    # The square root downweights frequent tokens. Integer values sum exactly in any order,
    # so the result does not depend on batching.
    vectors = np.floor(16 * np.sqrt(counts.reshape(n_docs, _FEATURES)))
    return (
        vectors
        @ projection
        / np.sqrt(np.maximum((vectors**2).sum(axis=1, keepdims=True), 1))
    )
