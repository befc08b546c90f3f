"""Tokenize batches of texts, encoding each distinct word only once."""

import base64
import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from reelhouse.llm.text import (
    Texts,
    lengths_to_offsets,
    iter_text_chunks,
    concat_ranges,
    iter_chunk_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_DICTIONARY_BYTES = 2**24
_BYTES_PER_CALL = 2**12
_WORDS_PER_CHUNK = 2**17
# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A word with a split point on both sides, limited to code points below U+0800, where all Unicode versions agree.
_PLAIN_WORD_PATTERN = r"(?s)^ [\x00-\xDF]*([!-~]|[\xC3-\xDF].)$"


class TokenizerFiles(NamedTuple):
    """The contents of a ``tokenizers`` file and of an optional ``tiktoken`` file with the same vocabulary."""

    definition: str
    ranks: bytes | None = None


def read_tokenizer(path: str | None = None) -> TokenizerFiles:
    """Read a tokenizer and its ``.tiktoken`` sidecar, if any. Defaults to the byte-level one in ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    ranks_path = tokenizer_path.with_suffix(".tiktoken")
    return TokenizerFiles(
        tokenizer_path.read_text(encoding="utf-8"),
        ranks_path.read_bytes() if ranks_path.exists() else None,
    )


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges a space with a preceding visible character, so texts can
    be split there into words, most of which are duplicates. Given BPE ranks, ``tiktoken`` encodes the
    plain words four times as fast. Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str, ranks: bytes | None = None):
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_spaces = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._encode_plain = self._encode_any
        if ranks:
            token_ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, ranks.splitlines())
            }
            encoding = tiktoken.Encoding(
                "",
                pat_str=_BYTE_LEVEL_PATTERN,
                mergeable_ranks=token_ranks,
                special_tokens={},
            )
            self._encode_plain = encoding.encode_ordinary

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each consecutive chunk of texts."""
        for chunk in iter_text_chunks(texts, _DICTIONARY_BYTES):
            split_points = self._cuts(chunk)
            words = Texts(chunk.data, split_points).to_arrow().dictionary_encode()
            word_offsets = np.searchsorted(split_points, chunk.bounds)
            ids, starts, lengths = self._encode_distinct(words.dictionary)
            dictionary_indices = words.indices.to_numpy()
            for start, end in iter_chunk_ranges(word_offsets, _WORDS_PER_CHUNK):
                indices = dictionary_indices[word_offsets[start] : word_offsets[end]]
                id_offsets = lengths_to_offsets(lengths[indices])[
                    word_offsets[start : end + 1] - word_offsets[start]
                ]
                yield ids[concat_ranges(starts[indices], lengths[indices])], id_offsets

    def _cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._cuts_at_spaces:
            # Characters known to be visible: printable ASCII and two-byte characters from U+00C0 up.
            is_split_point[1:-1] = data[:-1] - np.uint8(0x21) < 0x5E
            is_split_point[2:-1] |= data[:-2] >= 0xC3
            is_split_point[:-1] &= data == 0x20
        is_split_point[texts.bounds] = True
        return np.flatnonzero(is_split_point)

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all token ids with each word's start offset and token count. Plain words are encoded in batches."""
        is_plain = (
            np.array(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self._cuts_at_spaces
        )
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~np.array(pc.match_substring(words, added_token.content))
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)

        plain_chunks = (
            chunk.data.tobytes().decode()
            for chunk in iter_text_chunks(plain_words, _BYTES_PER_CALL)
        )
        plain_ids = np.fromiter(
            chain.from_iterable(map(self._encode_plain, plain_chunks)), np.uint32
        )
        word_offsets = lengths_to_offsets(pc.binary_length(plain_words).to_numpy())
        plain_lengths = np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[plain_ids]), word_offsets
            )
        )
        other_ids = [
            np.array(self._encode_any(word.as_py().decode()), np.uint32)
            for word in other_words
        ]

        lengths = np.concatenate(
            [plain_lengths, np.array([len(ids) for ids in other_ids], np.int64)]
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            np.concatenate([plain_ids, *other_ids]),
            lengths_to_offsets(lengths)[positions],
            lengths[positions],
        )

    def _encode_any(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses standard byte-level pre-tokenization and maps every byte to one token."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
