"""Score documents using prediction by partial matching, or PPM (Cleary and Witten, 1984; Moffat, 1990).

The model predicts each byte from the longest preceding context seen in training. If the byte never
followed that context, the model applies an escape probability and backs off to a context one byte
shorter, excluding the bytes the longer context would have predicted. The escape count is the number
of distinct bytes remaining in the context (method C). The empty context backs off to a uniform distribution.

The context trie is a table with one row per node, built from the whole corpus and resolved top-down
with one join per level. A node has at most 256 children, so these joins have no hot keys.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.llm.terms import (
    MAX_BROADCAST_TERMS,
    TermTable,
    count_terms,
    sum_over_terms,
)
from reelhouse.llm.text import Texts
from reelhouse.storage import InterimTable

MAX_ORDER = 6
# This byte never occurs in UTF-8. It pads the context at the start of a text and is the end-of-text symbol.
BOUNDARY_BYTE = 0xFF


def score_documents(
    docs: DataFrame,
    is_training: str,
    *,
    order: int = 4,
    max_broadcast: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Train on rows matching the SQL predicate ``is_training``, then score the full ``text`` of every row.

    ASCII letters are lowercased. The output columns are ``doc_id``, ``held_out``, and:

    - ``score``: log10 probability of the bytes and the end-of-text symbol, using contexts of up to ``order``
      bytes. ``bits_per_byte`` expresses it as an average code length.
    - ``base_score``: log10 probability under a smoothed unigram baseline. A word or end-of-text token with
      count c has probability (c + 0.5) / (N + 0.5 (V + 1)), given N training tokens (``train_tokens``) and
      vocabulary size V. ``n_tokens`` counts the words and the end-of-text token, and ``n_known`` counts
      those seen in training.

    Null or empty text is scored as just the end-of-text symbol. Rows where the predicate is null are held
    out. Duplicate rows are each counted and scored, and null ids pass through. Without training rows, all
    bytes are equally likely. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie from 1 to {MAX_ORDER}")

    def extract_ngrams(texts: Texts) -> tuple[pa.Array, np.ndarray]:
        ngrams, offsets = texts.lowered().grams(order + 1, BOUNDARY_BYTE)
        return pa.array(ngrams.view(np.int64)), offsets

    def extract_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
        # Words are never empty, so the empty string can serve as the end-of-text token.
        words, offsets = texts.lowered().words()
        words_with_eos = words._replace(
            bounds=np.insert(words.bounds, offsets[1:], words.bounds[offsets[1:]])
        )
        return words_with_eos.to_arrow().cast(pa.binary()), offsets + np.arange(
            len(offsets)
        )

    texts = docs.selectExpr("doc_id", f"({is_training}) IS TRUE AS is_training", "text")
    with (
        InterimTable(count_terms(texts, extract_words, "binary")) as vocabulary,
        InterimTable(count_terms(texts, extract_ngrams, "bigint")) as ngram_counts,
        InterimTable(build_context_trie(ngram_counts, order)) as trie,
        InterimTable(
            compute_log_probabilities(trie, order).join(ngram_counts, "term")
        ) as model,
    ):
        n_tokens, vocab_size = vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count_if(count > 0)"
        ).first()
        base_score = f"log10((count + 0.5D) / {n_tokens + 0.5 * (vocab_size + 1)!r}D) AS base_score"
        baseline = vocabulary.selectExpr(
            "*", "1 AS n_tokens", "int(count > 0) AS n_known", base_score
        )
        tables = [
            TermTable(extract_words, baseline, ["n_tokens", "n_known", "base_score"]),
            TermTable(extract_ngrams, model, ["score"]),
        ]
        texts_with_length = texts.selectExpr(
            "*", "coalesce(octet_length(text), 0) + 1 AS n_symbols"
        )
        scored_df = sum_over_terms(texts_with_length, tables, max_broadcast)
    return scored_df.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        f"{n_tokens}L AS train_tokens",
        "base_score",
        "score",
        f"-score * {math.log2(10)!r}D / n_symbols AS bits_per_byte",
    )


def build_context_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Build one node per context of up to ``order`` bytes, with ``level``, ``context`` and next-byte ``counts``.

    A context's least significant byte is its oldest, so shifting it out gives the parent. Bytes that
    follow the context only in held-out data are included with a count of 0.
    """
    edges = ngram_counts.selectExpr(
        f"explode(sequence(0, {order})) AS level",
        "term",
        f"int(shiftright(term, {8 * order})) AS symbol",
        "count",
    ).selectExpr(
        "*", f"shiftright(term & {256**order - 1}, 8 * ({order} - level)) AS context"
    )
    symbol_counts = edges.groupBy("level", "context", "symbol").agg(
        *to_aliased_columns(count="sum(count)")
    )
    counts_map = "map_from_entries(collect_list(struct(symbol, count)))"
    return symbol_counts.groupBy("level", "context").agg(
        *to_aliased_columns(counts=counts_map)
    )


def compute_log_probabilities(trie: DataFrame, order: int) -> DataFrame:
    """Return the log10 probability (``score``) of each ``term``, a full-length context plus its next byte."""
    nodes = trie.selectExpr(
        "*",
        "map_keys(map_filter(counts, (symbol, count) -> count > 0)) AS seen",
        "aggregate(map_values(counts), 0L, (sum, count) -> sum + count) AS total",
    )

    def with_backoff_scores(level_df: DataFrame, score: str) -> DataFrame:
        """Add ``after_escape``, the backoff score of each byte not seen in the node's context during training."""
        scores = f"transform_values(map_filter(counts, (symbol, count) -> count = 0), (symbol, count) -> {score})"
        return level_df.selectExpr(
            "context", "counts", "seen", "total", f"{scores} AS after_escape"
        )

    resolved_df = with_backoff_scores(
        nodes.filter("level = 0"), "-log10(256 - size(seen))"
    )
    for level in range(1, order + 1):
        parents = resolved_df.selectExpr(
            "context AS suffix", "struct(counts, seen, total, after_escape) AS parent"
        )
        children = nodes.filter(f"level = {level}").selectExpr(
            "*", "shiftright(context, 8) AS suffix"
        )
        # A child's symbols are a subset of its parent's, so the child alone determines the exclusions.
        remaining_total = "aggregate(seen, parent.total, (rest, excluded) -> rest - parent.counts[excluded])"
        remaining_distinct = "size(parent.seen) - size(seen)"
        parent_score = _score(
            "parent.counts[symbol]",
            remaining_total,
            remaining_distinct,
            "parent.after_escape[symbol]",
        )
        resolved_df = with_backoff_scores(
            children.join(parents, "suffix"), parent_score
        )

    return resolved_df.selectExpr("*", "explode(counts) AS (symbol, count)").selectExpr(
        f"shiftleft(bigint(symbol), {8 * order}) + context AS term",
        f"{_score('count', 'total', 'size(seen)', 'after_escape[symbol]')} AS score",
    )


def _score(count: str, total: str, n_distinct: str, backoff_score: str) -> str:
    """Build the SQL for a method C log10 probability in one context. With no symbols left, escape has probability 1."""
    probability = f"if({count} > 0, {count}, {n_distinct}) / ({total} + {n_distinct})"
    return f"if({n_distinct} = 0, 0, log10({probability})) + if({count} > 0, 0, {backoff_score})"
