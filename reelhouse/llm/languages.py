"""Language identification with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each text is split into short segments that are assumed to be monolingual. A segment's likelihood
under a language is computed from its byte n-grams. Expectation-maximisation (EM) estimates the
language proportions that best fit all segments. Languages are then selected greedily, largest first,
and one is added only if it improves the likelihood by more than a penalty. A background component
with a uniform n-gram distribution absorbs segments that match no trained language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.llm.text import (
    Texts,
    lengths_to_offsets,
    iter_text_chunks,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from reelhouse.operators.columns import compute_once

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_SIZES = (2, 4)
_FEATURE_BITS = 17
_SPACE = 0x20
_ASCII_TO_LETTERS = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
# Weights of the pooled and uniform distributions used to smooth each language's n-gram frequencies.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.01
_SEGMENT_LENGTH = 32
_EM_STEPS = 8
_RESULT_TYPE = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


class LanguageModel(NamedTuple):
    """Language labels, their priors (fractions of the training rows), and their n-gram log-likelihood ratios."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model from hashed n-gram counts over the full ``text`` of every row with a non-null ``lang``.

    The model uses one megabyte per language. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    training_docs = labelled_docs.filter("lang IS NOT NULL").selectExpr(
        "lang", "make_valid_utf8(text) AS text"
    )
    doc_counts = dict(
        sorted(training_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = np.zeros((len(_NGRAM_SIZES), 2**_FEATURE_BITS), np.int64)
                for chunk in iter_text_chunks(
                    pc.utf8_lower(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    )
                ):
                    for row, features in zip(counts, _extract_ngram_features(chunk)[0]):
                        row += np.bincount(features, minlength=len(row))
                nonzero_indices = np.flatnonzero(counts)
                cell_ids = (
                    list(doc_counts).index(language.as_py()) * counts.size
                    + nonzero_indices
                )
                yield pa.record_batch(
                    {"cell": cell_ids, "count": counts.ravel()[nonzero_indices]}
                )

    partial_counts = training_docs.mapInArrow(count_ngrams, "cell bigint, count bigint")
    cell_counts = (
        partial_counts.groupBy("cell")
        .agg(*to_aliased_columns(count="sum(count)"))
        .toArrow()
    )
    counts = np.zeros(
        (len(doc_counts), len(_NGRAM_SIZES), 2**_FEATURE_BITS), np.float32
    )
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    raw_ratios = (
        counts * 2**_FEATURE_BITS / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    )
    pooled_ratios = raw_ratios.sum(axis=0) / max(len(doc_counts), 1)
    smoothed_ratios = (
        (1 - _POOLED_SHARE - _UNIFORM_SHARE) * raw_ratios
        + _POOLED_SHARE * pooled_ratios
        + _UNIFORM_SHARE
    )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    # Scale the weights down because n-grams overlap: each byte is counted once per n-gram that contains it.
    return LanguageModel(
        list(doc_counts), priors, np.log(smoothed_ratios) / sum(_NGRAM_SIZES)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 12.0
) -> DataFrame:
    """Add a ``language`` struct column computed solely from the full ``text`` of each row.

    ``mixture`` lists the selected languages and their shares of the text, largest first. ``lang`` is the
    dominant trained language, and ``score`` is its share times the posterior probability that this share is
    in that language. Each additional language must improve the log-likelihood by ``penalty`` plus half the
    log of the segment count. Ties go to the language that sorts first.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. All rows are preserved, including duplicates. An existing ``language`` column is replaced;
    other columns pass through unchanged, including nulls. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(_RESULT_TYPE)
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [
                _identify_batch(chunk, local_model, penalty)
                for chunk in iter_text_chunks(pc.utf8_lower(texts))
            ]
        )

    return compute_once(
        docs.drop("language"), "language", identify(F.make_valid_utf8("text"))
    )


def _extract_ngram_features(texts: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hashed n-grams by size and per-text offsets, collapsing each run of ASCII non-letters to one space."""
    data = _ASCII_TO_LETTERS.take(texts.data)
    follows_space = np.concatenate([[True], data == _SPACE])
    follows_space[texts.bounds] = True
    extra_spaces = np.flatnonzero(follows_space[:-1] & (data == _SPACE))
    normalized = Texts(
        np.delete(data, extra_spaces),
        texts.bounds - np.searchsorted(extra_spaces, texts.bounds),
    )
    ngrams, offsets = normalized.grams(max(_NGRAM_SIZES), _SPACE)
    ngrams_by_size = (ngrams >> 8 * (max(_NGRAM_SIZES) - size) for size in _NGRAM_SIZES)
    return [
        (ngram * np.uint64(0x9E3779B97F4A7C15) >> 64 - _FEATURE_BITS).view(np.int64)
        for ngram in ngrams_by_size
    ], offsets


def _compute_log_likelihoods(
    texts: Texts, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a component-by-segment log-likelihood matrix (background row last) and per-text segment offsets."""
    features, ngram_offsets = _extract_ngram_features(texts)
    n_ngrams = np.diff(ngram_offsets)
    n_segments = -(-n_ngrams // _SEGMENT_LENGTH)
    offsets = lengths_to_offsets(n_segments)
    text_ids = offsets_to_segment_ids(offsets)
    starts = (
        ngram_offsets[text_ids]
        + (np.arange(offsets[-1]) - offsets[text_ids])
        * n_ngrams[text_ids]
        // n_segments[text_ids]
    )
    log_likelihoods = np.zeros((len(weights) + 1, offsets[-1]))
    for row, weights_by_size in zip(log_likelihoods, weights):
        row += sum(
            np.add.reduceat(table.take(hashes), starts)
            for table, hashes in zip(weights_by_size, features)
        )
    return log_likelihoods, offsets


def _run_em(
    likelihoods: np.ndarray, offsets: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return the final mixture shares and each text's log-likelihood."""
    n_segments = np.diff(offsets)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares / shares.sum(axis=0), n_segments, axis=1)
        evidence = joint.sum(axis=0)
        shares = np.add.reduceat(joint / evidence, offsets[:-1], axis=1) / n_segments
    return shares, np.add.reduceat(np.log(evidence), offsets[:-1])


def _select_components(
    likelihoods: np.ndarray, offsets: np.ndarray, priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's mixture shares after penalised forward selection; unselected components get 0."""
    n_segments = np.diff(offsets)
    text_ids = np.arange(len(offsets) - 1)
    full_shares, full_loglik = _run_em(
        likelihoods, offsets, np.repeat(priors[:, None], len(text_ids), axis=1)
    )
    ranked = np.argsort(-full_shares, axis=0, kind="stable")
    shares = np.zeros_like(full_shares)
    shares[ranked[0], text_ids] = 1
    top_likelihoods = likelihoods[
        np.repeat(ranked[0], n_segments), np.arange(offsets[-1])
    ]
    current_loglik = np.add.reduceat(np.log(top_likelihoods), offsets[:-1])
    min_gain = penalty + np.log(n_segments) / 2
    for candidates in ranked[1:]:
        active = np.flatnonzero(full_loglik - current_loglik > min_gain)
        if not len(active):
            break
        is_selected = shares[:, active] > 0
        is_selected[candidates[active], np.arange(len(active))] = True
        active_likelihoods = likelihoods[
            :, concat_ranges(offsets[active], n_segments[active])
        ]
        new_shares, new_loglik = _run_em(
            active_likelihoods,
            lengths_to_offsets(n_segments[active]),
            is_selected.astype(float),
        )
        accepted = new_loglik - current_loglik[active] > min_gain[active]
        shares[:, active[accepted]], current_loglik[active[accepted]] = (
            new_shares[:, accepted],
            new_loglik[accepted],
        )
    return shares


def _identify_batch(
    texts: Texts, model: LanguageModel, penalty: float
) -> pa.StructArray:
    has_letter = np.array(
        pc.match_substring_regex(texts.to_arrow().view(pa.large_string()), r"\pL")
    )
    if not model.languages:
        has_letter = np.zeros_like(has_letter)
        model = LanguageModel(
            [UNDETERMINED],
            np.ones(1),
            np.zeros((1, *model.weights.shape[1:]), np.float32),
        )
    log_likelihoods, offsets = _compute_log_likelihoods(texts, model.weights)
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    shares = _select_components(
        likelihoods, offsets, np.append(model.priors, model.priors.min()), penalty
    )

    # If no trained language is selected, fall back to the most likely one with a share of 0.
    log_priors = np.log(model.priors)[:, None]
    text_ids = np.arange(texts.n_texts)
    segment_text_ids = offsets_to_segment_ids(offsets)
    monolingual_scores = (
        np.add.reduceat(log_likelihoods[:-1], offsets[:-1], axis=1) + log_priors
    )
    top_language = np.where(
        shares[:-1].any(axis=0), shares[:-1], monolingual_scores
    ).argmax(axis=0)
    joint = likelihoods * shares[:, segment_text_ids]
    responsibilities = joint[
        top_language[segment_text_ids], np.arange(offsets[-1])
    ] / joint.sum(axis=0)
    log_scores = (
        np.add.reduceat(log_likelihoods[:-1] * responsibilities, offsets[:-1], axis=1)
        + log_priors
    )
    confidence = np.exp(
        log_scores[top_language, text_ids] - np.logaddexp.reduce(log_scores, axis=0)
    )

    language_shares = shares[:-1] * has_letter
    labels = pa.array([*model.languages, UNDETERMINED])
    language_idx, text_idx = np.nonzero(language_shares)
    order = np.lexsort((-language_shares[language_idx, text_idx], text_idx))
    fields = [
        labels.take(language_idx[order]),
        pa.array(language_shares[language_idx, text_idx][order]),
    ]
    columns = {
        "lang": labels.take(np.where(has_letter, top_language, len(labels) - 1)),
        "score": pa.array(
            np.minimum(language_shares[top_language, text_ids] * confidence, 1)
        ),
        "mixture": to_list_array(
            pa.StructArray.from_arrays(fields, ["lang", "share"]),
            lengths_to_offsets((language_shares > 0).sum(axis=0)),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
