"""Toxicity: a conditional random field tags toxic words, and its marginals score the document.

Labels are given per document, so word labels are derived first: in a toxic document, a word is
toxic if it has a cue feature, i.e. a spelling or prefix that is far more frequent in toxic
documents than in others. There is no built-in word list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradeassay.llm import arrays
from tradeassay.llm.columns import with_struct_fields
from tradeassay.llm.crf import ChainParams, FeatureMap, fit_chain, has_previous
from tradeassay.llm.labelled import SampleLimits, collect_labelled_sample
from tradeassay.llm.tasks import apply_in_blocks

THRESHOLD = 0.5

_SLOT_BITS = 22
_PREFIX_BYTES = range(3, 9)
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_MIN_CUE_RATIO = 12.0
# Log-likelihood ratio thresholds for a cue, in nats. The lower one applies to toxic documents that
# no other cue covers.
_SURE_EVIDENCE, _NEEDED_EVIDENCE = 14.0, 7.0
# Longer documents match more features by chance, so their counts are normalised to this many
# distinct words, and each document's contribution to a feature is capped.
_USUAL_WORDS, _MAX_HITS = 250, 3.0
_PASSAGE_WORDS = 200
# Multiples of this step sum exactly, so a text's score does not depend on the rest of its block.
_QUANTIZATION_STEP = 2.0**-28
_RESULT_SCHEMA = (
    "score double, predicted int, expected_toxic_words double,"
    " toxic_spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger with a fixed-size table of hashed feature weights, plus score calibration."""

    tagger: ChainParams
    slot_weights: np.ndarray
    calibration: ChainParams
    summary_weights: np.ndarray

    def judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return toxicity scores and toxic spans for a block of texts."""
        words = _tokenize(texts)
        word_scores = self.slot_weights[
            _hash_features(words.data, words.starts, words.ends)
        ].sum(0, dtype=float)
        marginals = self.tagger.marginals(word_scores, words.bounds)
        expected_counts, summary_features = _aggregate_marginals(
            marginals, words.bounds
        )
        raw_scores = FeatureMap.dense(summary_features).scores(self.summary_weights)
        doc_scores = self.calibration.marginals(
            raw_scores, np.arange(len(texts) + 1)
        ).round(9)
        return arrays.to_struct_array(
            score=doc_scores,
            predicted=(doc_scores >= threshold).astype(np.int32),
            expected_toxic_words=expected_counts.round(6),
            toxic_spans=_spans(words, marginals),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels``, sampled down to ``limits``.

    Without toxic examples, the model classifies nothing as toxic.
    """
    texts, doc_labels = collect_labelled_sample(
        docs, labels, label_col, limits, share_of_ones=0.3
    )
    words = _tokenize(texts)
    hashes = words.hashes()
    text_idx = arrays.segment_indices(words.bounds)
    _, first_idx, word_ids = np.unique(hashes, return_index=True, return_inverse=True)
    used_slots, feature_ids = np.unique(
        _hash_features(words.data, words.starts[first_idx], words.ends[first_idx]),
        return_inverse=True,
    )
    is_cue = _select_cue_features(
        feature_ids,
        word_ids,
        words.bounds,
        doc_labels,
        _deduplicate_by_minhash(hashes, words.bounds),
    )
    word_labels = is_cue[feature_ids].any(0)[word_ids] & (doc_labels[text_idx] == 1)

    def gradient(errors: np.ndarray) -> np.ndarray:
        errors_by_word = np.bincount(word_ids, errors, len(first_idx))
        return np.bincount(
            feature_ids.ravel(),
            np.tile(errors_by_word, len(feature_ids)),
            len(used_slots),
        )

    features = FeatureMap(
        len(used_slots), lambda weights: weights[feature_ids].sum(0)[word_ids], gradient
    )
    tagger, weights = fit_chain(
        features, word_labels, words.bounds, 0.1, -6.0, iterations=30
    )
    _, summary_features = _aggregate_marginals(
        tagger.marginals(features.scores(weights), words.bounds), words.bounds
    )
    singleton_bounds = np.arange(len(doc_labels) + 1)
    calibration, summary_weights = fit_chain(
        FeatureMap.dense(summary_features), doc_labels, singleton_bounds, 0.1, -3.0
    )
    slot_weights = np.zeros(2**_SLOT_BITS, np.float32)
    slot_weights[used_slots] = weights
    return ToxicityModel(tagger, slot_weights, calibration, summary_weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted``, ``expected_toxic_words`` and ``toxic_spans``.

    A span is a run of words with a toxicity probability of at least 0.5. ``start`` and ``end`` are
    zero-based code point offsets, end exclusive. Only ``text`` is read, in full, so duplicate rows
    get the same score. A null or empty text has no spans and scores like a text without toxic
    words. A score equal to the threshold is classified as toxic.
    """
    predictions = apply_in_blocks(
        lambda texts: model.judge(texts, threshold), _RESULT_SCHEMA, "text"
    )
    return with_struct_fields(docs, predictions)


def _tokenize(texts: pa.Array) -> arrays.WordSpans:
    """Lowercase the texts and split them into words on non-alphanumeric ASCII characters."""
    is_separator = np.array(
        [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
    )
    return arrays.WordSpans(pc.utf8_lower(texts), is_separator.take)


def _hash_features(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of weight slots per feature: the word, then each prefix (0 if absent)."""
    leading_bytes = arrays.sliding_uint64_view(
        np.concatenate([data, np.zeros(8, np.uint8)])
    )[starts]
    hashes = [arrays.hash_spans(data, starts, ends)]
    hashes += [
        arrays.mix64(leading_bytes << (64 - 8 * n)) * (ends - starts >= n)
        for n in _PREFIX_BYTES
    ]
    return (np.stack(hashes) >> (64 - _SLOT_BITS)).astype(np.int32)


def _deduplicate_by_minhash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Select one document per word-trigram MinHash, so duplicates do not inflate feature counts."""
    non_empty_idx = np.flatnonzero(np.diff(bounds))
    has_previous_word = has_previous(bounds)
    for _ in range(2):
        hashes = arrays.combine_hashes(np.roll(hashes, 1) * has_previous_word, hashes)
    return non_empty_idx[
        np.unique(
            np.minimum.reduceat(hashes, bounds[non_empty_idx]), return_index=True
        )[1]
    ]


def _select_cue_features(
    feature_ids: np.ndarray,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    doc_labels: np.ndarray,
    doc_indices: np.ndarray,
) -> np.ndarray:
    """Return a mask of cue features, based on the distinct words of the given documents.

    First select the highly significant features. Then greedily add those that best explain the
    toxic documents not yet covered by a cue, such as the few written in a rare language.
    """
    n_features = feature_ids.max(initial=0) + 1
    docs_by_label: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    for doc_idx in doc_indices:
        distinct_words = np.unique(word_ids[bounds[doc_idx] : bounds[doc_idx + 1]])
        features, counts = np.unique(feature_ids[:, distinct_words], return_counts=True)
        hits = np.minimum(
            counts * min(1.0, _USUAL_WORDS / len(distinct_words)), _MAX_HITS
        )
        docs_by_label[doc_labels[doc_idx]].append((features, hits))

    def sum_hits(subset: list) -> np.ndarray:
        sums = np.zeros(n_features)
        for features, hits in subset:
            sums[features] += hits
        return sums

    n_clean = len(docs_by_label[0]) + 1
    clean_hits = sum_hits(docs_by_label[0])

    def log_likelihood_ratio(subset: list) -> np.ndarray:
        """Score features against the null hypothesis of equal rates in subset and clean docs."""
        hits = sum_hits(subset)
        base_rate = (len(subset) + 0.5) / (len(subset) + n_clean)
        rate = (hits + 1e-9) / (hits + clean_hits + 2e-9)
        log_ratio = hits * np.log(rate / base_rate) + clean_hits * np.log(
            (1 - rate) / (1 - base_rate)
        )
        return log_ratio * (
            hits * n_clean > _MIN_CUE_RATIO * (clean_hits + 0.5) * len(subset)
        )

    is_cue, uncovered = (
        log_likelihood_ratio(docs_by_label[1]) >= _SURE_EVIDENCE,
        docs_by_label[1],
    )
    while uncovered := [doc for doc in uncovered if not is_cue[doc[0]].any()]:
        candidate_scores = log_likelihood_ratio(uncovered) * (
            sum_hits([(doc[0], 1) for doc in uncovered]) > 1
        )
        if candidate_scores.max() < _NEEDED_EVIDENCE:
            break
        is_cue[candidate_scores.argmax()] = True
    return is_cue


def _aggregate_marginals(
    marginals: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's expected toxic word count and its summary features.

    The features are the log-scaled counts for the whole text and for its most toxic passage.
    Neither decreases with text length, so harmless words cannot dilute toxic ones.
    """
    text_idx = arrays.segment_indices(bounds)
    prefix_sums = np.r_[
        0.0, np.cumsum(np.rint(marginals / _QUANTIZATION_STEP) * _QUANTIZATION_STEP)
    ]
    passage_ends = np.minimum(
        np.arange(len(text_idx)) + _PASSAGE_WORDS, bounds[text_idx + 1]
    )
    expected_counts = np.diff(prefix_sums[bounds])
    max_passage_counts = np.zeros(len(bounds) - 1)
    np.maximum.at(
        max_passage_counts, text_idx, prefix_sums[passage_ends] - prefix_sums[:-1]
    )
    return expected_counts, np.log1p(
        np.stack([expected_counts, max_passage_counts], axis=1)
    )


def _spans(words: arrays.WordSpans, marginals: np.ndarray) -> pa.Array:
    toxic_idx = np.flatnonzero(marginals >= 0.5)
    text_idx = np.searchsorted(words.bounds, toxic_idx, "right") - 1
    run_bounds = arrays.find_run_bounds(text_idx, toxic_idx - np.arange(len(toxic_idx)))
    first_idx = run_bounds[:-1]
    last_idx = run_bounds[1:] - 1
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.text_bounds[text_idx[first_idx]])
    spans = arrays.to_struct_array(
        start=to_code_point_offsets(words.starts[toxic_idx[first_idx]]) - text_starts,
        end=to_code_point_offsets(words.ends[toxic_idx[last_idx]]) - text_starts,
        probability=np.maximum.reduceat(marginals[toxic_idx], first_idx).round(6),
    )
    return arrays.to_list_array(
        spans, np.searchsorted(text_idx[first_idx], np.arange(len(words.bounds)))
    )
