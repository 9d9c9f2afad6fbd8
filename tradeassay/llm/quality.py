"""Quality classifier: a conditional random field (CRF) labels each document line good or bad."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeassay.llm import arrays
from tradeassay.llm.columns import with_struct_fields
from tradeassay.llm.crf import ChainParams, FeatureMap, fit_chain, has_previous
from tradeassay.llm.labelled import SampleLimits, collect_labelled_sample
from tradeassay.llm.tasks import blocks, apply_in_blocks

THRESHOLD = 0.3

# Character classes whose fraction of a line is a feature. All other bytes form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>=_~^/\\{}[]",
)
_UPPER = _CHAR_CLASSES.index(string.ascii_uppercase)
_PERIOD = _CHAR_CLASSES.index(".")
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3
_RESULT_SCHEMA = (
    "score double, predicted int, line_quality array<struct<line: long, good: double>>"
)


class LineBatch:
    """The non-blank lines of a block of texts. The lines of text ``t`` start at ``bounds[t]``.

    Each line has a ``number`` within its text (counting blank lines), a ``length`` in code points
    and a row of ``features``.
    """

    def __init__(self, texts: pa.Array):
        words = arrays.WordSpans(texts)
        newlines = np.flatnonzero(words.data == ord("\n"))
        doc_indices = arrays.segment_indices(words.bounds)
        line_indices = np.searchsorted(newlines, words.starts)
        line_bounds = arrays.find_run_bounds(doc_indices, line_indices)
        first_words = line_bounds[:-1]
        n_words = np.diff(line_bounds)
        starts = words.starts[first_words]
        ends = words.ends[line_bounds[1:] - 1]
        doc_indices = doc_indices[first_words]
        byte_offsets = np.stack([starts, ends], axis=1).ravel()

        def count_bytes_per_line(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.append(mask, False), byte_offsets, dtype=np.int32
            )[::2]

        def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, first_words, dtype=np.int64) / n_words

        char_classes = _BYTE_TO_CHAR_CLASS.take(words.data)
        n_bytes = ends - starts
        columns = [
            np.sqrt(count_bytes_per_line(char_classes == i) / n_bytes)
            for i in range(len(_CHAR_CLASSES) + 1)
        ]
        columns += [
            np.log(n_words) / 4,
            np.log(n_bytes / n_words) / 2,
            compute_word_fraction(words.ends - words.starts <= _SHORT_WORD_BYTES),
            compute_word_fraction(
                _is_repeated(words.hashes(), arrays.segment_indices(line_bounds))
            ),
            _is_repeated(arrays.hash_spans(words.data, starts, ends), doc_indices),
            char_classes[starts] == _UPPER,
            char_classes[ends - 1] == _PERIOD,
        ]
        self.features = np.stack(columns, axis=1)
        self.bounds = np.searchsorted(first_words, words.bounds)
        self.number = (
            line_indices[first_words]
            - np.searchsorted(newlines, words.text_bounds)[doc_indices]
        )
        self.length = count_bytes_per_line(words.data & 0xC0 != 0x80)


@dataclass(frozen=True)
class QualityModel:
    """CRF transition parameters, and weights for the features of a line and its neighbours."""

    chain: ChainParams
    weights: np.ndarray

    def judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return document scores, predictions and line marginals for a block of texts."""
        lines = LineBatch(texts)
        emissions = _with_neighbour_features(lines.features, lines.bounds).scores(
            self.weights
        )
        p_good = self.chain.marginals(emissions, lines.bounds)
        doc_indices = arrays.segment_indices(lines.bounds)
        doc_lengths = np.maximum(np.bincount(doc_indices, lines.length, len(texts)), 1)
        score = (
            np.bincount(doc_indices, p_good * lines.length, len(texts)) / doc_lengths
        ).round(9)
        marginals = arrays.to_struct_array(line=lines.number, good=p_good.round(6))
        return arrays.to_struct_array(
            score=score,
            predicted=(score >= threshold).astype(np.int32),
            line_quality=arrays.to_list_array(marginals, lines.bounds),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on the documents listed in ``labels``, sampled down to ``limits``.

    Lines inherit their document's label. Documents are concatenated in pairs; otherwise the CRF
    would learn that labels never change. With no training data, every line is more likely good.
    """
    texts, targets = collect_labelled_sample(
        docs, labels, label_col, limits, share_of_ones=0.7
    )
    batches = [LineBatch(texts[block]) for block in (slice(0, 0), *blocks(texts))]
    n_lines = np.concatenate([np.diff(batch.bounds) for batch in batches])
    pair_bounds = np.append(arrays.lengths_to_bounds(n_lines)[::2], n_lines.sum())
    features = _with_neighbour_features(
        np.concatenate([batch.features for batch in batches]), pair_bounds
    )
    return QualityModel(
        *fit_chain(features, np.repeat(targets, n_lines), pair_bounds, 0.3, 1.0, 150)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the expected fraction of the text in good lines, and ``predicted``.

    ``line_quality`` holds each non-blank line's zero-based number and probability of being good.
    Scoring uses only the full ``text``, so duplicate rows get the same score. Null or empty text
    scores 0. A score at or above ``threshold`` is predicted good.
    """
    predictions = apply_in_blocks(
        lambda texts: model.judge(texts, threshold), _RESULT_SCHEMA, "text"
    )
    return with_struct_fields(docs, predictions)


def _with_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> FeatureMap:
    """Append the previous and next lines' features, padding with the line's own at chain ends."""
    has_prev = has_previous(bounds)
    indices = np.arange(len(features))
    return FeatureMap.dense(
        np.hstack(
            [
                features,
                features[indices - has_prev],
                features[indices + np.roll(has_prev, -1)],
            ]
        )
    )


def _is_repeated(hashes: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    keys = arrays.combine_hashes(segment_ids.astype(np.uint64), hashes)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
