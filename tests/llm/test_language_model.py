"""Test Elias-Fano sequences, n-gram tries and model scores against reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import make_docs_df
from tests.support import rows_of
from tradeassay.llm.elias_fano import EliasFano
from tradeassay.llm.language_model import (
    LanguageModel,
    Smoothing,
    fit_language_model,
    score_texts,
)
from tradeassay.llm.mapped import mmap_arrays, save_arrays
from tradeassay.llm.ngram_trie import ID_BITS, ID_MASK, NgramTrie, pack_ngram_keys

NUMBERS = st.lists(
    st.integers(0, 50) | st.integers(0, 10**6) | st.integers(0, 2**62), max_size=700
)


def tokenize(text: str | None) -> list:
    return [*corpus.words(corpus.ascii_lower(text)), None]


def reference_scores(training_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    unigram_counts = Counter(
        token for _, text in training_rows for token in tokenize(text)
    )
    normalizer = unigram_counts.total() + len(unigram_counts) + 1
    ngram_counts = defaultdict(Counter)
    smoothing = Smoothing()

    def extract_ngrams(text: str | None):
        padded = [0, 0, *tokenize(text)]
        return [([(b,), (a, b)], c) for a, b, c in zip(padded, padded[1:], padded[2:])]

    for contexts, token in (
        ngram for _, text in training_rows for ngram in extract_ngrams(text)
    ):
        for context in contexts:
            ngram_counts[context][token] += 1
    results = []
    context_totals = Counter(
        {context: counts.total() for context, counts in ngram_counts.items()}
    )
    for doc_id, text in rows:
        base_score = score = 0.0
        for contexts, token in extract_ngrams(text):
            prob = (unigram_counts[token] + 1) / normalizer
            base_score += math.log10(prob)
            for context in contexts:
                counts = ngram_counts[context]
                backoff_mass = smoothing.concentration + smoothing.discount * len(
                    counts
                )
                discounted_count = max(counts[token] - smoothing.discount, 0)
                prob = (discounted_count + backoff_mass * prob) / (
                    context_totals[context] + smoothing.concentration
                )
            score += math.log10(prob)
        n_in_vocab = sum(token in unigram_counts for token in tokenize(text))
        results.append((doc_id, len(tokenize(text)), n_in_vocab, base_score, score))
    return corpus.sort_rows(results)


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text with few likely successors per word, where one word is a third of all tokens."""
    word_ids = [rng.randrange(40)]
    while len(word_ids) < n_words:
        word_ids.append(
            rng.choice([0, (word_ids[-1] * 7 + 1) % 40, (sum(word_ids[-2:]) + 3) % 40])
        )
    return " ".join(f"W{word_id}é" for word_id in word_ids)


@settings(deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_random_access_and_successor_lookup(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano.of(values)
    assert encoded.at(np.arange(len(values))[::-1]).tolist() == values[::-1].tolist()
    indices, is_exact_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_size_is_near_theoretical_bound():
    values = np.sort(np.random.default_rng(19).integers(2**27, size=2**17))
    encoded = EliasFano.of(values)
    assert 8 * sum(array.nbytes for array in encoded) / len(values) < 2 + 10 + 0.5
    assert encoded.at(np.array([99_999, 5])).tolist() == values[[99_999, 5]].tolist()
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.of(values[::-1])


def test_memory_mapped_trie_finds_only_stored_ngrams(tmp_path):
    rng = np.random.default_rng(20)
    keys, query_keys = (
        pack_ngram_keys(*rng.choice([*range(25), ID_MASK], (3, n))) for n in (900, 9000)
    )
    keys = np.unique(keys)
    contexts = np.unique(keys >> ID_BITS)
    log_probs, backoffs = (
        -8 * rng.random(len(key_array)) for key_array in (keys, contexts)
    )
    save_arrays(
        str(tmp_path / "trie"), NgramTrie.of(keys, backoffs, log_probs).to_arrays()
    )
    arrays = mmap_arrays(str(tmp_path / "trie"))
    assert not any(array.flags.owndata for array in arrays.values())

    log_prob_by_key = dict(zip(keys, log_probs))
    backoff_by_context = dict(zip(contexts, backoffs))
    expected = [
        (log_prob_by_key.get(key, np.nan), backoff_by_context.get(key >> ID_BITS, 0))
        for key in query_keys
    ]
    actual = np.column_stack(NgramTrie.from_arrays(arrays).find(query_keys))
    np.testing.assert_allclose(actual, expected, atol=8 / 255)


@pytest.mark.parametrize("shard_text_bytes", [10**9, 5000])
def test_scores_match_reference_for_any_shard_count(spark, shard_text_bytes):
    rng = random.Random(21)
    rows = list(
        enumerate(
            [
                *(generate_markov_text(rng, rng.randrange(1, 90)) for _ in range(150)),
                *corpus.EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [rows[1], rows[3], (None, rows[1][1]), (None, None)]
    rows += [(1, rows[2][1]), (1, None), (0, rows[1][1])]
    training_rows = [row for row in rows if (row[0] or 0) % 3]
    model = fit_language_model(
        make_docs_df(spark, training_rows), shard_text_bytes=shard_text_bytes
    )
    assert model.n_tokens == sum(len(tokenize(text)) for _, text in training_rows)
    assert (model.n_shards > 10) == (shard_text_bytes == 5000)

    scored_df = score_texts(
        corpus.with_conflicting_columns(make_docs_df(spark, rows)), model
    )
    for actual, expected in zip(
        rows_of(scored_df), reference_scores(training_rows, rows), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=1e-9
        )
        assert actual[4] == pytest.approx(expected[4], abs=0.012 * expected[1])


def test_saved_model_scores_unseen_text_higher_than_shuffled_text(
    spark, tmp_path, tiny_limits
):
    rng = random.Random(22)
    model_dir = str(tmp_path / "a model")
    training_df = make_docs_df(
        spark, ((n, generate_markov_text(rng, 100)) for n in range(100))
    )
    model = LanguageModel(fit_language_model(training_df, model_dir).folder)
    original_text = generate_markov_text(rng, 300)
    shuffled_text = " ".join(rng.sample(original_text.split(), 300))
    scored_df = score_texts(
        make_docs_df(spark, enumerate([original_text, shuffled_text])), model
    )
    (_, base_score, score), (_, shuffled_base_score, shuffled_score) = rows_of(
        scored_df, "doc_id", "base_score", "score"
    )
    assert score > base_score == shuffled_base_score > shuffled_score
    with pytest.raises(FileExistsError):
        fit_language_model(training_df, model_dir)


def test_small_model_scores_large_corpus(spark):
    rng = random.Random(26)
    rows = list(enumerate(generate_markov_text(rng, 20_000) for _ in range(9)))
    model = fit_language_model(make_docs_df(spark, [(0, rows[0][1][:900])]))
    actual = rows_of(score_texts(make_docs_df(spark, rows), model).drop("perplexity"))
    expected = reference_scores([(0, rows[0][1][:900])], rows)
    assert model.n_shards == 1 and actual == [
        pytest.approx(row, rel=1e-3) for row in expected
    ]


def test_model_trained_on_empty_input_has_empty_vocabulary(spark):
    model = fit_language_model(make_docs_df(spark, []))
    assert score_texts(make_docs_df(spark, []), model).isEmpty()
    assert rows_of(score_texts(make_docs_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
