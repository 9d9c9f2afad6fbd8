"""Test the CRF against brute force, and both classifiers on held-out synthetic documents."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import make_docs_df, generate_text, generate_sentence
from tests.support import rows_of
from tradeassay.llm.crf import ChainParams, FeatureMap, fit_chain, has_previous
from tradeassay.llm.labelled import SampleLimits, collect_labelled_sample
from tradeassay.llm.quality import fit_quality, score_quality
from tradeassay.llm.toxicity import fit_toxicity, score_toxicity

# Synthetic insults.
INSULTS = ["grobnik", "snarfel", "fłumpa", "fłumpo"]


def generate_toxic_text(rng: random.Random) -> str:
    words = generate_text(rng).split(" ")
    for insult in rng.choices(INSULTS, k=rng.randint(2, 5)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def corrupt_text(rng: random.Random, text: str) -> str:
    return rng.choice(
        [
            text.replace(" ", "$$$ "),
            text.replace(" ", " | "),
            text.upper().replace(" ", "!! "),
        ]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int, quality int")


def compute_path_weights(
    chain: ChainParams, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    paths = np.array(list(product((0, 1), repeat=len(scores))), int)
    transition_scores = np.array([[0, chain.enter], [chain.leave, chain.stay]])[
        paths[:, :-1], paths[:, 1:]
    ]
    return paths, np.exp(paths @ (scores + chain.bias) + transition_scores.sum(axis=1))


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents, training labels (``doc_id < 200``) and held-out labels."""
    rng, rows, labels = random.Random(12), [], []
    for doc_id in range(300):
        is_toxic = int(doc_id % 4 == 0)
        is_high_quality = int(doc_id % 5 != 0)
        text = generate_toxic_text(rng) if is_toxic else generate_text(rng)
        rows.append((doc_id, text if is_high_quality else corrupt_text(rng, text)))
        labels.append((doc_id, is_toxic, is_high_quality))
    return make_docs_df(spark, rows), make_labels_df(spark, labels[:200]), labels[200:]


@pytest.fixture(scope="module")
def toxicity_model(examples):
    return fit_toxicity(*examples[:2])


@pytest.fixture(scope="module")
def quality_model(examples):
    return fit_quality(*examples[:2])


@pytest.mark.parametrize("seed", range(5))
def test_forward_backward_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = np.cumsum([0, *rng.integers(0, 8, size=9)])
    chain = ChainParams(*rng.normal(0, 2, 4))
    scores = rng.normal(0, 3, bounds[-1])
    unary_marginals, pairwise_marginals, log_partition = chain.forward_backward(
        scores, has_previous(bounds)
    )
    for start, end in zip(bounds, bounds[1:]):
        paths, weights = compute_path_weights(chain, scores[start:end])
        path_probs = weights / weights.sum()
        assert unary_marginals[start:end] == pytest.approx(path_probs @ paths)
        assert pairwise_marginals[start + 1 : end] == pytest.approx(
            path_probs @ (paths[:, 1:] * paths[:, :-1])
        )
        log_partition -= np.log(weights.sum())
    assert log_partition == pytest.approx(0, abs=1e-9)


def test_marginals_are_stable_for_long_chains_with_extreme_scores():
    scores = np.repeat([900.0, -900.0], 100_000)
    marginals = ChainParams(stay=30).marginals(scores, np.array([0, len(scores)]))
    assert ((marginals > 0.5) == (scores > 0)).all()


def test_fit_chain_learns_label_transitions():
    rng = np.random.default_rng(13)
    labels = np.repeat(rng.integers(2, size=400), 10)
    features = FeatureMap.dense(rng.normal(labels, 1.0)[:, None])
    bounds = np.arange(0, 4001, 100)
    chain, weights = fit_chain(features, labels, bounds, penalty=0.1)
    predicted = chain.marginals(features.scores(weights), bounds) > 0.5
    # The noisy feature alone gives a baseline accuracy of 69%.
    assert (predicted == labels).mean() > 0.85


def test_sample_respects_limits_and_skips_invalid_labels(spark):
    docs_df = make_docs_df(
        spark, [*((n, "x" * 10) for n in range(100)), (7, "x" * 10), (100, None)]
    )
    edge_case_labels_df = make_labels_df(
        spark,
        [(7, 0, 0), (7, 1, 0), (8, None, 0), (None, 1, 0), (100, 0, 0), (999, 1, 0)],
    )
    texts, sampled_labels = collect_labelled_sample(
        docs_df, edge_case_labels_df, "toxic", SampleLimits(), 0.5
    )
    assert sorted(zip(texts.to_pylist(), sampled_labels)) == [("", 0), ("x" * 10, 1)]

    labels_df = make_labels_df(spark, [(n, n % 2, 0) for n in range(100)])
    for limits in SampleLimits(documents=8), SampleLimits(text_bytes=80):
        _, sampled_labels = collect_labelled_sample(
            docs_df, labels_df, "toxic", limits, 0.25
        )
        assert np.bincount(sampled_labels).tolist() == [6, 2]


def test_classifies_held_out_documents_correctly(
    examples, toxicity_model, quality_model
):
    held_out_df = examples[0].filter("doc_id >= 200")
    labels = examples[2]
    toxicity_df = score_toxicity(held_out_df, toxicity_model)
    quality_df = score_quality(held_out_df, quality_model)
    assert rows_of(toxicity_df, "doc_id", "predicted") == [row[:2] for row in labels]
    assert rows_of(quality_df, "doc_id", "predicted") == [row[::2] for row in labels]


def test_toxic_spans_use_code_point_offsets_without_truncation(spark, toxicity_model):
    text = (
        f"İ🚢 {generate_text(random.Random(14), 3000)} (GROBNIK snarfel), kalo fłumpa"
    )
    scored_df = score_toxicity(
        make_docs_df(spark, [(0, "é grobnik"), (1, text)]).coalesce(1), toxicity_model
    )
    (_, short_doc_spans), (_, long_doc_spans) = rows_of(
        scored_df, "doc_id", "toxic_spans"
    )
    assert scored_df.filter("doc_id = 1").head().predicted == 1
    assert [(span.start, span.end) for span in short_doc_spans] == [(2, 9)]
    assert [text[span.start : span.end] for span in long_doc_spans] == [
        "GROBNIK snarfel",
        "fłumpa",
    ]


def test_quality_score_is_length_weighted_mean_of_line_marginals(spark, quality_model):
    rng = random.Random(15)
    lines = [generate_sentence(rng, 20) for _ in range(8)]
    lines[4:] = ["", *(line.replace(" ", "$$$ ") for line in lines[5:])]
    (row,) = score_quality(
        make_docs_df(spark, [(0, "\n".join(lines))]), quality_model
    ).collect()
    line_probs = dict(row.line_quality)
    assert {line_index: prob > 0.5 for line_index, prob in line_probs.items()} == {
        n: n < 4 for n in range(8) if n != 4
    }
    weighted_sum = sum(
        prob * len(lines[line_index]) for line_index, prob in line_probs.items()
    )
    assert row.score == pytest.approx(weighted_sum / sum(map(len, lines)), abs=1e-5)


@pytest.mark.parametrize(
    "score, model",
    [(score_toxicity, "toxicity_model"), (score_quality, "quality_model")],
)
def test_scoring_handles_edge_case_rows_and_empty_input(spark, request, score, model):
    rows = corpus.make_edge_case_rows()
    model = request.getfixturevalue(model)
    scored_df = score(corpus.with_conflicting_columns(make_docs_df(spark, rows)), model)
    actual = rows_of(scored_df, "text", "score", "predicted")
    assert len(actual) == len(rows) == len(set(actual)) + 1
    assert all(0 <= value <= 1 for _, value, _ in actual)
    assert actual[0][1:] == actual[1][1:] and actual[0][2] == 0
    corpus.assert_conflicting_columns_preserved(scored_df)
    assert score(make_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0, 1)], [(1, 1, 1), (0, 0, 1)]])
def test_defaults_to_non_toxic_and_high_quality_without_usable_training_data(
    spark, labels
):
    docs_df = make_docs_df(
        spark,
        [
            (0, generate_text(random.Random(16))),
            (1, None),
            (2, generate_text(random.Random(17), 900)),
        ],
    )
    labels = make_labels_df(spark, labels)
    non_empty_df = docs_df.filter("doc_id != 1")
    assert (
        rows_of(
            score_toxicity(non_empty_df, fit_toxicity(docs_df, labels)), "predicted"
        )
        == [(0,)] * 2
    )
    assert (
        rows_of(score_quality(non_empty_df, fit_quality(docs_df, labels)), "predicted")
        == [(1,)] * 2
    )
