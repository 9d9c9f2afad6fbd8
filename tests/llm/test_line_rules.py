"""Test text metrics against brute force, and boilerplate removal on synthetic hosts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm import corpus
from tests.llm.corpus import make_docs_df, generate_text, generate_sentence, words
from tests.support import get_physical_plan, rows_of
from tradeassay.llm.line_rules import MEASURES, QualityThresholds, apply_quality_rules


def reference_text_metrics(text: str | None) -> tuple:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(2)
    rows = corpus.make_edge_case_rows(
        "".join(rng.choices("aab  \n", k=size)) for size in range(0, 400, 7)
    )
    evaluated_df = apply_quality_rules(
        corpus.with_conflicting_columns(make_docs_df(spark, rows))
    )
    expected = corpus.sort_rows(
        (doc_id, *reference_text_metrics(text), text) for doc_id, text in rows
    )
    lenient_df = apply_quality_rules(
        make_docs_df(spark, rows), QualityThresholds(max_line_documents=1000)
    )
    assert rows_of(lenient_df, "doc_id", *MEASURES, "base_failed", "text") == expected
    assert evaluated_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()
    corpus.assert_conflicting_columns_preserved(evaluated_df)
    assert "Python" not in get_physical_plan(
        evaluated_df
    ) and "Arrow" not in get_physical_plan(evaluated_df)


def test_base_thresholds_are_exclusive(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["echo"] * n_repeated])

    rows = enumerate(
        [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
    )
    evaluated_df = apply_quality_rules(make_docs_df(spark, rows))
    assert rows_of(evaluated_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(
    spark, any_limits
):
    rng = random.Random(3)
    boilerplate = generate_sentence(rng, 70)
    line_at_threshold = generate_sentence(rng, 9)
    bodies = [generate_text(rng) for _ in range(8)]
    bodies[:5] = [
        f"{body}\n{line_at_threshold}\n{line_at_threshold}" for body in bodies[:5]
    ]
    footers = [f"{' ' * n}Page\t{n}{n}  of OUR site\r" for n in range(8)]
    rows = [(n, f"{footers[n]}\n{bodies[n]}\n{boilerplate}", None) for n in range(8)]
    rows += [
        (8, f"{boilerplate}\nJust three words", None),
        (9, f"{boilerplate}\n{footers[0]}", "elsewhere"),
    ]
    evaluated_df = apply_quality_rules(make_docs_df(spark, rows))
    assert rows_of(
        evaluated_df, "doc_id", "text", "n_removed_lines", "base_failed", "kept"
    ) == [
        *((n, bodies[n], 2, False, True) for n in range(8)),
        (8, "Just three words", 1, False, False),
        (9, rows[9][1], 0, False, True),
    ]


def test_duplicates_count_once_and_threshold_scales_with_host_size(spark):
    rng = random.Random(4)
    duplicate_text = generate_text(rng)
    rare_line = generate_sentence(rng, 8)
    texts = [duplicate_text] * 40 + [
        f"{generate_text(rng)}\n{rare_line}" for _ in range(7)
    ]
    texts += [generate_text(rng) for _ in range(70)]
    docs_df = make_docs_df(spark, enumerate(texts))
    for max_share, expected_removed in ((0.1, 0), (0.05, 7)):
        evaluated_df = apply_quality_rules(
            docs_df, QualityThresholds(max_line_share=max_share)
        )
        n_removed, all_kept = evaluated_df.selectExpr(
            "sum(n_removed_lines)", "every(kept)"
        ).head()
        assert n_removed == expected_removed and all_kept


def test_boilerplate_removal_is_consistent_across_host_sizes(spark, any_limits):
    # The texts and boilerplate line are synthetic.
    rng = random.Random(27)
    boilerplate = generate_sentence(rng, 8)
    line_at_threshold = generate_sentence(rng, 9)
    bodies = [
        generate_text(rng, 2) + f"\n{line_at_threshold}" * (n < 5) for n in range(700)
    ]
    rows = [
        (n, body + f"\n{boilerplate}" * 2 * (n < 6), "large")
        for n, body in enumerate(bodies)
    ]
    rows += [(700 + n, rows[n][1], "small") for n in range(6)]
    rows += [(706, rows[0][1], "other"), *[(707, rows[0][1], "large")] * 30]
    evaluated_df = apply_quality_rules(make_docs_df(spark, rows))
    assert rows_of(evaluated_df, "doc_id", "text", "n_removed_lines") == [
        *((n, body, 2 * (n < 6)) for n, body in enumerate(bodies)),
        *((700 + n, bodies[n], 2) for n in range(6)),
        (706, rows[0][1], 0),
        *[(707, bodies[0], 2)] * 30,
    ]


def test_handles_empty_input_and_rejects_negative_max_line_share(spark):
    assert apply_quality_rules(make_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_line_share"):
        apply_quality_rules(
            make_docs_df(spark, []), QualityThresholds(max_line_share=-0.01)
        )
