"""Test the built-in queries on sample tables against brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from html import unescape

import pytest

from tests.llm.test_bpe import encoding, ranks_of
from tests.llm.test_language_model import reference_scores, tokenize
from tests.llm.test_line_rules import reference_text_metrics
from tests.llm.test_packing import reference_pieces
from tests.llm.test_simhash import fingerprint, reference_groups
from tests.llm.test_substrings import reference_deduplicate
from tests.support import rows_of
from tradeassay.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def rows(spark, folder):
    return rows_of(queries.read_table(spark, folder, "documents"), "doc_id", "text")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_quality_rule_verdicts_match_per_document_reference(spark, folder, rows):
    expected = [(doc_id, *reference_text_metrics(text)) for doc_id, text in rows]
    actual = rows_of(queries.quality_rule_verdicts(spark, folder))
    assert [row[:8] for row in actual] == [(*row, not row[-1]) for row in expected]


def test_packed_pieces_include_token_id_checksums(spark, folder, rows):
    actual = rows_of(queries.packed_pieces(spark, folder))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 1024)
    ]
    assert [piece[:5] for piece in actual] == expected
    assert (
        len({piece[5] for piece in actual})
        < 1.005 * sum(piece[3] for piece in actual) / 1024
    )


def test_simhash_groups_include_hex_fingerprints(spark, folder, rows):
    groups = reference_groups([(doc_id, fingerprint(text)) for doc_id, text in rows], 2)
    expected = [
        (doc_id, f"{bits % 2**64:016x}", group) for doc_id, bits, group in groups
    ]
    assert rows_of(queries.simhash_groups(spark, folder)) == expected


def test_bpe_round_trip_returns_token_id_and_text_digests(spark, folder, rows):
    encode = encoding(ranks_of(queries.RANKS_FILE))
    assert rows_of(queries.bpe_round_trip(spark, folder)) == [
        (
            doc_id,
            len(encode(text)) // 4,
            sha256(encode(text)),
            sha256((text or "").encode()),
        )
        for doc_id, text in rows
    ]


def test_passage_removal_returns_digest_of_retained_words(spark, folder, rows):
    expected = [
        (*row[:3], sha256(" ".join(row[3]).encode()))
        for row in reference_deduplicate(rows, 13)
    ]
    assert rows_of(queries.repeated_passage_removal(spark, folder)) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_fold(
    spark, folder, rows
):
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows]
    train_rows = [row for row, is_held_out in zip(rows, held_out) if not is_held_out]
    scores = queries.language_model_scores(spark, folder).orderBy("doc_id").toPandas()
    actual = scores[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(
        index=False
    )
    assert list(actual) == [
        pytest.approx(row[:4], 1e-9) for row in reference_scores(train_rows, rows)
    ]
    assert list(scores.held_out) == held_out
    assert set(scores.train_tokens) == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    assert scores.score[held_out].sum() > scores.base_score[held_out].sum()


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.98),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, data_root, query, label, least):
    folder = data_root / "sf0.1"
    labels_df = queries.read_table(spark, folder, "labels")
    scores = query(spark, folder).join(labels_df, "doc_id").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == scores[label])[scores.held_out].mean() >= least


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, data_root, tmp_path, query
):
    folder = data_root / "sf0.001"
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    flipped_label_exprs = [
        f"if(crc32(string(doc_id)) % 5 = 0, 1 - {n}, {n}) AS {n}"
        for n in ("toxic", "quality")
    ]
    labels_df.selectExpr("doc_id", *flipped_label_exprs).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows_of(query(spark, tmp_path)) == rows_of(query(spark, folder))


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    for folder in data_root / "sf0.01", data_root / "sf0.1":
        pages = rows_of(queries.read_table(spark, folder, "pages"), "page_id", "html")
        actual = rows_of(queries.page_main_texts(spark, folder), "page_id", "text")
        assert actual == [
            (page_id, extract_article_text(html)) for page_id, html in pages
        ]
