"""End-to-end tests of the corpus pipeline on synthetic documents with known defects."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import make_docs_df, generate_text, generate_sentence
from tests.llm.test_classifiers import generate_toxic_text, make_labels_df
from tests.llm.test_packing import reference_pieces
from tests.support import rows_of
from tradeassay.llm import queries
from tradeassay.operators.staging import materialize


def write_input_folder(spark, path, rows, labels) -> str:
    docs_df = make_docs_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus.with_conflicting_columns(docs_df).withColumn(
        "kept", F.lit("mine")
    ).write.parquet(f"{path}/documents.parquet")
    make_labels_df(spark, labels).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(23)
    clean = {n: generate_text(rng) for n in range(80)}
    toxic = {n: generate_toxic_text(rng) for n in range(80, 110)}
    footer = generate_sentence(rng, 8)
    unique_text = generate_text(rng)
    rows = [(n, f"{text}\n{footer}") for n, text in (clean | toxic).items()]
    rows += [
        rows[1],
        (200, None),
        (201, "too short"),
        (202, clean[0]),
        (203, f"{clean[2]}\n{unique_text}"),
    ]
    folder = write_input_folder(
        spark, tmp_path, rows, [(n, int(n in toxic), 1) for n in range(105)]
    )

    expected = sorted([*(clean | toxic).items(), (1, clean[1]), *rows[-2:]])
    expected_by_stage = [
        expected,
        expected := [row for row in expected if row[0] not in toxic],
    ]
    expected_by_stage += [
        [*clean.items(), rows[-1]],
        [*clean.items(), (203, unique_text)],
    ]
    docs_df = input_df = queries.read_table(spark, folder, "documents")
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert rows_of(docs_df, "doc_id", "text", "n_chars", "kept") == [
            (*row, len(row[1]), "mine") for row in expected_rows
        ]
    corpus.assert_conflicting_columns_preserved(docs_df)
    packed = rows_of(corpus_pipeline.run(spark, folder))
    assert [piece[:5] for piece in packed] == reference_pieces(
        expected_by_stage[-1], 1024
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus_pipeline.main(
        [write_input_folder(spark, tmp_path, [], []), f"{tmp_path}/sequences"]
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert "token_ids" in sequences_df.columns and sequences_df.isEmpty()
