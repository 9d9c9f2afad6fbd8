"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All but the
last return documents, and stages that modify the text recompute ``n_chars``. The first stage
filters out null and empty texts, but later stages also handle them: they are classified as
non-toxic, form a single duplicate group, have no words removed and are packed as just the EOS
token. Deduplication keeps one copy of identical rows. Extra columns pass through unchanged
regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeassay.llm import line_rules, packing, simhash, substrings, toxicity
from tradeassay.llm.columns import pack_input_columns, restore_input_columns
from tradeassay.llm.queries import TOKENIZER_FILE, read_table, read_training_labels
from tradeassay.llm.tokens import get_vocabulary_path
from tradeassay.operators.staging import materialize, scratch_scope
from tradeassay.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate and drop short, repetitive or mostly boilerplate documents."""
    evaluated_df = line_rules.apply_quality_rules(
        _isolate_columns(docs, "doc_id", "text", "source")
    )
    return _restore_with_updated_text(evaluated_df.filter("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_df = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(training_df, read_training_labels(spark, sf_dir))
    return restore_input_columns(
        toxicity.score_toxicity(_isolate_columns(docs, "text"), model).filter(
            "predicted = 0"
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. Documents left empty are retained."""
    return _restore_with_updated_text(
        substrings.remove_repeated_passages(_isolate_columns(docs, "doc_id", "text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token IDs to a sequence and offset."""
    return packing.pack_documents(docs, get_vocabulary_path(TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        packing.assemble_sequences(run(spark, args.input)).write.parquet(args.output)


def _isolate_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Expose only the required columns so an operator's outputs cannot overwrite the others."""
    return pack_input_columns(docs, **{name: F.col(name) for name in required_columns})


def _restore_with_updated_text(df: DataFrame) -> DataFrame:
    return restore_input_columns(
        df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


if __name__ == "__main__":
    main()
