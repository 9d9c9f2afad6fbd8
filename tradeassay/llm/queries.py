"""Queries that run the corpus operators on full tables, given a session and an input folder.

Large outputs, such as texts and token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeassay.llm import (
    bpe,
    language_model,
    line_rules,
    packing,
    quality,
    simhash,
    style_tree,
    substrings,
    toxicity,
)
from tradeassay.llm.columns import hex64, split_words
from tradeassay.llm.labelled import in_fold
from tradeassay.llm.tokens import ID_TYPE, get_vocabulary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The number of folds and the index of the held-out fold.
CLASSIFIER_HOLD_OUT = (5, 0)
LANGUAGE_MODEL_HOLD_OUT = (7, 2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table from an input folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the classifier labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").filter(~in_fold(*CLASSIFIER_HOLD_OUT))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after boilerplate removal."""
    evaluated_df = line_rules.apply_quality_rules(
        read_table(spark, folder, "documents")
    )
    return evaluated_df.select(
        "doc_id",
        *line_rules.MEASURES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.split_into_pieces(docs, get_vocabulary_path(TOKENIZER_FILE))
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(digests, docs.count())


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", hex64("fingerprint"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode_and_decode(docs, get_vocabulary_path(RANKS_FILE)).select(
        "doc_id",
        (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page, with site boilerplate removed."""
    extracted_df = style_tree.extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, folder))
    return _select_predictions(
        toxicity.score_toxicity(docs, model), "expected_toxic_words", "toxic_spans"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fraction of text in good lines and its number of bad lines."""
    docs = read_table(spark, folder, "documents")
    scored_df = quality.score_quality(
        docs, quality.fit_quality(docs, read_training_labels(spark, folder))
    )
    bad_lines = F.filter("line_quality", lambda line: line["good"] < 0.5)
    return _select_predictions(
        scored_df.withColumn("n_bad_lines", F.size(bad_lines)), "n_bad_lines"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated_df = substrings.remove_repeated_passages(docs)
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model of the corpus and with its unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _select_predictions(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    held_out = in_fold(*CLASSIFIER_HOLD_OUT).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted", *extra_cols)
