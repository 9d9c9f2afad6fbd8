"""Holdout fold assignment and size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.llm.columns import null_to_empty
from tradeassay.operators.staging import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total text bytes to collect for training."""

    documents: int = 3000
    text_bytes: int = 8 * 2**20


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    share_of_ones: float,
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their binary ``label_col`` values, sampled and sorted by id hash.

    Label 1 is allocated ``share_of_ones`` of each limit and label 0 the rest. Null labels and
    labels with no matching document are skipped. Duplicate ids count once, with label 1 if any of
    their labels is 1.
    """
    class_fractions = (1 - share_of_ones, share_of_ones)
    valid_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    negatives_df, positives_df = (
        valid_labels_df.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(int(fraction * limits.documents))
        for label, fraction in enumerate(class_fractions)
    )
    candidates_df = materialize(
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(negatives_df.union(positives_df)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    remaining_bytes = [fraction * limits.text_bytes for fraction in class_fractions]
    selected_hashes = []
    text_sizes = candidates_df.select("draw", "label", F.octet_length("text")).collect()
    for id_hash, label, n_bytes in sorted(text_sizes):
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
            selected_hashes.append(id_hash)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        candidates_df.join(F.broadcast(selected_df), "draw").toArrow().sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
