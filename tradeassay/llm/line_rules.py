"""Quality rules that remove per-host boilerplate lines and flag low-quality documents.

All rules are native DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.llm.columns import (
    WORD_PATTERN,
    pack_input_columns,
    input_split_salt,
    let,
    evaluate_once,
    null_to_empty,
    restore_input_columns,
    split_words,
)
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection."""

    # Remove lines that occur in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 5
    # Optionally exempt lines that occur in at most this fraction of a host's documents.
    max_line_share: float = 0.0
    # Reject documents whose original text is shorter or more repetitive than these limits.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Reject documents that line removal leaves below this word count or fraction of their words.
    min_words_left: int = 25
    min_share_left: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag documents that pass the rules as ``kept``.

    Adds ``MEASURES`` and ``base_failed``, computed on the original text, as well as
    ``n_removed_lines`` and ``n_words_left``. Lines are normalised for comparison by lowercasing,
    collapsing whitespace and replacing every number with 0.

    All rows are returned. A null text is treated as empty, fails the rules and stays null. Rows
    with a null host are grouped as one host. Duplicate rows and identical texts count as one
    document and get the same result, so repeated crawls of a page do not turn its lines into
    boilerplate. Texts are not truncated.
    """
    df = pack_input_columns(
        docs,
        text=F.col("text"),
        host=F.xxhash64(host_col),
        document=F.xxhash64(null_to_empty("text")),
        spread=F.xxhash64("doc_id"),
    )
    boilerplate_lookup = Lookup.staged(
        find_boilerplate_lines(df, thresholds), ["host", "document"]
    )
    result_struct = F.struct(
        compute_text_metrics(F.col("text")).alias("before"),
        _remove_lines(F.col("text"), F.col("line_hashes")).alias("after"),
    )
    df = boilerplate_lookup.attach(df, spread_by="spread")
    evaluated_df = df.select(
        "carried", evaluate_once(result_struct).alias("both")
    ).select("carried", "both.*")
    n_words = F.col("before.n_words")
    n_repeats = F.col("before.n_repeat_words")
    n_words_left = n_words - F.col("after.n_removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeats > thresholds.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < thresholds.min_words_left) | (
        n_words_left < thresholds.min_share_left * n_words
    )
    return restore_input_columns(
        evaluated_df,
        text=F.col("after.text"),
        **{name: F.col("before")[name] for name in MEASURES},
        base_failed=base_failed,
        kept=~base_failed & ~((n_words_left < n_words) & too_few_words_left),
        n_removed_lines=F.col("after.n_removed_lines"),
        n_words_left=n_words_left,
    )


def find_boilerplate_lines(df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return ``line_hashes`` for each ``host`` and ``document`` with lines above the thresholds.

    Each array holds only that document's boilerplate lines, so there is no limit on the number per
    host. Lines are deduplicated per document before counting and joined back with a ``Lookup``,
    which avoids skew from hot hosts or hot lines.
    """
    if thresholds.max_line_share < 0:
        raise ValueError("max_line_share must not be negative")
    hashes = F.array_distinct(F.transform(_non_blank_lines(F.col("text")), _line_hash))
    hashed_df = materialize(df.select("host", "document", hashes.alias("lines")))
    lines_df = hashed_df.select("host", "document", F.explode("lines").alias("line"))
    boilerplate_df = (
        lines_df.groupBy("host", "line")
        .agg(F.count_distinct("document").alias("n_documents"))
        .filter(F.col("n_documents") > thresholds.max_line_documents)
    )
    if thresholds.max_line_share:
        host_counts_df = hashed_df.groupBy("host").agg(
            F.count_distinct("document").alias("n_on_host")
        )
        boilerplate_df = (
            Lookup.staged(host_counts_df, ["host"])
            .attach(materialize(boilerplate_df), "inner", spread_by="line")
            .filter(
                F.col("n_documents") > thresholds.max_line_share * F.col("n_on_host")
            )
        )
    salted_df = lines_df.withColumn(
        "spread", F.xxhash64("document", input_split_salt())
    )
    return (
        Lookup.staged(boilerplate_df.select("host", "line"), ["host", "line"])
        .attach(salted_df, "inner", spread_by="spread")
        .groupBy("host", "document")
        .agg(F.collect_set("line").alias("line_hashes"))
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the metrics listed in ``MEASURES``.

    These count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by a repeated trigram.
    """

    def build_metrics(words: Column) -> Column:
        metrics = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(null_to_empty(text), F.lit(SYMBOL_PATTERN)),
            let(
                _non_blank_lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        )
        return F.struct(
            *(
                metric.cast("long").alias(name)
                for metric, name in zip(metrics, MEASURES)
            )
        )

    return let(split_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram's hash and position are packed into one long. Sorting these finds the few
    candidates that need an exact string comparison.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + k) for k in range(REPEAT_WINDOW)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("first")
        )

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_to_duplicates(keys, lambda key: F.shiftright(key, 32))
    repeated_ngrams = _filter_to_duplicates(
        F.transform(candidates, decode_key), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        repeated_ngrams,
        lambda ngram: F.sequence(ngram["first"], ngram["first"] + REPEAT_WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_to_duplicates(items: Column, sort_prefix_fn) -> Column:
    def find_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                sort_prefix_fn(F.get(sorted_items, index + offset))
                for offset in (-1, 1)
            )
            return (sort_prefix_fn(item) == prev_key) | (
                sort_prefix_fn(item) == next_key
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), find_duplicates)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def _line_hash(line: Column) -> Column:
    collapsed = F.regexp_replace(line, r"\s(?:\s+|(?<! ))", " ")
    return F.xxhash64(F.trim(F.lower(F.regexp_replace(collapsed, "[0-9]+", "0"))))


def _remove_lines(text: Column, line_hashes: Column) -> Column:
    """Remove lines matching ``line_hashes`` and return the text with removed line and word counts.

    A null ``line_hashes`` array removes nothing.
    """

    def filter_lines(lines: Column) -> Column:
        def build_result(removed_lines: Column) -> Column:
            remaining_lines = let(
                F.array_distinct(removed_lines),
                lambda distinct_removed: F.filter(
                    lines, lambda line: ~F.array_contains(distinct_removed, line)
                ),
            )
            return F.struct(
                F.when(text.isNotNull(), F.array_join(remaining_lines, "\n")).alias(
                    "text"
                ),
                F.size(removed_lines).cast("long").alias("n_removed_lines"),
                F.size(split_words(F.array_join(removed_lines, " "))).alias(
                    "n_removed_words"
                ),
            )

        matched_lines = F.filter(
            lines, lambda line: F.array_contains(line_hashes, _line_hash(line))
        )
        return let(matched_lines, build_result)

    return let(F.split(null_to_empty(text), "\n"), filter_lines)
