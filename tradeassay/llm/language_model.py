"""Text scoring with a smoothed trigram language model stored as sharded Elias-Fano tries.

Each text is tokenised into ASCII-lowercased words plus one end-of-text token. All training tokens
and n-grams are counted without pruning. In the tries, each token is hashed to one of about two
million classes, which bounds the fan-out of any context. A token's probability within its class is
derived from its own count:

    P(token | history) = P(class | previous two classes) * P(token) / P(class)

Each shard holds the n-grams for a fixed amount of text, so the shard count grows with the corpus.
Lookups are shuffled to their shard, and only the fixed-size class table is read by every task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay import storage
from tradeassay.llm import arrays, parcels
from tradeassay.llm.columns import input_split_salt, null_to_empty
from tradeassay.llm.mapped import mmap_arrays, save_arrays
from tradeassay.llm.ngram_trie import (
    ID_MASK,
    NO_WORD,
    NgramTrie,
    to_bigram_keys,
    pack_ngram_keys,
    get_root_ids,
)
from tradeassay.llm.parcels import ShuffleRouter
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import scratch_folder

log = logging.getLogger(__name__)

# Reserved ids below the class ids: start of text, and any class not seen in training.
_START = NO_WORD + 1
_UNSEEN = NO_WORD + 2
_FIRST_CLASS = NO_WORD + 3
_N_CLASSES = ID_MASK + 1 - _FIRST_CLASS
_END_TOKEN_HASH = 0

_SCORE_SUMS_SCHEMA = (
    "text_id long, n_tokens double, n_known double, base double, lift double"
)
# A token's unigram log probability (base) and context adjustment (lift) are shuffled as fixed-point
# integers in these units, so their sums do not depend on aggregation order.
_BASE_UNIT, _LIFT_UNIT = 2.0**-32, 2.0**-12


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolated absolute discounting.

    ``discount`` is subtracted from each observed n-gram count and redistributed to the next lower
    order. Each context adds ``concentration`` pseudo-counts to the lower order, which down-weights
    rare contexts.
    """

    discount: float = 0.9
    concentration: float = 10.0


class LanguageModel:
    """A fitted trigram model, loaded from a folder URI in shared storage."""

    def __init__(self, folder: str):
        self.folder = folder
        class_table = mmap_arrays(f"{folder}/classes")
        self.n_tokens, self.n_distinct, self.n_shards, self._shard_size = class_table[
            "sizes"
        ].tolist()
        self._ids = class_table["ids"]
        self._masses = class_table["masses"]
        self._bounds = class_table["bounds"]

    def __reduce__(self):
        return LanguageModel, (self.folder,)

    def trigrams(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the packed trigram key for each token and its two preceding tokens."""
        word = self._ids[hashes % _N_CLASSES].astype(np.int64)
        positions = arrays.positions_in_segment(bounds)
        prev2, prev1 = (
            np.where(positions < lag, _START, np.roll(word, lag)) for lag in (2, 1)
        )
        return pack_ngram_keys(prev2, prev1, word)

    def unigrams(self, keys: np.ndarray) -> np.ndarray:
        """Return the add-one smoothed unigram probability of each key's predicted class."""
        return self._masses[keys & ID_MASK] / (self.n_tokens + self.n_distinct + 1)

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard index of each trigram.

        Roots are range-partitioned by cumulative count. A frequent root is split across shards by
        a hash of the trigram's first class.
        """
        root = get_root_ids(trigrams)
        prev2_bits = (trigrams ^ to_bigram_keys(trigrams)).view(np.uint64)
        start = self._bounds[root]
        salt = (arrays.mix64(prev2_bits) >> 1).view(np.int64)
        return (
            start + salt % np.maximum(self._bounds[root + 1] - start, 1)
        ) // self._shard_size

    def shards_of_root(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards spanned by each key's root."""
        root = get_root_ids(keys)
        first_shard = self._bounds[root] // self._shard_size
        return (
            first_shard,
            (self._bounds[root + 1] - 1) // self._shard_size - first_shard + 1,
        )


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    smoothing: Smoothing = Smoothing(),
    shard_text_bytes: int = parcels.GROUP_TEXT_BYTES,
) -> LanguageModel:
    """Fit a model on the full texts and write it to a new ``folder`` (default: a scratch folder).

    A null or empty text counts as one end token, and rows are not deduplicated. Empty input yields
    an empty model that gives every text a log probability of 0. Only ``text`` is read.
    """
    spark = docs.sparkSession
    if folder and storage.exists(spark, folder):
        raise FileExistsError(folder)
    folder = storage.qualify_path(
        spark, folder or scratch_folder(spark, "language-model")
    )
    texts_df = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    router = ShuffleRouter(parcels.estimate_group_count(texts_df, shard_text_bytes))

    # Even empty shards write their files, so a missing file always indicates an error.
    token_counts_df = parcels.map_text_blocks(texts_df, partial(_count_tokens, router))
    class_counts_df = router.deliver(
        token_counts_df, partial(_write_vocabulary, folder), to_all=True
    )
    # Each class belongs to one shard, so this collects at most one record per class.
    class_counts = parcels.unpack_records(
        parcels.settle(class_counts_df).toArrow()
    ).reshape(3, -1)
    _write_classes(folder, class_counts, texts_df.count(), router.n_groups)
    model = LanguageModel(folder)

    ngram_counts_df = parcels.map_text_blocks(
        texts_df, partial(_count_ngrams, model, router)
    )
    totals_df = router.deliver(
        ngram_counts_df, partial(_merge_ngram_counts, model, router)
    )
    write_trie = partial(_write_trie, model, smoothing)
    sizes_df = parcels.settle(
        router.deliver(totals_df, write_trie, "n_ngrams long, n_bytes long", True)
    )
    log.info(
        "%s holds %d n-grams in %d bytes", folder, *sizes_df.groupBy().sum().first()
    )
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    Also returns ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` (the add-one
    unigram score) and ``perplexity``. A null or empty text counts as one end token. Duplicate rows,
    different texts sharing an id and rows with a null id are all scored. Other columns are ignored.
    """
    # Duplicate rows aggregate under one text_id, so the sums are later divided by the row count.
    variant_id = F.col("doc_id").cast("long").bitwiseXOR(parcels.text_variant(docs))
    text_id = F.coalesce(variant_id, F.xxhash64(null_to_empty("text")))
    texts_df = docs.select(text_id.alias("doc_id"), "text")
    text_router = ShuffleRouter(parcels.estimate_group_count(texts_df))
    groups_per_shard = max(1, round(text_router.n_groups / model.n_shards))
    # Salting spreads a hot shard, such as one with a very common word, across more tasks.
    shard_router = ShuffleRouter(groups_per_shard * model.n_shards, salted=True)

    def run_lookups(request_fn: Callable, serve_fn: Callable) -> DataFrame:
        requests_df = parcels.map_text_blocks(
            texts_df, partial(request_fn, model, shard_router)
        )
        responses_df = shard_router.deliver(
            requests_df, partial(serve_fn, model, text_router)
        )
        return parcels.settle(
            text_router.deliver(responses_df, _sum_lookup_responses, _SCORE_SUMS_SCHEMA)
        )

    id_mapping_df = parcels.settle(docs.select("doc_id", text_id.alias("text_id")))
    scores_df = (
        run_lookups(_request_vocabulary_lookups, _serve_vocabulary_lookups)
        .union(run_lookups(_request_trie_lookups, _serve_trie_lookups))
        .unionByName(
            id_mapping_df.selectExpr("text_id", "1 AS copies"), allowMissingColumns=True
        )
        .groupBy("text_id")
        .agg(
            F.expr("bigint(sum(n_tokens) / sum(copies)) AS n_tokens"),
            F.expr("bigint(sum(n_known) / sum(copies)) AS n_known"),
            F.expr("sum(base) / sum(copies) AS base_score"),
            F.expr("sum(base + lift) / sum(copies) AS score"),
        )
    )
    salted_df = id_mapping_df.withColumn("spread", input_split_salt())
    joined_df = Lookup.staged(scores_df, ["text_id"]).attach(
        salted_df, spread_by="spread"
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return joined_df.drop("text_id", "spread").withColumn("perplexity", perplexity)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.WordSpans(pc.ascii_lower(texts))
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH)
    return hashes, words.bounds + np.arange(len(words.bounds))


def _vocabulary_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return hashes % _N_CLASSES % n_shards


def _count_tokens(post: ShuffleRouter, _: np.ndarray, texts: pa.Array) -> pa.Table:
    hashes, counts = np.unique(_hash_tokens(texts)[0], return_counts=True)
    return post.pack(_vocabulary_shard(hashes, post.n_groups), [hashes, counts])


def _write_vocabulary(folder: str, shard: int, records: np.ndarray) -> pa.Table:
    """Write the shard's exact token counts and return total and distinct counts per class."""
    hashes, counts = records.reshape(2, -1)
    hashes, counts = arrays.sum_by_key(hashes.view(np.uint64), counts)
    save_arrays(f"{folder}/vocabulary-{shard}", {"hashes": hashes, "counts": counts})
    classes, class_counts = arrays.sum_by_key(hashes % _N_CLASSES, counts)
    n_distinct = np.unique(hashes % _N_CLASSES, return_counts=True)[1]
    return ShuffleRouter(1).pack(
        np.zeros(len(classes), int), [classes, class_counts, n_distinct]
    )


def _write_classes(
    folder: str, class_counts: np.ndarray, n_texts: int, n_shards: int
) -> None:
    """Write the class table, assigning ids by descending frequency to keep trie gaps small."""
    classes, counts, n_distinct = class_counts
    frequency_order = np.lexsort([classes, -counts])
    ids = np.full(_N_CLASSES, _UNSEEN, np.int32)
    ids[classes[frequency_order]] = _FIRST_CLASS + np.arange(len(classes))
    bounds = arrays.lengths_to_bounds(np.r_[0, n_texts, 0, counts[frequency_order]])
    sizes = [counts.sum(), n_distinct.sum(), n_shards, bounds[-1] // n_shards + 1]
    masses = np.r_[0, 0, 1, (counts + n_distinct)[frequency_order]]
    class_table = {
        "sizes": np.array(sizes),
        "ids": ids,
        "masses": masses,
        "bounds": bounds,
    }
    save_arrays(f"{folder}/classes", class_table)


def _count_ngrams(
    model: LanguageModel, post: ShuffleRouter, _: np.ndarray, texts: pa.Array
) -> pa.Table:
    """Count all trigrams, plus the bigrams whose root spans multiple shards.

    Each shard derives the remaining bigrams from its own trigrams. Counts are first partitioned by
    n-gram hash for aggregation, which avoids skew from frequent words or word pairs.
    """
    trigrams = model.trigrams(*_hash_tokens(texts))
    bigrams = to_bigram_keys(trigrams[model.shards_of_root(trigrams)[1] > 1])
    keys, counts = np.unique(np.concatenate([trigrams, bigrams]), return_counts=True)
    return post.pack(
        arrays.mix64(keys.view(np.uint64)) % model.n_shards, [keys, counts]
    )


def _merge_ngram_counts(
    model: LanguageModel, post: ShuffleRouter, _: int, records: np.ndarray
) -> pa.Table:
    """Sum counts, then route trigrams to their shard and bigrams to every shard of their root."""
    keys, counts = arrays.sum_by_key(*records)
    is_bigram = keys == to_bigram_keys(keys)
    first_shard, n_shards = model.shards_of_root(keys)
    replica_bounds = arrays.lengths_to_bounds(np.where(is_bigram, n_shards, 1))
    key_indices = arrays.segment_indices(replica_bounds)
    shards = np.where(is_bigram, first_shard, model.shard_of(keys))[
        key_indices
    ] + arrays.positions_in_segment(replica_bounds)
    return post.pack(shards, [keys[key_indices], counts[key_indices]])


def _write_trie(
    model: LanguageModel, smoothing: Smoothing, shard: int, records: np.ndarray
) -> pa.Table:
    keys, counts = records.reshape(2, -1)
    is_single_shard = model.shards_of_root(keys)[1] == 1
    with_bigrams = (
        np.r_[keys, to_bigram_keys(keys[is_single_shard])],
        np.r_[counts, counts[is_single_shard]],
    )
    keys, counts = arrays.sum_by_key(*with_bigrams)
    bounds = arrays.find_run_bounds(keys & ~ID_MASK)
    context = arrays.segment_indices(bounds)
    total = np.add.reduceat(counts, bounds[:-1]) + smoothing.concentration
    backoff = (smoothing.concentration + smoothing.discount * np.diff(bounds)) / total
    discounted_prob = (counts - smoothing.discount) / total[context]
    backoff_weight = backoff[context]
    bigram_prob = discounted_prob + backoff_weight * model.unigrams(keys)
    trigram_prob = (
        discounted_prob
        + backoff_weight * bigram_prob[np.searchsorted(keys, to_bigram_keys(keys))]
    )
    probability = np.where(keys == to_bigram_keys(keys), bigram_prob, trigram_prob)
    trie = NgramTrie.of(keys, np.log10(backoff), np.log10(probability))
    n_bytes = save_arrays(f"{model.folder}/trie-{shard}", trie.to_arrays())
    return pa.table({"n_ngrams": [len(keys)], "n_bytes": [n_bytes]})


def _request_vocabulary_lookups(
    model: LanguageModel, post: ShuffleRouter, ids: np.ndarray, texts: pa.Array
) -> pa.Table:
    hashes, bounds = _hash_tokens(texts)
    return _pack_lookup_requests(
        model, post, _vocabulary_shard(hashes, model.n_shards), hashes, ids, bounds
    )


def _request_trie_lookups(
    model: LanguageModel, post: ShuffleRouter, ids: np.ndarray, texts: pa.Array
) -> pa.Table:
    hashes, bounds = _hash_tokens(texts)
    trigrams = model.trigrams(hashes, bounds)
    return _pack_lookup_requests(
        model, post, model.shard_of(trigrams), trigrams, ids, bounds
    )


def _pack_lookup_requests(
    model: LanguageModel,
    post: ShuffleRouter,
    shards: np.ndarray,
    keys: np.ndarray,
    text_ids: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    """Pack a text block's lookup requests by destination shard.

    When the input is larger than the training corpus, each shard serves several shuffle groups.
    The block selects one by hashing its first text id.
    """
    salt = int(arrays.mix64(text_ids[:1].view(np.uint64))[0]) % (
        post.n_groups // model.n_shards
    )
    order = np.argsort(keys)
    records = keys[order], text_ids[arrays.segment_indices(bounds)[order]]
    return post.pack(salt * model.n_shards + shards[order], records)


def _serve_vocabulary_lookups(
    model: LanguageModel, post: ShuffleRouter, group: int, asked: np.ndarray
) -> pa.Table:
    hashes = asked[0].view(np.uint64)
    text_ids = asked[1]
    vocabulary = mmap_arrays(f"{model.folder}/vocabulary-{group % model.n_shards}")
    indices = np.searchsorted(vocabulary["hashes"], hashes)
    counts = np.append(vocabulary["counts"], 0)[indices]
    counts *= np.append(vocabulary["hashes"], np.uint64(0))[indices] == hashes
    base = np.log10((counts + 1) / (model.n_tokens + model.n_distinct + 1))
    return _pack_lookup_responses(
        post, text_ids, [1, counts > 0, np.rint(base / _BASE_UNIT), 0]
    )


def _serve_trie_lookups(
    model: LanguageModel, post: ShuffleRouter, group: int, asked: np.ndarray
) -> pa.Table:
    trigrams, trigram_indices = np.unique(asked[0], return_inverse=True)
    trie = NgramTrie.from_arrays(
        mmap_arrays(f"{model.folder}/trie-{group % model.n_shards}")
    )
    unigram_log_probs = np.log10(model.unigrams(trigrams))
    lift = trie.log_probabilities(trigrams, unigram_log_probs) - unigram_log_probs
    return _pack_lookup_responses(
        post, asked[1], [0, 0, 0, np.rint(lift / _LIFT_UNIT)[trigram_indices]]
    )


def _pack_lookup_responses(
    post: ShuffleRouter, text_ids: np.ndarray, metrics: list
) -> pa.Table:
    """Sum ``metrics`` into one record per text, in ``_SCORE_SUMS_SCHEMA`` column order."""
    unique_ids, text_indices = np.unique(text_ids, return_inverse=True)
    sums = (
        np.bincount(text_indices, np.broadcast_to(metric, len(text_indices)))
        for metric in metrics
    )
    return post.pack(
        arrays.mix64(unique_ids.view(np.uint64)) % post.n_groups, [unique_ids, *sums]
    )


def _sum_lookup_responses(_: int, answers: np.ndarray) -> pa.Table:
    unique_ids, text_indices = np.unique(answers[0], return_inverse=True)
    n_tokens, n_known, base, lift = (
        np.bincount(text_indices, metric) for metric in answers[1:]
    )
    sums = [unique_ids, n_tokens, n_known, base * _BASE_UNIT, lift * _LIFT_UNIT]
    return pa.table(sums, ["text_id", "n_tokens", "n_known", "base", "lift"])
