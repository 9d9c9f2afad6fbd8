"""Skew-resistant joins between large fact tables and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.staging import materialize
from tradeassay.session import BROADCAST_BYTES, SLICE_ROWS, get_size_limit

# Salt buckets are sized so that fewer than this many keys need salting.
MAX_HOT_KEYS = 100_000

# Streaming keys cannot be counted in advance, so every key is salted across this many buckets.
STREAM_SLICES = 32

_ROW_OVERHEAD_BYTES = 16
# Each Bloom filter row holds a 64-bit word and its index.
_FILTER_ROW_BYTES = _ROW_OVERHEAD_BYTES + 16


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the uncompressed size of ``df`` and check it against the session's broadcast limit."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    size_exprs += [
        f"coalesce(octet_length(cast(`{name}` AS string)), 0)"
        for name, type_name in df.dtypes
        if type_name.startswith(("string", "binary", "array", "struct", "map"))
    ]
    size_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes <= get_size_limit(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit. Use for joins without key skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches with ``table`` on ``key``.

    Avoids shuffling the facts by broadcasting a Bloom filter of the table's keys, which fits the
    broadcast limit regardless of key count. ``key`` must have the same type on both sides.
    """
    n_words = max(
        get_size_limit(facts.sparkSession, BROADCAST_BYTES) // _FILTER_ROW_BYTES, 1
    )
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    bit_positions = (
        f"int(shiftright(xxhash64(`{key}`), {shift}) & 63)" for shift in (46, 52, 58)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = F.broadcast(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return facts.join(bloom_filter, might_match, "left_semi"), facts.join(
        bloom_filter, might_match, "left_anti"
    )


def join_with_prefilter(
    facts: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a "left" or "left_anti" join to a materialized table that matches only some facts.

    If the table is too large to broadcast, only facts that pass its Bloom filter are shuffled.
    """
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), key, how)
    candidates, unmatched = split_by_bloom_filter(facts, table, key)
    return candidates.join(table, key, how).unionByName(
        unmatched, allowMissingColumns=True
    )


class Lookup:
    """A lookup table with few rows per key, measured once and reused across joins.

    Small tables are broadcast. Larger ones use a salted shuffle join: each hot key's facts are
    spread over as many salt buckets as needed, and its lookup rows are replicated to each bucket.

    ``table`` is read more than once, so it should be materialized; ``Lookup.staged`` does this.
    Set ``known_to_fit`` to skip the size check, e.g. for a subset of a table that already fits.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], known_to_fit: bool = False
    ):
        self.table = table
        self._keys = list(keys)
        self._fits = known_to_fit or fits_broadcast(table)

    @classmethod
    def staged(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize ``df`` to shared storage and build a lookup from it."""
        return cls(materialize(df), keys)

    def attach(
        self, facts: DataFrame, how: str = "left", spread_by: str = "transaction_id"
    ) -> DataFrame:
        """Join the table to ``facts``. The salt source, ``spread_by``, must vary within a key."""
        if self._fits:
            return facts.join(F.broadcast(self.table), self._keys, how)

        sides, n_salts = (facts, self.table), F.lit(STREAM_SLICES)
        if not facts.isStreaming:
            hot_keys = F.broadcast(self._hot_keys(facts))
            is_hot = F.xxhash64(*self._keys) == F.col("_key_hash")
            sides = [side.join(hot_keys, is_hot, "left") for side in sides]
            n_salts = F.coalesce("_slices", F.lit(1))
        salt = F.pmod(F.xxhash64(spread_by), n_salts)
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        salted = sides[0].select(*facts.columns, salt.alias("_slice"))
        replicated = sides[1].select(
            *self.table.columns, F.explode(all_salts).alias("_slice")
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "_slice"], how).drop(
            "_slice"
        )

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possible matches and definite non-matches on the join keys.

        Never shuffles: if the table is too large to broadcast, every row is a possible match.
        """
        if not self._fits:
            return facts, facts.limit(0)
        keys = F.broadcast(self.table)
        return facts.join(keys, self._keys, "left_semi"), facts.join(
            keys, self._keys, "left_anti"
        )

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return each hot key's hash and salt bucket count, in fewer than MAX_HOT_KEYS rows.

        Counts come from the facts, because keys missing from the table are still shuffled.
        """
        slice_rows = get_size_limit(facts.sparkSession, SLICE_ROWS)
        counts = facts.groupBy(F.xxhash64(*self._keys).alias("_key_hash")).count()
        hot_counts = materialize(counts.filter(F.col("count") > slice_rows))
        rows_per_salt = max(
            slice_rows, (hot_counts.agg(F.sum("count")).first()[0] or 0) / MAX_HOT_KEYS
        )
        n_salts = F.ceil(F.col("count") / rows_per_salt).alias("_slices")
        return hot_counts.select("_key_hash", n_salts).filter("_slices > 1")
