"""Document fingerprinting with scaled MinHash (FracMinHash) sketches, using native expressions.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Its size grows with
the text, so documents of very different lengths can be compared. Sketches are mergeable: the sketch
of a union is the union of the sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.llm.columns import hex64, let, shingle_hashes, split_words

SHINGLE_WORDS = 5
SCALE = 8


def with_sketches(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add a ``sketch`` of the full ``text`` and its string encoding, ``fingerprint``.

    Identical texts, including duplicate rows, get identical fingerprints. A null or empty text gets
    an empty fingerprint. All rows are returned and only ``text`` is read.
    """
    sketched_df = docs.withColumn("sketch", sketch("text", shingle_words, scale))
    return sketched_df.withColumn("fingerprint", sketch_to_fingerprint("sketch"))


def sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Hash lowercased word shingles and return the sorted, distinct hashes below the threshold.

    Hashes are 63-bit. If none is below the threshold, the minimum is retained so that short texts
    remain distinguishable.
    """
    hashes = shingle_hashes(split_words(F.lower(text)), shingle_words)
    return downsample_sketch(
        F.transform(hashes, lambda value: F.shiftrightunsigned(value, 1)), scale
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample raw hashes or a higher-resolution sketch to a sketch at ``scale``."""
    if scale < 1:
        raise ValueError("scale must be at least 1")

    def filter_by_threshold(values: Column) -> Column:
        threshold = F.greatest(F.array_min(values), F.lit(2**63 // scale - 1))
        return let(
            threshold,
            lambda max_hash: F.filter(values, lambda value: value <= max_hash),
        )

    return F.sort_array(F.array_distinct(let(hashes, filter_by_threshold)))


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """Merge ``sketches`` into a sketch of the union of their shingles."""
    return downsample_sketch(F.concat(*sketches), scale)


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate from two sketches the fraction of ``query`` shingles contained in ``reference``.

    An empty sketch is contained only in another empty sketch.
    """
    n_shared = F.size(F.array_intersect(query, reference))
    return F.coalesce(
        F.try_divide(n_shared, F.size(query)), (F.size(reference) == 0).cast("double")
    )


def sketch_to_fingerprint(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, hex64), "")
