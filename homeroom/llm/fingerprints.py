"""Column expressions for homomorphic fingerprints of a text's multiset of paragraphs.

Each paragraph is hashed to a vector of 64 signed 16-bit integers, and a fingerprint is the sum of
these vectors modulo 2 ** 32 in each lane (Bellare and Micciancio, "A New Paradigm for
Collision-free Hashing", 1997). Fingerprints ignore paragraph order but count duplicates, and can
be updated incrementally on insert or delete without reading the rest of the text.

Vectors of different paragraphs are nearly orthogonal, so two fingerprints also give an estimate
of the fraction of paragraphs that the texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    xxhash64,
    zip_with,
)

LANES = 64
LANE_BITS, PARAGRAPH_BITS = 32, 16

PARAGRAPH_SEPARATOR = "\n"


def paragraphs(text: Column | str, separator: str = PARAGRAPH_SEPARATOR) -> Column:
    """Split text into non-empty paragraphs on the ``separator`` regex, treating null as empty."""
    return array_remove(split(coalesce(text, lit("")), separator), "")


def fingerprint(text: Column | str, separator: str = PARAGRAPH_SEPARATOR) -> Column:
    """Return a text's fingerprint as an array of lanes, all 0 for null text or no paragraphs."""
    return insert_paragraphs(array_repeat(lit(0), LANES), paragraphs(text, separator))


def insert_paragraphs(lanes: Column, added: Column) -> Column:
    """Add an array of paragraphs to a fingerprint, ignoring null and empty paragraphs."""
    return zip_with(
        lanes,
        _sum_paragraph_vectors(added),
        lambda lane, delta: _wrap_to_int32(lane + delta),
    )


def delete_paragraphs(lanes: Column, removed: Column) -> Column:
    """Remove an array of paragraphs from a fingerprint; the inverse of ``insert_paragraphs``."""
    return zip_with(
        lanes,
        _sum_paragraph_vectors(removed),
        lambda lane, delta: _wrap_to_int32(lane - delta),
    )


def group_fingerprints(docs: DataFrame, key: str) -> DataFrame:
    """Compute the combined ``fingerprint`` of all texts for each ``key``, including null.

    Lanes are partially aggregated before the shuffle, so a group of any size emits one row per task.
    """
    fingerprints = docs.select(
        col(key).alias("key"), fingerprint("text").alias("lanes")
    )
    lane_sums = (_wrap_to_int32(F.sum(col("lanes")[lane])) for lane in range(LANES))
    return fingerprints.groupBy("key").agg(array(*lane_sums)).toDF(key, "fingerprint")


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' paragraphs, from 0 to 1.

    Only equal fingerprints score 1, including two empty texts. Otherwise the error is about 0.06.
    """

    def sum_over_lanes(term_fn) -> Column:
        terms = zip_with(left, right, lambda a, b: term_fn(a.cast("double"), b))
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    intersection = greatest(sum_over_lanes(lambda a, b: a * b), lit(0.0))
    union = sum_over_lanes(lambda a, b: (a - b) * (a - b) + a * b)
    return coalesce(try_divide(intersection, union), lit(1.0))


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    hex_lanes = transform(lanes, lambda lane: F.right(F.hex(lane + (1 << 40)), lit(8)))
    return lower(array_join(hex_lanes, ""))


def _sum_paragraph_vectors(texts: Column) -> Column:
    """Sum the paragraph vectors, each derived from the paragraph's SHA-256 digest."""

    def add_vector(acc: Column, digest: Column) -> Column:
        def hash_lane(lane: Column) -> Column:
            # Odd values are symmetric around 0, and fewer than 2 ** 32 copies never wrap to 0.
            return shiftright(xxhash64(lane, digest), 64 - PARAGRAPH_BITS).bitwiseOR(1)

        return transform(acc, lambda lane_sum, lane: lane_sum + hash_lane(lane))

    non_empty = F.filter(coalesce(texts, array()), lambda text: text != "")
    digests = transform(non_empty, lambda text: unhex(sha2(text, 256)))
    return aggregate(digests, array_repeat(lit(0).cast("long"), LANES), add_vector)


def _wrap_to_int32(value: Column) -> Column:
    """Wrap a long modulo 2 ** 32 to a signed 32-bit integer."""
    return shiftright(shiftleft(value, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")
