"""Detect benchmark contamination in documents with word-level fuzzy matching.

An item leaks into a document if a span of the document is within the item's budget of word
insertions, deletions and substitutions, ignoring case and punctuation. If the item is split into
budget + 1 segments, at least one must match exactly. Exact segment matches therefore find every
leak, and edit distance only needs to be computed around those matches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from homeroom.llm.batches import sanitize_text, apply_chunked_udf, concat_ranges
from homeroom.llm.words import TokenizedTexts, rolling_hashes
from homeroom.operators.joins import broadcast_if_small
from homeroom.sources.storage import new_folder, write_new_table

# Shorter segments would match almost everywhere, so short items get a lower edit budget instead.
MIN_SEGMENT_WORDS = 3

# Longer segments are indexed by a prefix of this many words.
MAX_KEY_WORDS = 6

# A prefilter on this many leading hash bits rejects most positions without a binary search.
PREFILTER_BITS = 22

LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "item_words": pa.int32(),
        "edits": pa.int32(),
        "end_word": pa.int32(),
    }
)
LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, item_words: int, edits: int, end_word: int>>"
)


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Settings for fuzzy matching of benchmark items.

    An item may differ in ``error_rate`` of its words, rounded down. Items shorter than
    ``min_item_words`` are ignored because they occur in clean text by chance. About ``block_bytes``
    of item text is sent to tasks at once; larger benchmarks take one document scan per block.
    """

    error_rate: float = 0.25
    min_item_words: int = 5
    block_bytes: int = 16 << 20

    def budget(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for an item of ``num_words`` words."""
        return max(
            0, min(int(self.error_rate * num_words), num_words // MIN_SEGMENT_WORDS - 1)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (item_id, text).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_words``, the minimum ``edits``,
    and ``end_word``, the exclusive end of the first best match. Null and empty texts never match.
    Duplicates in either input yield one row; ``text_hash`` distinguishes texts that share an id.
    """
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    text_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(text_bytes / config.block_bytes)
    output_dir = new_folder(docs.sparkSession, "leaks")
    block_results = []
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        )
        index = SegmentIndex(block_items.distinct().toArrow(), config)
        leaks = inline(
            apply_chunked_udf(index.search, sanitize_text("text"), LEAKS_SCHEMA)
        )
        block_leaks = docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), leaks
        ).distinct()
        block_results.append(write_new_table(block_leaks, f"{output_dir}/{block}"))
    return reduce(DataFrame.union, block_results)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the closest item for each input row.

    ``closest_item`` has the fewest ``edits``, with ties broken by smallest id. Both columns are
    null for clean documents.
    """
    leak_stats = (
        find_leaks(docs, benchmark, config)
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(
            count("*").alias("n_items"),
            F.min(struct("edits", "item_id")).alias("closest"),
        )
    )
    doc_keys = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")
    )
    return doc_keys.join(leak_stats, "row", "left").select(
        "row.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        col("closest.item_id").alias("closest_item"),
        "closest.edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Drop rows of ``docs`` whose own text matches a benchmark item, keeping all columns."""
    leaks = broadcast_if_small(
        find_leaks(docs, benchmark, config).select("doc_id", "text_hash")
    )
    same_id = docs["doc_id"].eqNullSafe(leaks["doc_id"])
    return docs.join(
        leaks, same_id & (xxhash64(docs["text"]) == leaks["text_hash"]), "left_anti"
    )


class SegmentIndex:
    """Index of the segments in a block of benchmark items, keyed by word n-gram hash."""

    def __init__(self, items: pa.Table, config: FuzzyMatchConfig):
        words = TokenizedTexts.normalized(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._matching = config
        self._hashes = words.hashes()
        self._starts = words.starts
        self._counts = words.counts

        segments_by_width = defaultdict(list)
        for item, num_words in enumerate(words.counts.tolist()):
            if num_words >= max(config.min_item_words, 1):
                segments = config.budget(num_words) + 1
                for start, end in pairwise(
                    num_words * i // segments for i in range(segments + 1)
                ):
                    segments_by_width[min(end - start, MAX_KEY_WORDS)].append(
                        (item, start)
                    )

        self._sieve = np.zeros(1 << PREFILTER_BITS, dtype=bool)
        self._pieces = {}
        for width, segments in segments_by_width.items():
            postings = np.array(segments)
            keys = rolling_hashes(self._hashes, width)[
                self._starts[postings[:, 0]] + postings[:, 1]
            ]
            order = np.argsort(keys)
            self._pieces[width] = keys[order], postings[order]
            self._sieve[_prefilter_slots(keys)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark leaks found in each text."""
        words = TokenizedTexts.normalized(texts)
        hashes, starts = words.hashes(), words.starts
        candidates = defaultdict(set)
        for positions, items, offsets in self._hits(hashes):
            rows = np.searchsorted(starts, positions, side="right") - 1
            match_starts = positions - starts[rows] - offsets
            for row, item, match_start in zip(
                rows.tolist(), items.tolist(), match_starts.tolist()
            ):
                candidates[row, item].add(match_start)

        leaks = [[] for _ in range(len(texts))]
        for (row, item), match_starts in candidates.items():
            word_hashes = hashes[starts[row] : starts[row] + words.counts[row]]
            leaks[row] += self._verify(item, word_hashes, sorted(match_starts))
        return pa.array(leaks, pa.list_(LEAK_ARROW_TYPE))

    def _hits(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matching segments' word positions, item indices and item offsets per key width."""
        for width, (keys, postings) in self._pieces.items():
            ngram_hashes = rolling_hashes(hashes, width)
            positions = np.flatnonzero(self._sieve[_prefilter_slots(ngram_hashes)])
            starts = np.searchsorted(keys, ngram_hashes[positions], side="left")
            sizes = (
                np.searchsorted(keys, ngram_hashes[positions], side="right") - starts
            )
            yield np.repeat(positions, sizes), *postings[concat_ranges(starts, sizes)].T

    def _verify(
        self, item: int, word_hashes: np.ndarray, match_starts: list[int]
    ) -> list[tuple]:
        """Return the item's best match near the candidate starts, if within its edit budget."""
        pattern = self._hashes[self._starts[item] :][: self._counts[item]].tolist()
        max_edits = self._matching.budget(len(pattern))
        windows = (
            (max(pos - max_edits, 0), pos + len(pattern) + max_edits)
            for pos in match_starts
        )
        matches = []
        for start, end in _merge_intervals(windows):
            edits, match_end = min_substring_edit_distance(
                pattern, word_hashes[start:end].tolist()
            )
            matches.append((edits, start + match_end))
        best = min(matches)
        return [(self._ids[item], len(pattern), *best)] if best[0] <= max_edits else []


def min_substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of ``text`` and its earliest end offset.

    Each column of the distance matrix is stored as two bit vectors of positive and negative
    vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        if distance < best[0]:
            best = distance, end
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
    return best


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PREFILTER_BITS)).view(np.int64)


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals. Both starts and ends must be in ascending order."""
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
