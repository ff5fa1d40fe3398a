"""Substring deduplication: remove passages that already appear in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark shuffles the windows by hash,
and a window is a duplicate if it also occurs in a document with a smaller id. Each document's
duplicate windows are then merged into maximal intervals and removed from its text.

Two windows match if they share a 64-bit hash and a bucket, which is derived from a second,
independent hash. At 100 million windows per bucket, the false positive rate is one in 10 ** 11.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from homeroom.llm.batches import (
    to_list_array,
    select_id_and_text,
    map_chunks,
    sizes_to_parent_indices,
    apply_chunked_udf,
    run_start_mask,
)
from homeroom.llm.words import TokenizedTexts, rolling_hashes, mix_hashes
from homeroom.operators.joins import broadcast_if_small
from homeroom.sources.storage import materialize, new_folder, write_new_table

WINDOW_WORDS = 13

WHITESPACE_LOOKUP = np.array([bytes([byte]).isspace() for byte in range(256)])

# Each row packs all of a chunk's windows for one bucket, which is much cheaper than one row per
# window. ``settled`` is 0 for an unresolved window, or the length of a run of known duplicates.
PACKED_WINDOWS_SCHEMA = (
    "bucket int, hash array<bigint>, doc_id array<bigint>, variant array<bigint>, "
    "start array<int>, settled array<int>"
)
INTERVALS_SCHEMA = "array<struct<start: int, end: int>>"
DEDUPLICATED_TEXT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, intervals {INTERVALS_SCHEMA}, text string"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``intervals`` and the remaining ``text`` for
    each input row.

    Words are split on ASCII whitespace and compared exactly. Intervals are zero-based, half-open
    ranges of word indices. A word is removed with its trailing whitespace; all other text is
    preserved. Duplicates are detected on the original input, and windows that repeat only within
    one document are kept.

    Null text is treated as empty, and texts shorter than a window are kept. Rows with the same id
    are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    texts = _with_variants(docs)
    intervals = _find_repeated_intervals(
        texts.filter(col("doc_id").isNotNull()), window_words
    )
    saved_intervals = write_new_table(
        intervals, new_folder(docs.sparkSession, "repeated-passages")
    )
    return map_chunks(
        texts.join(saved_intervals, ["doc_id", "variant"], "left"),
        _remove_chunk_intervals,
        DEDUPLICATED_TEXT_SCHEMA,
    )


def _with_variants(docs: DataFrame) -> DataFrame:
    """Add a ``variant`` column to distinguish texts that share an id.

    Unique ids get 0, which compresses well.
    """
    texts = select_id_and_text(docs)
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter(col("count") > 1)
    )
    variant = when(col("count").isNotNull(), xxhash64("text")).otherwise(0)
    joined = texts.join(broadcast_if_small(duplicate_ids), "doc_id", "left")
    return joined.select("doc_id", variant.alias("variant"), "text")


def _find_repeated_intervals(texts: DataFrame, width: int) -> DataFrame:
    """Return the merged duplicate ``intervals`` for each text that contains duplicates."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = map_chunks(
        texts,
        partial(_pack_windows, width=width, buckets=buckets),
        PACKED_WINDOWS_SCHEMA,
    )
    exploded = inline(arrays_zip(*packed.columns[1:]))
    windows = packed.repartitionById(buckets, "bucket").select("bucket", exploded)

    min_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "bucket"))
    is_duplicate = (col("settled") > 0) | (col("doc_id") > col("earliest"))
    end = col("start") + greatest("settled", lit(1)) + (width - 1)
    packed_interval = shiftleft(col("start").cast("long"), 32) + end
    return (
        windows.withColumn("earliest", min_doc_id)
        .filter(is_duplicate)
        .groupBy("doc_id", "variant")
        .agg(collect_set(packed_interval).alias("covers"))
        .withColumn(
            "intervals",
            apply_chunked_udf(
                _merge_covered_intervals, col("covers"), INTERVALS_SCHEMA
            ),
        )
        .drop("covers")
    )


def _pack_windows(chunk: pa.RecordBatch, width: int, buckets: int) -> pa.RecordBatch:
    """Group a chunk's windows by bucket, resolving duplicates within the chunk before the shuffle.

    Each window is emitted only for its earliest document in the chunk. This limits skew: even a
    passage shared by a third of all documents reaches its bucket only once per chunk.
    """
    keys = np.column_stack([chunk["doc_id"], chunk["variant"]])
    chunk = chunk.take(np.unique(keys, axis=0, return_index=True)[1])
    words = TokenizedTexts.split(chunk["text"])
    window_starts, window_counts = words.windows(width)
    hashes, bucket_hashes = (
        rolling_hashes(words.hashes(seed), width)[window_starts] for seed in (0, 1)
    )
    row_indices = sizes_to_parent_indices(window_counts)
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]

    is_duplicate = doc_ids > _min_per_key(doc_ids, hashes, bucket_hashes)
    duplicates = np.flatnonzero(is_duplicate)
    run_offsets = np.flatnonzero(
        run_start_mask(duplicates - np.arange(len(duplicates)), row_indices[duplicates])
    )
    run_starts = duplicates[run_offsets]
    run_lengths = np.zeros(len(window_starts), np.int32)
    run_lengths[run_starts] = np.diff(run_offsets, append=len(duplicates))
    # Resolved runs need no further matching, so salt their hashes with the doc id to avoid skew.
    hashes[run_starts] = bucket_hashes[run_starts] = mix_hashes(
        hashes[run_starts] + doc_ids[run_starts].view(np.uint64)
    )

    emitted = np.flatnonzero(~is_duplicate | (run_lengths > 0))
    bucket_ids = (bucket_hashes[emitted] % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    emitted = emitted[np.argsort(bucket_ids, kind="stable")]
    bucket_sizes = np.bincount(bucket_ids)
    columns = {
        "hash": hashes[emitted].view(np.int64),
        "doc_id": doc_ids[emitted],
        "variant": chunk["variant"].to_numpy()[row_indices[emitted]],
        "start": (window_starts - words.starts[row_indices])[emitted].astype(np.int32),
        "settled": run_lengths[emitted],
    }
    list_columns = {
        name: to_list_array(values, bucket_sizes[bucket_sizes > 0])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": np.flatnonzero(bucket_sizes).astype(np.int32), **list_columns}
    )


def _min_per_key(
    values: np.ndarray, key: np.ndarray, secondary_key: np.ndarray
) -> np.ndarray:
    """Return, for each row, the minimum value in its (``key``, ``secondary_key``) group."""
    order = np.argsort(key)
    group_starts = np.flatnonzero(run_start_mask(key[order], secondary_key[order]))
    min_values = np.empty_like(values)
    group_sizes = np.diff(group_starts, append=len(order))
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], group_starts), group_sizes
    )
    return min_values


def _merge_covered_intervals(covers: pa.ListArray) -> pa.Array:
    """Unpack each list of word intervals and merge those that overlap or are adjacent."""
    merged = []
    for packed in covers.to_numpy(zero_copy_only=False):
        starts, ends = np.divmod(np.sort(packed), 1 << 32)
        max_ends = np.maximum.accumulate(ends)
        is_gap = starts[1:] > max_ends[:-1]
        merged.append(
            np.stack(
                [starts[np.append(True, is_gap)], max_ends[np.append(is_gap, True)]]
            )
        )
    bounds = np.concatenate(merged, axis=1).astype(np.int32)
    intervals = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    return to_list_array(intervals, [row_bounds.shape[1] for row_bounds in merged])


def _remove_chunk_intervals(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    intervals = [row or [] for row in chunk["intervals"].to_pylist()]
    n_words, deduplicated_texts = zip(*map(_remove_text_intervals, texts, intervals))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": n_words,
            "n_removed": [
                sum(interval["end"] - interval["start"] for interval in row)
                for row in intervals
            ],
            "intervals": pa.array(intervals, chunk["intervals"].type),
            "text": pa.array(deduplicated_texts, pa.string()),
        }
    )


def _remove_text_intervals(
    text: bytes, intervals: list[dict[str, int]]
) -> tuple[int, bytes]:
    """Return the original word count and the text with the given word intervals removed."""
    is_space = WHITESPACE_LOOKUP[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    bounds = [
        0,
        *(word_starts[index] for interval in intervals for index in interval.values()),
        len(text),
    ]
    return len(word_starts) - 1, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
