"""Shingling, bottom-k sketches and similarity clustering within one block of documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from homeroom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    sorted_unique,
)
from homeroom.llm.words import HASH_BASE, TokenizedTexts, mix_hashes

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>"

# Overlaps are counted pairwise for inverted lists of up to SHORT_LIST entries. Longer lists use
# matrix multiplication, in batches of LISTS_PER_PRODUCT lists.
SHORT_LIST, LISTS_PER_PRODUCT = 16, 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets reach ``percent`` Jaccard similarity.

    Shingles are n-grams of ``shingle_words`` words, split on ASCII whitespace, with A-Z lowercased.
    A shorter text is a single shingle. A sketch holds the ``sketch_size`` smallest shingle hashes.
    The false negative probability for a given matching pair is at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9

    @cached_property
    def least_shared(self) -> int:
        """Minimum overlap of a matching pair in a full union sketch, at error rate ``miss_chance``."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_cdf = accumulate(
            math.comb(size, overlap)
            * threshold**overlap
            * (1 - threshold) ** (size - overlap)
            for overlap in range(size)
        )
        return max(1, sum(tail_prob <= self.miss_chance for tail_prob in binomial_cdf))

    def sketch(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's distinct shingle count, shingle set digest and bottom-k sketch."""
        words = TokenizedTexts.split(pc.ascii_lower(chunk["text"]))
        sizes = self._shingle_counts(words)
        hashes = np.zeros(sizes.sum(), np.uint64)
        for column in self._shingle_columns(words, words.hashes()):
            hashes = hashes * HASH_BASE + column
        hashes_by_doc = np.split(
            mix_hashes(hashes).view(np.int64), sizes_to_offsets(sizes)[1:-1]
        )
        shingle_sets = [sorted_unique(values) for values in hashes_by_doc]
        sketches = [values[: self.sketch_size] for values in shingle_sets]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(values) for values in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(values.tobytes()) for values in shingle_sets
                ],
                "sketch": to_list_array(
                    np.concatenate(sketches), [len(sketch) for sketch in sketches]
                ),
            }
        )

    def estimated_groups(self, block: pa.Table) -> np.ndarray:
        """Cluster sketches by candidate matches, labelling each with its component's first row.

        The smallest values across two sketches are a uniform sample of the union of the two sets,
        so the fraction present in both estimates the Jaccard similarity.
        """
        sketches = block["sketch"].combine_chunks()
        set_sizes = block["n_shingles"].to_numpy()
        sizes = sketches.value_lengths().to_numpy()
        values = sketches.flatten().to_numpy()
        overlaps = overlap_counts(sizes_to_parent_indices(sizes), values, len(sizes))
        columns = np.arange(self.sketch_size)
        sketch_matrix = np.full((len(sizes), self.sketch_size), np.iinfo(np.int64).max)
        sketch_matrix[columns < sizes[:, None]] = values

        def find_neighbours(row: int, candidates: np.ndarray) -> np.ndarray:
            union_sizes = sizes[row] + sizes[candidates] - overlaps[row, candidates]
            is_sample = union_sizes >= self.sketch_size
            min_overlap = np.where(
                is_sample, self.least_shared, self.percent * union_sizes / 100
            )
            min_sizes = np.minimum(set_sizes[row], set_sizes[candidates])
            max_sizes = np.maximum(set_sizes[row], set_sizes[candidates])
            passes_filter = (overlaps[row, candidates] >= min_overlap) & (
                100 * min_sizes >= self.percent * max_sizes
            )

            row_sketch = sketch_matrix[row, : sizes[row]]
            candidate_sketches = sketch_matrix[candidates[passes_filter]]
            rank_in_row = np.searchsorted(row_sketch, candidate_sketches)
            is_shared = row_sketch.take(rank_in_row, mode="clip") == candidate_sketches
            rank_in_union = (
                columns + rank_in_row - (is_shared.cumsum(axis=1) - is_shared)
            )
            sample_overlap = (is_shared & (rank_in_union < self.sketch_size)).sum(
                axis=1
            )
            return candidates[passes_filter][
                sample_overlap >= min_overlap[passes_filter]
            ]

        return label_components(len(sizes), find_neighbours)

    def exact_groups(self, block: pa.Table) -> np.ndarray:
        """Cluster texts by exact Jaccard similarity, labelling each with its component's first row."""
        words = TokenizedTexts.split(pc.ascii_lower(block["text"].combine_chunks()))
        n_docs = len(block)
        doc_indices = sizes_to_parent_indices(self._shingle_counts(words))
        shingle_codes = np.zeros(len(doc_indices), np.int64)
        for column in self._shingle_columns(words, words.codes + 1):
            prefix_keys = pa.array(shingle_codes * (len(words.vocabulary) + 1) + column)
            shingle_codes = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        shingles, doc_indices = np.divmod(
            sorted_unique(shingle_codes * n_docs + doc_indices), n_docs
        )
        sizes = np.bincount(doc_indices, minlength=n_docs)
        overlaps = overlap_counts(doc_indices, shingles, n_docs)

        def find_neighbours(row: int, candidates: np.ndarray) -> np.ndarray:
            overlap = overlaps[row, candidates].astype(np.int64)
            return candidates[
                100 * overlap
                >= self.percent * (sizes[row] + sizes[candidates] - overlap)
            ]

        return label_components(n_docs, find_neighbours)

    def _shingle_counts(self, words: TokenizedTexts) -> np.ndarray:
        return np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)

    def _shingle_columns(
        self, words: TokenizedTexts, values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one array of word values per shingle position, zero-padded past each text's end."""
        sizes = self._shingle_counts(words)
        starts = concat_ranges(words.starts, sizes)
        ends = np.repeat(words.starts + words.counts, sizes)
        for offset in range(self.shingle_words):
            yield values.take(starts + offset, mode="clip") * (starts + offset < ends)


def overlap_counts(set_ids: np.ndarray, items: np.ndarray, n_sets: int) -> np.ndarray:
    """Compute the intersection size of each pair of different sets using an inverted index."""
    order = np.argsort(items)
    set_ids = set_ids[order]
    list_ids = np.cumsum(run_start_mask(items[order]))
    is_long = np.bincount(list_ids)[list_ids] > SHORT_LIST

    counts = np.zeros(n_sets * n_sets, np.int32)
    short_set_ids = set_ids[~is_long]
    short_list_ids = list_ids[~is_long]
    for gap in range(1, min(SHORT_LIST, n_sets)):
        pair_starts = np.flatnonzero(short_list_ids[gap:] == short_list_ids[:-gap])
        np.add.at(
            counts,
            short_set_ids[pair_starts] * n_sets + short_set_ids[pair_starts + gap],
            np.int32(1),
        )
    counts = counts.reshape(n_sets, n_sets)
    counts = counts + counts.T

    set_ids = set_ids[is_long]
    list_ids = np.cumsum(run_start_mask(list_ids[is_long])) - 1
    while len(list_ids):
        batch_end = np.searchsorted(list_ids, LISTS_PER_PRODUCT)
        incidence = np.zeros((n_sets, list_ids[batch_end - 1] + 1), np.float32)
        incidence[set_ids[:batch_end], list_ids[:batch_end]] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
        set_ids = set_ids[batch_end:]
        list_ids = list_ids[batch_end:] - LISTS_PER_PRODUCT
    return counts


def label_components(
    n_nodes: int, find_neighbours: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each node with the smallest index in its component. Visited nodes are not retested."""
    labels = np.full(n_nodes, -1)
    for root in range(n_nodes):
        if labels[root] >= 0:
            continue
        labels[root], frontier = root, [root]
        while frontier and len(unvisited := np.flatnonzero(labels < 0)):
            neighbours = find_neighbours(frontier.pop(), unvisited)
            labels[neighbours] = root
            frontier += neighbours.tolist()
    return labels
