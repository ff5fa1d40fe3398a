"""Byte-level BPE encoding and decoding with a given vocabulary.

Text is split into pre-tokens, which are encoded in two stages. A minimal perfect hash looks up
those that are already in the vocabulary. The rest are merged from their bytes, using a linked
list of parts and a min-heap of adjacent pairs ordered by rank.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from homeroom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
    apply_chunked_udf,
    concat_ranges,
)
from homeroom.llm.perfect_hash import PerfectHash

# The pre-tokenization pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Per-task merge cache limits. Frequent pre-tokens appear early, so they are cached before it fills.
MAX_REMEMBERED, MAX_REMEMBERED_BYTES = 300_000, 48

# Keep chunks small, since every pre-token is briefly materialized as a Python object.
CHUNK_BYTES = 1 << 19


class BytePairCodec:
    """Column expressions that convert text to token ids and back, without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._whole_tokens = PerfectHash(self._tokens)
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        return apply_chunked_udf(
            self.encode_texts, sanitize_text(text), "array<int>", CHUNK_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array, null id or unknown id yields null."""
        return apply_chunked_udf(self.decode_ids, ids, "binary", CHUNK_BYTES)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["token_ids", "decoded"]
            )

        return_type = "struct<token_ids: array<int>, decoded: binary>"
        return apply_chunked_udf(
            encode_and_decode, sanitize_text(text), return_type, CHUNK_BYTES
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, encoding each distinct pre-token in the chunk once."""
        split_texts = [self._pattern.findall(text) for text in texts.to_pylist()]
        pretokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        codes = pretokens.indices.to_numpy()
        ids, starts, sizes = self._resolve(pretokens.dictionary)
        offsets = sizes_to_offsets(sizes[codes])[
            sizes_to_offsets([len(parts) for parts in split_texts])
        ]
        return to_list_array(
            ids[concat_ranges(starts[codes], sizes[codes])], np.diff(offsets)
        )

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(pc.index_in(ids.flatten(), pa.array(self._ids)))
        decoded = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _resolve(
        self, pretokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each pre-token's start and size within it."""
        vocab_indices = self._whole_tokens.find(pretokens)
        needs_merge = vocab_indices < 0
        merged = self._merge_all(
            pretokens.filter(needs_merge).to_numpy(zero_copy_only=False)
        )
        starts = np.arange(len(pretokens))
        sizes = np.ones(len(pretokens), np.int64)
        sizes[needs_merge] = (
            np.fromiter(map(len, merged), np.int64) // self._ids.itemsize
        )
        starts[needs_merge] = len(pretokens) + sizes_to_offsets(sizes[needs_merge])[:-1]
        ids = np.concatenate(
            [self._ids[vocab_indices], np.frombuffer(b"".join(merged), np.int32)]
        )
        return ids, starts, sizes

    def _merge_all(self, pretokens: np.ndarray) -> list[bytes]:
        """Apply BPE merges to each pre-token and return its ids packed as 32-bit integers."""
        cache, results = self._remembered, []
        for pretoken in pretokens:
            packed_ids = cache.get(pretoken)
            if packed_ids is None:
                packed_ids = array("i", merge_bytes(pretoken, self._ranks)).tobytes()
                if (
                    len(cache) < MAX_REMEMBERED
                    and len(pretoken) <= MAX_REMEMBERED_BYTES
                ):
                    cache[pretoken] = packed_ids
            results.append(packed_ids)
        return results


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank and then leftmost first, in O(n log n) for n bytes.

    Part boundaries form a doubly linked list through ``next_pos`` and ``prev_pos``. A heap entry
    is stale if its range no longer covers exactly two parts.
    """
    size, get_rank = len(pretoken), ranks.get
    next_pos = [*range(1, size + 1), -1]
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        left, right = prev_pos[start], next_pos[end]
        if left >= 0 and (rank := get_rank(pretoken[left:end])) is not None:
            heappush(heap, (rank, left, end))
        if right >= 0 and (rank := get_rank(pretoken[start:right])) is not None:
            heappush(heap, (rank, start, right))
    return [
        ranks[pretoken[start:end]] for start, end in enumerate(next_pos) if end >= 0
    ]
