"""Vectorized word tokenization and Rabin-Karp rolling hashes for chunks of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from homeroom.llm.batches import sizes_to_offsets, concat_ranges

# An odd 64-bit multiplier: 2 ** 64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# The multipliers of the SplitMix64 output function.
HASH_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: flat ``codes`` into ``vocabulary``, with ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric words."""
        raw = cls.split(texts)
        lowercased = pc.utf8_lower(raw.vocabulary)
        subtokens = cls._from_lists(
            pc.split_pattern_regex(lowercased, NON_ALPHANUMERIC_PATTERN)
        )
        sizes = subtokens.counts[raw.codes]
        codes = subtokens.codes[concat_ranges(subtokens.starts[raw.codes], sizes)]
        return cls(
            subtokens.vocabulary,
            codes,
            np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(raw.counts)]),
        )

    @classmethod
    def _from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), np.diff(offsets))

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word in ``codes``."""
        return sizes_to_offsets(self.counts)[:-1]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and count of each text's sliding windows of ``width`` words."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.starts, window_counts), window_counts


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    hash_fn = xxhash.xxh3_64_intdigest
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([hash_fn(value, seed) for value in values], dtype=np.uint64)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2 ** 64, of each window of ``width`` word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:n_windows].copy()
    for offset in range(1, width):
        result *= HASH_BASE
        result += hashes[offset : offset + n_windows]
    return result


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * HASH_MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * HASH_MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
