"""Split texts into dictionary-encoded words so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickmart.llm.ragged import as_lists, as_strings, lengths_to_offsets, utf8_bytes


@dataclass(frozen=True)
class EncodedWords:
    """Texts encoded as indices into ``distinct``. Text ``i`` starts at ``codes[offsets[i]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Look up each word in ``lists`` (one list per distinct word) and concatenate per text."""
        gathered = lists.take(self.codes)
        return as_lists(gathered.values, gathered.offsets.to_numpy()[self.offsets])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Look up each word in ``values`` (one row per distinct word) and sum per text."""
        sums = np.zeros((len(self.counts), values.shape[1]))
        for row, (start, stop) in enumerate(pairwise(self.offsets.tolist())):
            sums[row] = values.take(self.codes[start:stop], axis=0).sum(
                axis=0, dtype=np.float64
            )
        return sums

    def where(self, mask: pa.BooleanArray) -> EncodedWords:
        """Keep only the distinct words selected by ``mask``, along with their occurrences."""
        word_mask = mask.to_numpy(zero_copy_only=False)
        if word_mask.all():
            return self
        code_mask = word_mask[self.codes]
        codes = (np.cumsum(word_mask) - 1)[self.codes[code_mask]]
        return EncodedWords(
            self.distinct.filter(mask),
            codes,
            lengths_to_offsets(code_mask)[self.offsets],
        )


def split_at_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace, dropping empty strings."""
    words = _from_lists(pc.utf8_split_whitespace(texts))
    return words.where(pc.greater(pc.binary_length(words.distinct), 0))


def extract_letter_runs(texts: pa.Array) -> EncodedWords:
    """Extract lowercased runs of letters, including their combining marks."""
    tokens = split_at_whitespace(texts)
    parts = _from_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    )
    parts = parts.where(pc.match_substring_regex(parts.distinct, r"\pL"))
    codes = tokens.expand(as_lists(parts.codes, parts.offsets))
    return EncodedWords(
        parts.distinct, codes.values.to_numpy(), codes.offsets.to_numpy()
    )


def split_at_offsets(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split each text into segments that concatenate back to the original.

    ``find_boundaries`` takes the concatenated bytes of all texts and returns segment start offsets.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(data)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        as_strings(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine element hashes into one hash per sliding window of ``width`` elements."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes


def _from_lists(lists: pa.ListArray) -> EncodedWords:
    return _dictionary_encode(
        lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())
    )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
