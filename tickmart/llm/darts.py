"""Weighted word shingles and their DartMinHash signatures.

A dart is a pseudorandom point with a shingle, a height and an arrival time, derived only from
hashes. It hits a weighted set if its height is below the weight of its shingle in that set. Each
dart also maps to one signature coordinate, which keeps the earliest dart that hits the set. The
probability that the earliest dart to hit either of two sets hits both equals their weighted Jaccard
similarity.

Darts are generated only in regions that the set covers, and only until every coordinate is hit.
A signature of k coordinates therefore costs about ``k log k`` steps plus one per shingle, rather
than k per shingle. See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Weights
here lie between 1 and about 20, so regions are unit squares and need not double in size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmart.llm.batches import split_by_cost
from tickmart.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    parent_indices_and_positions,
)
from tickmart.llm.words import (
    hash_strings,
    hash_windows,
    splitmix64_mix,
    split_at_whitespace,
)

_REGIONS_PER_BATCH = 1 << 15
_NO_HIT = np.iinfo(np.int64).max

# The number of darts in a region is Poisson(1), looked up by 16 bits of the region's hash.
_DARTS_IN_REGION = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """CSR layout: set ``i``'s sorted ``elements`` and their ``weights`` start at ``offsets[i]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        set_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.elements[set_slice], self.weights[set_slice]

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(
            parent_indices(np.diff(self.offsets)), self.weights, len(self)
        )


def weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Hash lowercased shingles of ``width`` words, weighting ``n`` occurrences as ``1 + ln n``.

    Words are split on whitespace. A shorter text yields one shingle, or none if it has no words.
    Log scaling keeps one repeated line from dominating the rest of a text.
    """
    words = split_at_whitespace(texts)
    hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width - 1), 0)
    windows = hash_windows(padded, width)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    offsets = lengths_to_offsets(counts)
    shingles = np.zeros(offsets[-1], np.uint64)
    for start, (out_start, out_stop) in zip(
        starts.tolist(), pairwise(offsets.tolist())
    ):
        shingles[out_start:out_stop] = np.sort(
            windows[start : start + out_stop - out_start]
        )
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(run_starts))
    return WeightedSets(
        shingles[run_starts[:-1]], weights, np.searchsorted(run_starts, offsets)
    )


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity of two non-empty sets: sum(min) / sum(max)."""
    (elements, weights), (other_elements, other_weights) = left, right
    indices = np.minimum(elements.searchsorted(other_elements), len(elements) - 1)
    intersection = np.minimum(weights[indices], other_weights)[
        elements[indices] == other_elements
    ].sum()
    return intersection / (weights.sum() + other_weights.sum() - intersection)


def dart_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return each set's signature: one byte of the earliest dart per coordinate; 255s if empty."""
    totals = sets.totals()
    min_arrivals = np.full((len(sets), n_hashes), _NO_HIT)
    start_times = np.zeros(len(sets))
    pending = np.flatnonzero(totals)
    # This many hits fill every coordinate for two thirds of sets; the rest resume in later rounds.
    target_hits = n_hashes * (math.log(n_hashes) + 1)
    while len(pending):
        end_times = start_times[pending] + target_hits / totals[pending]
        end_times = np.where(end_times > 0.5, np.rint(end_times), end_times)
        end_times = np.where(end_times > start_times[pending], end_times, end_times + 1)
        for batch in split_by_cost(totals[pending] + target_hits, _REGIONS_PER_BATCH):
            _throw_darts(
                sets,
                pending[batch],
                start_times[pending[batch]],
                end_times[batch],
                min_arrivals,
            )
        start_times[pending] = end_times
        pending = pending[(min_arrivals[pending] == _NO_HIT).any(axis=1)]
        target_hits = 2 * n_hashes
    return min_arrivals.astype(np.uint8)


def _throw_darts(
    sets: WeightedSets,
    set_indices: np.ndarray,
    start_times: np.ndarray,
    end_times: np.ndarray,
    min_arrivals: np.ndarray,
) -> None:
    """Update ``min_arrivals`` in place with the darts that hit each given set in its time range."""
    parents, positions = parent_indices_and_positions(
        np.diff(sets.offsets)[set_indices]
    )
    positions += sets.offsets[set_indices][parents]
    weights = sets.weights[positions]
    first_slot = start_times.astype(np.int64)
    n_slots = np.ceil(end_times).astype(np.int64) - first_slot

    # A strip spans one unit of an element's height; a region is one time slot of a strip.
    elements, levels = parent_indices_and_positions(np.ceil(weights).astype(np.int64))
    strip_seeds = splitmix64_mix(sets.elements[positions])[elements] + (
        levels << 48
    ).view(np.uint64)
    strip_parents = parents[elements]
    coverage = weights[elements] - levels
    strips, slots = parent_indices_and_positions(n_slots[strip_parents])
    slots += first_slot[strip_parents][strips]
    region_seeds = splitmix64_mix(strip_seeds[strips] + slots.view(np.uint64))

    regions, dart_indices = parent_indices_and_positions(
        _DARTS_IN_REGION[region_seeds.astype(np.uint16)]
    )
    darts = splitmix64_mix(region_seeds[regions] + dart_indices.view(np.uint64)).view(
        np.int64
    )
    strips = strips[regions]
    parents = strip_parents[strips]

    # Bit layout from the lowest bit: fingerprint (8), time (26), coordinate (16), height (14).
    arrivals = slots[regions] << 34 | darts & ((1 << 34) - 1)
    coordinates = (darts >> 34 & 0xFFFF) * min_arrivals.shape[1] >> 16
    is_hit = (darts >> 50 & 0x3FFF) < (coverage * (1 << 14))[strips]
    is_hit &= arrivals < (end_times * (1 << 34)).astype(np.int64)[parents]
    flat_indices = (set_indices * min_arrivals.shape[1])[parents] + coordinates
    np.minimum.at(min_arrivals.reshape(-1), flat_indices[is_hit], arrivals[is_hit])
