"""Pigeonhole-based candidate filtering for the Jaccard similarity join (after Deng, Li, Wen and Feng, 2015).

Similar sets have a small symmetric difference. If shingles are hash-partitioned into more segments than the size of
that difference, some segments must match. An exact probe finds candidates with an identical segment; also probing its
one-deletion neighbours finds those that differ there by one shingle. A missed set therefore differs by at least one
shingle per exact probe and two per neighbour probe. To find every match, it is enough to allocate one more probe unit
than the maximum allowed difference, choosing the cheapest posting lists.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm import ragged
from adtally.llm.words import Words, mix64

MIN_BAND_RATIO = Fraction(5, 4)
MAX_SET_SIZE = 2**31


def build_shingle_sets(
    texts: pa.Array, width: int, exact: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and their offsets. Uses hashes, or batch-local IDs if ``exact``."""
    words = Words(pc.ascii_lower(texts))
    starts = np.flatnonzero((words.remaining >= width) | (words.positions == 0))
    shingles = (words.window_codes(width) if exact else words.window_hashes(width))[
        starts
    ]
    offsets = np.searchsorted(starts, words.bounds)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = ragged.find_run_offsets(shingles, words.texts[starts])[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


@dataclass(frozen=True)
class SegmentedSets:
    """Sets partitioned into segments: segment ``keys``, per-set offsets (``bounds``) and each shingle's segment index."""

    keys: np.ndarray
    bounds: np.ndarray
    segment_of_shingle: np.ndarray


@dataclass(frozen=True)
class SegmentationScheme:
    """Segmentation by size band. Each set is indexed in its own band and probes for matches of equal or smaller size.

    Matches fall in the same band or the previous one. The ``below`` argument selects which, and is always 0 or 1.
    """

    width: int
    threshold: Fraction

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band. The first band contains only the empty set."""
        upper_bounds = [0, 1]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(1 / self.threshold, MIN_BAND_RATIO))
            )
        return np.array(upper_bounds)

    def bands(self, sizes: np.ndarray, below: int) -> np.ndarray:
        return np.maximum(np.searchsorted(self.band_tops, sizes) - below, 0)

    def are_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def reaches(self, sizes: np.ndarray, below: int) -> np.ndarray:
        """Return whether the target band includes set sizes that could meet the similarity threshold."""
        return (sizes > 0) & self.are_similar(
            self.band_tops[self.bands(sizes, below)], sizes
        )

    def distance_to_any(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set and any match."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def distance_to_smaller(self, sizes: np.ndarray, below: int) -> np.ndarray:
        """Return the maximum symmetric difference from a match of equal or smaller size in the target band."""
        combined_sizes = sizes + np.minimum(
            sizes, self.band_tops[self.bands(sizes, below)]
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_sizes * (denominator - numerator) // (denominator + numerator)

    def segment_counts(self, sizes: np.ndarray, below: int) -> np.ndarray:
        """Return the pigeonhole minimum plus an eighth, so that probes can skip empty and boilerplate segments."""
        distance = self.distance_to_any(self.band_tops[self.bands(sizes, below)])
        return distance + distance // 8 + 2

    def segments_to_share(self, sizes: np.ndarray, below: int) -> np.ndarray:
        """Return the minimum number of segments that a set shares with any match in the target band."""
        distance = (
            self.distance_to_smaller(sizes, below)
            if below
            else self.distance_to_any(sizes)
        )
        return self.segment_counts(sizes, below) - distance

    def segment(
        self, shingles: np.ndarray, offsets: np.ndarray, below: int
    ) -> SegmentedSets:
        """Partition sets into segments keyed by the salted sum of their shingles, so a deletion is a subtraction."""
        sizes = np.diff(offsets)
        counts = self.segment_counts(sizes, below)
        segment_offsets = ragged.lengths_to_offsets(counts)
        keys = mix64(ragged.expand_ranges(self.bands(sizes, below) << 48, counts))
        local_indices = (shingles % np.repeat(counts.astype(np.uint64), sizes)).astype(
            np.int64
        )
        segment_of_shingle = np.repeat(segment_offsets[:-1], sizes) + local_indices
        np.add.at(keys, segment_of_shingle, shingles)
        return SegmentedSets(keys, segment_offsets, segment_of_shingle)


def allocate_probes(
    exact_costs: np.ndarray, neighbour_costs: np.ndarray, budget: int
) -> np.ndarray:
    """Assign each segment 0 (skip), 1 (exact probe) or 2 units (exact and neighbour probes), lowest cost first."""
    marginal_costs = np.concatenate(
        [exact_costs, np.maximum(exact_costs, neighbour_costs)]
    )
    selected = np.argsort(marginal_costs, kind="stable")[:budget]
    return np.bincount(selected % len(exact_costs), minlength=len(exact_costs))
