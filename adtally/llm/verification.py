"""Build connected components from the Jaccard join's inverted lists without enumerating the pairs in any list.

Sets are sorted to co-locate those that share lists, then split into blocks of bounded size. Each task processes a
*tile*: the sets from two blocks that co-occur in a list. It skips pairs that are already connected, and starts with
the most *central* sets, those in the most and longest lists, such as the original of many near-duplicates. Such a
cluster therefore costs about one comparison per member.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce

from adtally.llm import ragged
from adtally.llm.runtime import checkpoint_to_storage
from adtally.llm.segments import SegmentationScheme, build_shingle_sets
from adtally.llm.words import mix64
from adtally.operators.components import connected_components
from adtally.operators.frames import aggregate
from adtally.operators.ordering import with_running_totals

SHINGLES_PER_BLOCK = 400_000
# Added to each set's shingle count when sizing blocks, which also bounds the number of tiny sets in a block.
SET_OVERHEAD = 100


class _InvertedIndex:
    """Maps each set's query keys to the sets indexed under those keys."""

    def __init__(self, query_keys: pa.Array, index_keys: pa.Array):
        keys, offsets = ragged.from_lists(index_keys)
        order = np.argsort(keys.to_numpy())
        keys = keys.to_numpy()[order]
        self._members = ragged.parent_indices(offsets)[order]
        query_keys, self._bounds = ragged.from_lists(query_keys)
        self._starts = np.searchsorted(keys, query_keys.to_numpy())
        self._lengths = (
            np.searchsorted(keys, query_keys.to_numpy(), "right") - self._starts
        )

    def met_by(self, own: int) -> np.ndarray:
        query_slice = slice(*self._bounds[own : own + 2])
        return self._members[
            ragged.expand_ranges(self._starts[query_slice], self._lengths[query_slice])
        ]


class _Tile:
    """Shingle sets sorted by descending centrality, with their inverted indexes and current component labels."""

    def __init__(self, tile: pa.Table, scheme: SegmentationScheme):
        (sets,) = (
            tile.sort_by([("centrality", "descending"), ("doc_id", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        self.sets, self.scheme = sets, scheme
        self.shingles, self.bounds = build_shingle_sets(
            sets["text"], scheme.width, exact=True
        )
        self.sizes = np.diff(self.bounds)
        self.marks = np.zeros(self.shingles.max() + 1, bool)
        self.components = sets["component"].to_numpy().copy()
        self.lookups = _InvertedIndex(sets["probes"], sets["posts"]), _InvertedIndex(
            sets["posts"], sets["probes"]
        )

    def candidates(self, own: int) -> np.ndarray:
        """Return earlier sets that have a probe match with set ``own`` in either direction and pass the size filter."""
        is_match = np.zeros(len(self.sizes), bool)
        for lookup in self.lookups:
            is_match[lookup.met_by(own)] = True
        matches = np.flatnonzero(is_match[:own])
        size = self.sizes[own]
        return matches[
            self.scheme.are_similar(
                np.minimum(self.sizes[matches], size),
                np.maximum(self.sizes[matches], size),
            )
        ]

    @cached_property
    def parities(self) -> np.ndarray:
        """Per-set parity bitmaps, with about twice as many bits as the mean set size. Each shingle toggles one bit."""
        n_words = int(self.sizes.mean()) // 32 + 1
        words, bits = np.divmod(
            mix64(self.shingles) % np.uint64(64 * n_words), np.uint64(64)
        )
        parities = np.zeros((len(self.sizes), n_words), np.uint64)
        np.bitwise_xor.at(
            parities, (ragged.parent_indices(self.bounds), words), np.uint64(1) << bits
        )
        return parities

    def may_link(self, own: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that pass the bitmap filter.

        The Hamming distance between two bitmaps is a lower bound on the number of differing shingles. This prunes near
        misses, such as filled-in forms.
        """
        hamming_distances = np.bitwise_count(
            self.parities[candidates] ^ self.parities[own]
        ).sum(axis=1, dtype=np.int64)
        size_sums = self.sizes[own] + self.sizes[candidates]
        return self.scheme.are_similar(
            size_sums - hamming_distances, size_sums + hamming_distances
        )

    def partners(
        self, own: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the Jaccard threshold with set ``own``, and their similarities."""
        candidates = candidates[self.may_link(own, candidates)]
        shingles = self.shingles[self.bounds[own] : self.bounds[own + 1]]
        self.marks[shingles] = True
        is_shared = self.marks[
            self.shingles[
                ragged.expand_ranges(self.bounds[candidates], self.sizes[candidates])
            ]
        ]
        self.marks[shingles] = False
        intersection_sizes = ragged.sum_by_sequence(
            is_shared, ragged.lengths_to_offsets(self.sizes[candidates])
        )
        union_sizes = self.sizes[own] + self.sizes[candidates] - intersection_sizes
        is_similar = self.scheme.are_similar(intersection_sizes, union_sizes)
        return candidates[is_similar], (intersection_sizes / union_sizes)[is_similar]

    def connect(self, own: int) -> None:
        """Verify a set's candidates in growing batches and merge matching components, skipping any already connected."""
        candidates, batch_size = self.candidates(own), 2
        while len(
            candidates := candidates[
                self.components[candidates] != self.components[own]
            ]
        ):
            matches, _ = self.partners(own, candidates[:batch_size])
            if len(matches):
                labels_to_merge = self.components[[own, *matches]]
                self.components[np.isin(self.components, labels_to_merge)] = (
                    labels_to_merge.min()
                )
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size


def _find_tile_component_edges(tile: _Tile) -> pa.Table:
    """Merge components within the tile and return an edge from each changed component label to its new label."""
    for set_index in range(len(tile.sets)):
        tile.connect(set_index)
    initial_components = tile.sets["component"].to_numpy()
    return pa.table({"a": initial_components, "b": tile.components}).filter(
        initial_components != tile.components
    )


def _find_tile_pairs(tile: _Tile) -> Iterator[pa.RecordBatch]:
    """Yield similar pairs across the tile's two blocks, or within its only block, so each pair comes from one tile."""
    doc_ids = tile.sets["doc_id"].to_numpy()
    blocks = tile.sets["block"].to_numpy()
    opposite_blocks = blocks.min() + blocks.max() - blocks
    for set_index, doc_id in enumerate(doc_ids):
        candidates = tile.candidates(set_index)
        matches, similarity = tile.partners(
            set_index, candidates[blocks[candidates] == opposite_blocks[set_index]]
        )
        pair_ids = {
            "a": np.minimum(doc_ids[matches], doc_id),
            "b": np.maximum(doc_ids[matches], doc_id),
        }
        if len(matches):
            yield pa.record_batch(pair_ids | {"similarity": similarity})


def _get_candidate_list_members(sets: DataFrame) -> DataFrame:
    """Return the members of lists that contain a candidate pair, with the list's ``length`` and lowest ID, ``leader``."""
    probes = sets.selectExpr("doc_id", "explode(probes) AS list", "true AS is_probe")
    postings = probes.union(sets.selectExpr("doc_id", "explode(posts)", "false"))
    list_stats = aggregate(
        postings,
        ["list"],
        "min(doc_id) AS leader",
        "count(*) AS length",
        "min(doc_id) < max(doc_id) AND min(is_probe) < max(is_probe) AS has_pair",
    )
    return postings.join(
        checkpoint_to_storage(list_stats.filter("has_pair")), "list"
    ).drop("has_pair")


def _init_components(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Initialize each set as a singleton ``component``, with its ``weight`` and co-location sort key, ``home``."""
    sort_keys = aggregate(
        members,
        ["doc_id"],
        "min(leader) AS home",
        "sum(IF(is_probe, 0, length)) AS centrality",
    )
    weights = sets.selectExpr(
        "doc_id", f"n_shingles + {SET_OVERHEAD} AS weight", "doc_id AS component"
    )
    return checkpoint_to_storage(sort_keys.join(weights, "doc_id"))


def _assign_blocks(
    members: DataFrame, components: DataFrame, order_by: str = "centrality DESC"
) -> DataFrame:
    """Assign sets to blocks and return the list members with their ``block`` and ``component``."""
    running_totals = with_running_totals(
        components, ["home", order_by, "doc_id"], {"weight_before": "weight"}, {}
    )
    blocks = running_totals.selectExpr(
        "doc_id",
        "component",
        "centrality",
        f"weight_before DIV {SHINGLES_PER_BLOCK} AS block",
    )
    return checkpoint_to_storage(
        members.select("list", "doc_id").join(blocks, "doc_id")
    )


def _group_into_tiles(
    sets: DataFrame, assignments: DataFrame, pivots: DataFrame
) -> GroupedData:
    """Group sets into tiles that pair each list's ``pivot`` blocks with all of that list's blocks."""
    tiles = assignments.select("list", "block").distinct().join(pivots, "list")
    tile_blocks = tiles.selectExpr(
        "list", "least(block, pivot) AS low", "greatest(block, pivot) AS high"
    ).distinct()
    tile_blocks = tile_blocks.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS block"
    )
    tile_members = (
        assignments.join(tile_blocks, ["list", "block"]).drop("list").distinct()
    )
    return tile_members.join(sets, "doc_id").groupBy("low", "high")


def _merge_components(
    sets: DataFrame,
    components: DataFrame,
    assignments: DataFrame,
    pivots: DataFrame,
    scheme: SegmentationScheme,
) -> DataFrame:
    """Update the component labels using the edges found in the tiles for ``pivots``."""
    edges = _group_into_tiles(sets, assignments, pivots).applyInArrow(
        lambda tile: _find_tile_component_edges(_Tile(tile, scheme)),
        "a bigint, b bigint",
    )
    label_mapping = checkpoint_to_storage(connected_components(edges)).toDF(
        "component", "merged"
    )
    updated = components.join(label_mapping, "component", "left").withColumn(
        "component", coalesce("merged", "component")
    )
    return checkpoint_to_storage(updated.drop("merged"))


def _stray_blocks(assignments: DataFrame) -> DataFrame:
    """For each list, return the blocks that have members outside its largest component."""
    component_sizes = aggregate(assignments, ["list", "component"], "count(*) AS n")
    largest_components = checkpoint_to_storage(
        aggregate(component_sizes, ["list"], "max_by(component, n) AS largest")
    )
    return (
        assignments.join(largest_components, "list")
        .filter("component != largest")
        .selectExpr("list", "block AS pivot")
        .distinct()
    )


def find_verified_components(sets: DataFrame, scheme: SegmentationScheme) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each set with a candidate match through its ``probes`` or ``posts``.

    The first pass compares each list's first block with all of its blocks, which is linear and resolves nearly every
    list. For lists that still span several components, a second pass compares the remaining members outside the
    largest component with all the others.
    """
    members = checkpoint_to_storage(_get_candidate_list_members(sets))
    components = _init_components(sets, members)
    assignments = _assign_blocks(members, components)
    first_blocks = checkpoint_to_storage(
        aggregate(assignments, ["list"], "min(block) AS pivot")
    )
    components = _merge_components(sets, components, assignments, first_blocks, scheme)

    remaining_members = checkpoint_to_storage(
        assignments.join(first_blocks, "list")
        .filter("block > pivot")
        .select("list", "doc_id")
    )
    list_status = aggregate(
        remaining_members.join(components, "doc_id"),
        ["list"],
        "min(component) < max(component) AS is_open",
    )
    unresolved_lists = checkpoint_to_storage(list_status.filter("is_open"))
    if not unresolved_lists.isEmpty():
        assignments = _assign_blocks(
            remaining_members.join(unresolved_lists, "list"), components, "component"
        )
        components = _merge_components(
            sets, components, assignments, _stray_blocks(assignments), scheme
        )
    return components.select("doc_id", "component")


def find_verified_pairs(sets: DataFrame, scheme: SegmentationScheme) -> DataFrame:
    """Return all similar pairs among the candidate sets. This requires comparing every pair of blocks in each list."""

    def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_tile_pairs(_Tile(pa.Table.from_batches(batches), scheme))

    members = checkpoint_to_storage(_get_candidate_list_members(sets))
    assignments = _assign_blocks(members, _init_components(sets, members))
    tiles = _group_into_tiles(
        sets, assignments, assignments.selectExpr("list", "block AS pivot").distinct()
    )
    return tiles.applyInArrow(verify_tile, "a bigint, b bigint, similarity double")
