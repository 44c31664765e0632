"""An exact Jaccard self-join on word shingles that assigns each document to a group of near-duplicates.

1. Deduplicate identical shingle sets, using the smallest ``doc_id`` as the representative.
2. Match each set's segments against all others, and prune sets that share too few to reach the threshold.
3. Build an inverted index of the remaining sets' segments and one-deletion neighbours. Use the posting list lengths
   to select the cheapest lists guaranteed to contain all matches (``segments``).
4. Verify sets that share a posting list by comparing them word by word (``verification``).
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from adtally.llm import parcels, ragged
from adtally.llm.runtime import (
    unique_column_name,
    map_texts,
    checkpoint_to_storage,
    apply_arrow_udf,
    expand_struct,
)
from adtally.llm.segments import SegmentationScheme, allocate_probes, build_shingle_sets
from adtally.llm.verification import find_verified_components, find_verified_pairs
from adtally.operators.frames import aggregate

BAND_OFFSETS = (0, 1)
PROFILE_SCHEMA = "n_shingles bigint, digest binary, to_share array<bigint>"
SEGMENT_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("below", "u1"), ("is_shared", "?")]
)
SHARED_COUNTS_SCHEMA = "doc_id bigint, own bigint, below bigint"
INDEX_ENTRY_SCHEMA = (
    "key bigint, doc_id bigint, below int, segment int, is_whole boolean"
)


def _profile_texts(scheme: SegmentationScheme, texts: pa.Array) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, scheme.width)
    sizes = np.diff(offsets)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    min_shared = np.column_stack(
        [scheme.segments_to_share(sizes, band_offset) for band_offset in BAND_OFFSETS]
    )
    return ragged.to_struct(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        to_share=ragged.to_lists(
            min_shared.ravel(), len(BAND_OFFSETS) * np.arange(len(offsets))
        ),
    )


def _select_sets(
    shingles: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets)
    return shingles[np.repeat(mask, sizes)], ragged.lengths_to_offsets(sizes[mask])


def _build_segment_records(
    scheme: SegmentationScheme, docs: pa.RecordBatch
) -> np.ndarray:
    """Build segment records with truncated keys. A hash collision can only add candidates for the exact steps."""
    shingles, offsets = build_shingle_sets(docs["text"], scheme.width)
    records_by_band = []
    for band_offset in BAND_OFFSETS:
        is_eligible = scheme.reaches(np.diff(offsets), band_offset)
        segmented = scheme.segment(
            *_select_sets(shingles, offsets, is_eligible), band_offset
        )
        segments = np.zeros(len(segmented.keys), SEGMENT_DTYPE)
        segments["key"] = segmented.keys >> np.uint64(16)
        segments["doc_id"] = np.repeat(
            docs["doc_id"].to_numpy()[is_eligible], np.diff(segmented.bounds)
        )
        segments["below"] = band_offset
        records_by_band.append(segments)
    return np.concatenate(records_by_band)


def _deduplicate_segments(segments: np.ndarray) -> np.ndarray:
    """Mark duplicate segments as shared in place and return a mask of one per key, preferring band offset 0."""
    order = np.argsort(2 * segments["key"] + segments["below"])
    run_offsets = ragged.find_run_offsets(segments["key"][order])
    segments["is_shared"][order] |= np.repeat(
        np.diff(run_offsets) > 1, np.diff(run_offsets)
    )
    keep_mask = np.zeros(len(segments), bool)
    keep_mask[order[run_offsets[:-1]]] = True
    return keep_mask


def _count_shared_segments(segments: np.ndarray) -> pa.RecordBatch:
    """Count shared segments per document and band.

    Equal segments are shared if at least one belongs to the band. Probes from the band above do not match each other.
    """
    order = np.argsort(segments["key"])
    run_offsets = ragged.find_run_offsets(segments["key"][order])
    has_match = (np.diff(run_offsets) > 1) & (
        np.minimum.reduceat(segments["below"][order], run_offsets[:-1]) == 0
    )
    shared = segments[
        order[np.repeat(has_match, np.diff(run_offsets)) | segments["is_shared"][order]]
    ]
    doc_ids, doc_indices = np.unique(shared["doc_id"], return_inverse=True)
    own_counts, lower_counts = (
        np.bincount(doc_indices[shared["below"] == band], minlength=len(doc_ids))
        for band in BAND_OFFSETS
    )
    return pa.record_batch(
        {"doc_id": doc_ids, "own": own_counts, "below": lower_counts}
    )


def _filter_candidate_sets(
    sets: DataFrame, scheme: SegmentationScheme, total_shingles: int
) -> DataFrame:
    """Keep the sets that share enough segments for a possible match. ``is_open`` flags the qualifying bands."""
    max_segments = (
        int(len(BAND_OFFSETS) * scheme.segment_counts(np.array(1000), 0))
        * total_shingles
        // 1000
    )
    route = parcels.plan_shuffle_route(max_segments)
    packets = parcels.build_packets(
        sets.select("doc_id", "text"),
        partial(_build_segment_records, scheme),
        _deduplicate_segments,
        route,
    )
    counts = parcels.shuffle_and_reduce(
        packets,
        route,
        SEGMENT_DTYPE,
        _count_shared_segments,
        SHARED_COUNTS_SCHEMA,
        _deduplicate_segments,
    )
    shared_counts = aggregate(
        counts, ["doc_id"], "array(sum(own), sum(below)) AS shared"
    )
    return (
        sets.join(shared_counts, "doc_id")
        .selectExpr(
            "doc_id",
            "text",
            "n_shingles",
            "zip_with(shared, to_share, (n, least) -> n >= least) AS is_open",
        )
        .filter("array_contains(is_open, true)")
        .dropDuplicates(["doc_id"])
    )


def _build_index_entries(
    scheme: SegmentationScheme, suspects: pa.RecordBatch
) -> pa.RecordBatch:
    """Build index entries for each set's full segments and their one-deletion neighbours in every qualifying band."""
    all_shingles, all_offsets = build_shingle_sets(suspects["text"], scheme.width)
    is_eligible = (
        suspects["is_open"].flatten().to_numpy(False).reshape(-1, len(BAND_OFFSETS))
    )
    entries_by_band = []
    for band_offset in BAND_OFFSETS:
        shingles, offsets = _select_sets(
            all_shingles, all_offsets, is_eligible[:, band_offset]
        )
        segmented = scheme.segment(shingles, offsets, band_offset)
        keys = np.concatenate(
            [segmented.keys, segmented.keys[segmented.segment_of_shingle] - shingles]
        )
        segment_indices = np.concatenate(
            [np.arange(len(segmented.keys)), segmented.segment_of_shingle]
        )
        set_indices = ragged.parent_indices(segmented.bounds)[segment_indices]
        entries = {
            "key": keys.view(np.int64),
            "doc_id": suspects["doc_id"].to_numpy()[is_eligible[:, band_offset]][
                set_indices
            ],
            "below": np.full(len(keys), band_offset, np.int32),
            "segment": (segment_indices - segmented.bounds[set_indices]).astype(
                np.int32
            ),
            "is_whole": np.arange(len(keys)) < len(segmented.keys),
        }
        entries_by_band.append(pa.record_batch(entries))
    return pa.concat_batches(entries_by_band)


def _select_posting_lists(
    scheme: SegmentationScheme, hits: pa.Array, sizes: pa.Array
) -> pa.Array:
    """Select the posting lists that each set searches (``probes``) and is added to (``posts``).

    A key identifies the list of sets that contain it as a full segment. Its bitwise complement identifies the list of
    sets that contain it as a one-deletion neighbour.
    """
    hits, offsets = ragged.from_lists(hits)
    key, band_offset, segment, is_whole, n_whole, n_shortened = (
        field.to_numpy(False) for field in hits.flatten()
    )
    exact_cost = np.where(is_whole, n_whole - (band_offset == 0), 0)
    neighbour_cost = np.where(is_whole, n_shortened, n_whole)
    allocation = np.zeros(len(hits), np.int64)
    for band in BAND_OFFSETS:
        counts = scheme.segment_counts(sizes.to_numpy(), band).tolist()
        distances = scheme.distance_to_smaller(sizes.to_numpy(), band).tolist()
        for (start, end), count, distance in zip(
            pairwise(offsets.tolist()), counts, distances
        ):
            hit_indices = start + np.flatnonzero(band_offset[start:end] == band)
            costs = (
                np.bincount(segment[hit_indices], cost[hit_indices], count)
                for cost in (exact_cost, neighbour_cost)
            )
            allocation[hit_indices] = allocate_probes(*costs, distance + 1)[
                segment[hit_indices]
            ]

    probe_mask = np.column_stack(
        [(allocation >= 1) & (exact_cost > 0), (allocation == 2) & (neighbour_cost > 0)]
    )
    list_keys = np.column_stack([key, np.where(is_whole, ~key, key)])
    return ragged.to_struct(
        probes=ragged.to_lists(
            list_keys[probe_mask],
            ragged.lengths_to_offsets(probe_mask.sum(axis=1))[offsets],
        ),
        posts=ragged.to_lists(
            np.where(is_whole, key, ~key)[band_offset == 0],
            ragged.lengths_to_offsets(band_offset == 0)[offsets],
        ),
    )


def _with_posting_lists(suspects: DataFrame, scheme: SegmentationScheme) -> DataFrame:
    entries = map_texts(
        suspects, partial(_build_index_entries, scheme), INDEX_ENTRY_SCHEMA
    )
    list_lengths = aggregate(
        entries,
        ["key"],
        "count_if(below = 0 AND is_whole) AS n_whole",
        "count_if(below = 0 AND NOT is_whole) AS n_shortened",
        "count(*) > 1 AND bool_or(is_whole) AND min(below) = 0 AS can_meet",
    )
    # Checkpointing the lengths makes this a plain join, so adaptive query execution can split skewed keys.
    hits = aggregate(
        entries.join(checkpoint_to_storage(list_lengths.filter("can_meet")), "key"),
        ["doc_id"],
        "collect_list(struct(key, below, segment, is_whole, n_whole, n_shortened)) AS hits",
    )
    posting_lists = apply_arrow_udf(
        partial(_select_posting_lists, scheme),
        "probes array<bigint>, posts array<bigint>",
        "hits",
        "n_shingles",
    )
    return expand_struct(suspects.join(hits, "doc_id"), posting_lists).select(
        "doc_id", "text", "n_shingles", "probes", "posts"
    )


def _generate_candidates(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame, SegmentationScheme]:
    """Return the documents with their ``representative_id``, the candidate sets with posting lists, and the scheme."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    scheme = SegmentationScheme(width, Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS hash"
    )
    profiled = expand_struct(
        texts, apply_arrow_udf(partial(_profile_texts, scheme), PROFILE_SCHEMA, "text")
    ).drop("text")
    profiles = checkpoint_to_storage(
        aggregate(profiled, ["doc_id"], "min_by(struct(*), hash) AS chosen").select(
            "chosen.*"
        )
    )
    representative_ids = checkpoint_to_storage(
        aggregate(
            profiles.filter("n_shingles > 0"),
            ["digest"],
            "min(doc_id) AS representative_id",
        )
    )
    members = checkpoint_to_storage(
        profiles.join(representative_ids, "digest", "left")
        .withColumnRenamed("hash", "chosen_hash")
        .drop("digest")
    )

    representatives = members.filter("doc_id = representative_id")
    total_shingles = representatives.selectExpr("coalesce(sum(n_shingles), 0)").first()[
        0
    ]
    # Comparing the hashes with XOR keeps doc_id as the only join key, so the texts are shuffled only once.
    sets = texts.join(representatives, "doc_id").filter("hash ^ chosen_hash = 0")
    candidates = checkpoint_to_storage(
        _filter_candidate_sets(sets, scheme, total_shingles)
    )
    return (
        members,
        checkpoint_to_storage(_with_posting_lists(candidates, scheme)),
        scheme,
    )


def find_similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles``, ``component_id`` and ``representative_id``.

    A document's shingles are its distinct sequences of ``width`` words, with ASCII letters lowercased; a shorter text
    is one shingle. Documents match when their Jaccard similarity is at least ``threshold``, interpreted as an exact
    decimal. ``component_id`` is the smallest id in the connected component, and ``representative_id`` is the smallest
    id with an identical shingle set.

    A text that is null or has no words never matches. Rows that share a ``doc_id`` count as one document, using one of
    their texts, chosen deterministically. Rows with a null ``doc_id`` and all other columns are ignored.
    """
    members, candidates, scheme = _generate_candidates(docs, width, threshold)
    components = find_verified_components(candidates, scheme)
    with_representative = members.withColumn(
        "representative_id", coalesce("representative_id", "doc_id")
    )
    return with_representative.join(
        components.toDF("representative_id", "component"), "representative_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, representative_id) AS component_id",
        "representative_id",
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each matching pair of ``find_similarity_groups`` representatives once: ``a`` < ``b``, and ``similarity``.

    This is the raw join output, for auditing a threshold. Unlike the groups, it grows quadratically with group size.
    """
    _, candidates, scheme = _generate_candidates(docs, width, threshold)
    return find_verified_pairs(candidates, scheme)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each ``find_similarity_groups`` group, with all its columns.

    Rows that share that id are deduplicated to one. Rows with a null id pass through unchanged.
    """
    keep_id_col = unique_column_name(docs, "_first")
    row_number_col = unique_column_name(docs, "_copy")
    keep_ids = (
        find_similarity_groups(docs, width, threshold)
        .filter("doc_id = component_id")
        .selectExpr(f"doc_id AS {keep_id_col}")
    )
    retained_docs = docs.join(keep_ids, expr(f"doc_id = {keep_id_col}"), "left_semi")
    numbered = retained_docs.withColumn(
        row_number_col,
        expr("row_number() OVER (PARTITION BY doc_id ORDER BY xxhash64(text))"),
    )
    return (
        numbered.filter(f"{row_number_col} = 1")
        .drop(row_number_col)
        .union(docs.filter("doc_id IS NULL"))
    )
