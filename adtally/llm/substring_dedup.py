"""Substring deduplication using relative Lempel-Ziv (RLZ) parsing: remove spans that occur in an earlier document.

Source documents, which contain the earlier occurrences, are grouped into reference blocks. Each block is indexed, and
text is greedily factorized against it; factors at least one window long are the duplicate spans.

Sending every document to every block would take quadratic time, and nearly all of those parses would find no long
factor. Instead, an index of window hashes first identifies each document's candidate spans and the block containing
their source. The result is the same as parsing against all blocks. Hashes are only used for routing: factors are
matched on the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from adtally.llm import parcels, ragged
from adtally.llm.runtime import (
    unique_column_name,
    map_texts,
    checkpoint_to_storage,
    apply_arrow_udf,
    expand_struct,
)
from adtally.llm.words import Words, mix64
from adtally.operators.frames import aggregate
from adtally.operators.joins import lookup_join
from adtally.sources.scratch import pin

# ``lead`` is ``doc_id`` minus the ID of the earliest known source document. It is usually 0, so it costs no bytes.
WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("lead", "<i8"), ("position", "<i4")]
)
CANDIDATE_SPANS_SCHEMA = "doc_id bigint, holder bigint, start int, length int"
BLOCK_TEXTS_SCHEMA = (
    "block bigint, doc_id bigint, text_hash bigint, start int, text binary"
)
SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, length bigint, source_doc_id bigint, source_start bigint"
BYTES_PER_WORD = 5
WORDS_PER_HOLDER = 250_000


def _propagate_earliest_source(windows: np.ndarray) -> np.ndarray:
    """Set each window's ``lead`` in place to its key's earliest known source. Return a mask of those with ``lead`` 0."""
    order = np.argsort(windows["key"])
    offsets = ragged.find_run_offsets(windows["key"][order])
    source_ids = windows["doc_id"] - windows["lead"]
    source_ids[order] = np.repeat(
        np.minimum.reduceat(source_ids[order], offsets[:-1]), np.diff(offsets)
    )
    windows["lead"] = windows["doc_id"] - source_ids
    return windows["lead"] == 0


def _hash_windows(width: int, docs: pa.RecordBatch) -> np.ndarray:
    words = Words(docs["text"])
    window_starts = np.flatnonzero(words.remaining >= width)
    windows = np.zeros(len(window_starts), WINDOW_DTYPE)
    windows["key"] = words.window_hashes(width)[window_starts]
    windows["doc_id"] = docs["doc_id"].to_numpy()[words.texts[window_starts]]
    windows["position"] = words.positions[window_starts]
    return windows


def _pack_duplicate_windows(
    route: parcels.ShuffleRoute, windows: np.ndarray
) -> pa.RecordBatch:
    repeats = windows[~_propagate_earliest_source(windows)]
    repeats["key"] = 0
    return parcels.pack(repeats, mix64(repeats["doc_id"]), route)


def _merge_duplicate_windows(width: int, repeats: np.ndarray) -> pa.RecordBatch:
    """Merge nearby windows with the same document and source into candidate spans."""
    repeats = repeats[
        np.lexsort([repeats["position"], repeats["lead"], repeats["doc_id"]])
    ]
    gaps = np.cumsum(np.diff(repeats["position"], prepend=0) > 2 * width)
    offsets = ragged.find_run_offsets(repeats["doc_id"], repeats["lead"], gaps)
    first = repeats[offsets[:-1]]
    last = repeats[offsets[1:] - 1]
    return pa.record_batch(
        {
            "doc_id": first["doc_id"].copy(),
            "holder": first["doc_id"] - first["lead"],
            "start": first["position"].copy(),
            "length": last["position"] - first["position"] + width,
        }
    )


def _find_candidate_spans(
    docs: DataFrame, width: int, route: parcels.ShuffleRoute
) -> DataFrame:
    """Return candidate word spans with the ID of their source document, ``holder``.

    Every window that occurs in earlier documents is covered by a span whose source is one of those documents.
    """
    window_packets = parcels.build_packets(
        docs.filter("doc_id IS NOT NULL"),
        partial(_hash_windows, width),
        _propagate_earliest_source,
        route,
    )
    duplicate_packets = parcels.shuffle_and_reduce(
        window_packets,
        route,
        WINDOW_DTYPE,
        partial(_pack_duplicate_windows, route),
        parcels.PACKET_SCHEMA,
        _propagate_earliest_source,
    )
    return parcels.shuffle_and_reduce(
        duplicate_packets,
        route,
        WINDOW_DTYPE,
        partial(_merge_duplicate_windows, width),
        CANDIDATE_SPANS_SCHEMA,
    )


def _build_block_assignments(candidate_spans: DataFrame, num_blocks: int) -> DataFrame:
    """Collect each document's ``block`` assignments: a span to parse or, if ``start`` is null, itself as a reference.

    To limit skew, heavily duplicated sources are salted across several blocks, which split their candidate spans.
    """
    salt_counts = aggregate(
        candidate_spans, ["holder"], f"ceil(sum(length) / {WORDS_PER_HOLDER}) AS copies"
    )
    assigned_spans = lookup_join(
        candidate_spans, pin(salt_counts.filter("copies > 1")), ["holder"], "left"
    ).selectExpr(
        "*",
        f"pmod(xxhash64(holder, pmod(xxhash64(doc_id, start), coalesce(copies, 1))), {num_blocks}L) AS block",
    )
    references = assigned_spans.selectExpr("holder AS doc_id", "block").distinct()
    assignments = assigned_spans.select(
        "doc_id", "block", "start", "length"
    ).unionByName(references, allowMissingColumns=True)
    return aggregate(
        assignments,
        ["doc_id AS sender"],
        "collect_list(struct(block, start, length)) AS shipments",
    )


def _extract_block_texts(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(docs["text"])
    assignments, offsets = ragged.from_lists(docs["shipments"])
    doc_indices = ragged.parent_indices(offsets)
    word_counts = words.counts[doc_indices]
    starts = np.minimum(assignments.field("start").fill_null(0).to_numpy(), word_counts)
    lengths = np.minimum(
        assignments.field("length").fill_null(len(words)).to_numpy(),
        word_counts - starts,
    )
    first_word_indices = words.bounds[doc_indices] + starts
    texts = [
        (
            words.data[words.starts[first] : words.ends[first + length - 1]].tobytes()
            if length
            else b""
        )
        for first, length in zip(first_word_indices.tolist(), lengths.tolist())
    ]
    return pa.record_batch(
        {
            "block": assignments.field("block"),
            "doc_id": docs["doc_id"].take(doc_indices),
            "text_hash": docs["text_hash"].take(doc_indices),
            "start": assignments.field("start"),
            "text": pa.array(texts, pa.binary()),
        }
    )


def _match_length(words: Words, start: int, source: int) -> int:
    """Count consecutive matching words from ``start`` and ``source``, stopping at the end of either text."""
    limit = int(min(words.remaining[start], words.remaining[source]))
    length = 0
    while length < limit:
        end = min(limit, 4 * length + 256)
        mismatches = (
            words.codes[start + length : start + end]
            != words.codes[source + length : source + end]
        )
        if mismatches.any():
            return length + int(mismatches.argmax())
        length = end
    return length


def greedy_factors(
    words: Words, sources: np.ndarray, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, source)`` for each factor of at least ``width`` words.

    ``sources`` gives each window's position in the reference, or -1 if it has no match. Each factor extends as far as
    the words match. If windows that straddle its end match elsewhere, the next factor starts at the last of them;
    otherwise it starts at the next window found in the reference.
    """
    match_starts = np.flatnonzero(sources >= 0)
    index = 0
    while index < len(match_starts):
        start = int(match_starts[index])
        source = int(sources[start])
        end = start + _match_length(words, start, source)
        yield start, end - start, source
        index = int(match_starts.searchsorted(end, "right"))
        if match_starts[index - 1] + width > end:
            index -= 1


def _factorize_block(width: int, block: pa.Table) -> pa.Table:
    """Index the reference documents by window, lowest ``doc_id`` first, and factorize each span against them."""
    block = block.sort_by(
        [("start", "ascending"), ("doc_id", "ascending")], null_placement="at_start"
    )
    words = Words(block["text"].combine_chunks())
    doc_ids = block["doc_id"].to_numpy()[words.texts]
    reference_size = words.bounds[block["start"].null_count]

    windows = words.window_codes(width)
    first_occurrences = ragged.find_run_offsets(np.maximum.accumulate(windows))[windows]
    has_match = (
        (first_occurrences < reference_size)
        & (doc_ids[first_occurrences] < doc_ids)
        & (words.remaining >= width)
    )
    has_match[:reference_size] = False

    factors = greedy_factors(words, np.where(has_match, first_occurrences, -1), width)
    starts, lengths, sources = np.fromiter(factors, (np.int64, 3)).T.copy()
    candidate_spans = block.select(["doc_id", "text_hash", "start"]).take(
        words.texts[starts]
    )
    return pa.table(
        {
            "doc_id": candidate_spans["doc_id"],
            "text_hash": candidate_spans["text_hash"],
            "start": candidate_spans["start"].to_numpy() + words.positions[starts],
            "length": lengths,
            "source_doc_id": doc_ids[sources],
            "source_start": words.positions[sources],
        }
    )


def find_duplicate_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Find spans of at least ``width`` words that also occur in a document with a smaller ``doc_id``.

    Each span has ``doc_id``, ``text_hash``, ``start`` and ``length`` in words, and the location of an earlier
    occurrence: ``source_doc_id`` and ``source_start``. Spans may overlap. Together they cover exactly the words of all
    windows that occur in an earlier document.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    route = parcels.plan_shuffle_route(text_bytes // BYTES_PER_WORD)
    assignments = _build_block_assignments(
        checkpoint_to_storage(_find_candidate_spans(docs, width, route)), route.buckets
    )
    # Use a null-safe join, as remove_duplicate_spans does, so both joins can reuse one shuffle of the texts.
    assigned_docs = docs.join(assignments, expr("doc_id <=> sender")).selectExpr(
        "*", "xxhash64(text) AS text_hash"
    )
    block_texts = map_texts(assigned_docs, _extract_block_texts, BLOCK_TEXTS_SCHEMA)
    return block_texts.groupBy("block").applyInArrow(
        lambda block: _factorize_block(width, block), SPANS_SCHEMA
    )


def _remove_spans(texts: pa.Array, text_hashes: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    spans, offsets = ragged.from_lists(spans)
    doc_indices = ragged.parent_indices(offsets)
    hash_matches = (
        spans.field("text_hash").to_numpy() == text_hashes.to_numpy()[doc_indices]
    )
    starts = (words.bounds[doc_indices] + spans.field("start").to_numpy())[hash_matches]
    is_removed = ragged.coverage_mask(
        len(words), starts, starts + spans.field("length").to_numpy()[hash_matches]
    )

    removed_indices = np.flatnonzero(is_removed)
    next_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
    removed_sizes = np.zeros(len(words), np.int64)
    removed_sizes[removed_indices] = (
        np.minimum(next_starts, words.data_bounds[words.texts[removed_indices] + 1])
        - words.starts[removed_indices]
    )
    retained_bytes = np.delete(
        words.data,
        ragged.expand_ranges(
            words.starts[removed_indices], removed_sizes[removed_indices]
        ),
    )
    deduped_texts = ragged.to_binary(
        retained_bytes,
        words.data_bounds - ragged.lengths_to_offsets(removed_sizes)[words.bounds],
    ).view(pa.string())
    return ragged.to_struct(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=words.counts,
        n_removed=ragged.sum_by_sequence(is_removed, words.bounds),
    )


def remove_duplicate_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``n_words`` (the original word count) and ``n_removed``.

    Words are removed with their trailing whitespace; all other text is unchanged. Spans are detected in the input,
    not in the deduplicated output, and a passage that repeats only within one document is kept.

    Returns one row per input row. Other columns are preserved, unless an added column of the same name replaces them.
    A null text has zero words and stays null. Rows that share a ``doc_id`` are not deduplicated against each other,
    and rows with a null ``doc_id`` are excluded from matching and keep their text.
    """
    doc_id_col = unique_column_name(docs, "_doc_id")
    spans_col = unique_column_name(docs, "_spans")
    spans_by_doc = aggregate(
        find_duplicate_spans(docs, width),
        [f"doc_id AS {doc_id_col}"],
        f"collect_list(struct(text_hash, start, length)) AS {spans_col}",
    )
    docs_with_spans = docs.join(spans_by_doc, expr(f"doc_id <=> {doc_id_col}"), "left")
    result_schema = "text string, n_words bigint, n_removed bigint"
    result_struct = apply_arrow_udf(
        _remove_spans, result_schema, "text", xxhash64("text"), spans_col
    )
    return expand_struct(docs_with_spans, result_struct).drop(doc_id_col, spans_col)
