"""Incremental token counting, with an update cost that scales with the size of the edits rather than the texts.

Each document is split at pre-token boundaries into leaves of a few words, and a segment tree sums their character and
token counts. An edit descends the tree to find the affected leaves. These are re-encoded with about one leaf of context
on each side, since an edit at a boundary can merge a word with its neighbour, and their ancestors' sums are updated.
"""

from collections.abc import Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, transform

from adtally.llm import byte_bpe, ragged
from adtally.llm.byte_bpe import ByteBpe
from adtally.llm.runtime import (
    unique_column_name,
    apply_arrow_udf,
    read_tokenizer_file,
    expand_struct,
)
from adtally.operators.frames import aggregate

CHUNKS_PER_LEAF = 8
# A pre-token boundary depends on two bytes on each side, so it stays valid if it is this many characters from the edit.
CONTEXT_CHARS = 2
CHARS, TOKENS = 0, 1
SUM_DTYPE = np.dtype("<i4")
EDIT_FIELDS = ("start", "length", "replacement")


class TokenTree:
    """Segment tree of character and token counts. ``nodes`` uses a heap layout: root at 1, leaves in the second half."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "TokenTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), SUM_DTYPE))
        tree.replace_leaves(0, capacity, leaves)
        return tree

    @classmethod
    def of_bytes(cls, stored: bytes) -> "TokenTree":
        return cls(np.frombuffer(bytearray(stored), SUM_DTYPE).reshape(-1, 2))

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[len(self.nodes) // 2 :]

    def total(self, metric: int) -> int:
        return self.nodes.item(1, metric)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing character ``position``, clamped to the text."""
        position = max(min(position, self.total(CHARS) - 1), 0)
        capacity = len(self.nodes) // 2
        node, start = 1, 0
        while node < capacity:
            node *= 2
            if start + (chars := self.nodes.item(node, CHARS)) <= position:
                node, start = node + 1, start + chars
        return node - capacity, start

    def replace_leaves(self, start: int, end: int, leaves: np.ndarray) -> None:
        """Replace leaves ``[start, end)`` and update their ancestors, or rebuild the tree if the new ones don't fit."""
        n_slots = end - start
        if len(leaves) > n_slots + 1:
            all_leaves = np.concatenate(
                [self.leaves[:start], leaves, self.leaves[end:]]
            )
            self.nodes = self.of_leaves(all_leaves[all_leaves[:, CHARS] > 0]).nodes
            return
        slots = self.leaves[start:end]
        slots[len(leaves) :] = 0
        slots[: len(leaves)] = leaves[:n_slots]
        if len(leaves) > n_slots:
            slots[-1] += leaves[-1]
        low = len(self.leaves) + start
        high = len(self.leaves) + end - 1
        while low > 1:
            low, high = low // 2, high // 2
            children = self.nodes[2 * low : 2 * high + 2]
            np.add(children[::2], children[1::2], out=self.nodes[low : high + 1])


def _compute_leaf_counts(tokenizer: ByteBpe, texts: pa.Array) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    data, offsets = ragged.from_texts(texts)
    chunk_offsets = byte_bpe.find_pre_token_boundaries(data, offsets)
    _, token_offsets = tokenizer.chunks.encode(data, chunk_offsets)
    chunk_counts = np.diff(np.searchsorted(chunk_offsets, offsets))
    chunk_indices = ragged.expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    leaf_boundaries = np.flatnonzero(np.append(chunk_indices, 0) % CHUNKS_PER_LEAF == 0)
    char_offsets = chunk_offsets[leaf_boundaries] - np.searchsorted(
        np.flatnonzero(data >> 6 == 0b10), chunk_offsets[leaf_boundaries]
    )
    leaves = np.diff(
        np.column_stack([char_offsets, token_offsets[leaf_boundaries]]), axis=0
    )
    return [
        leaves[start:end]
        for start, end in pairwise(
            np.searchsorted(chunk_offsets[leaf_boundaries], offsets).tolist()
        )
    ]


def _build_token_trees(tokenizer: bytes, texts: pa.Array) -> list[TokenTree]:
    return list(
        map(TokenTree.of_leaves, _compute_leaf_counts(byte_bpe.load(tokenizer), texts))
    )


def _get_token_totals(trees: list[TokenTree]) -> pa.Array:
    return pa.array([tree.total(TOKENS) for tree in trees], pa.int64())


def _serialize_trees(trees: list[TokenTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": _get_token_totals(trees),
        "token_tree": pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
    }


def _build_serialized_trees(tokenizer: bytes, texts: pa.Array) -> pa.Array:
    return ragged.to_struct(**_serialize_trees(_build_token_trees(tokenizer, texts)))


def _load_or_rebuild_trees(
    tokenizer: bytes, texts: pa.Array, stored: pa.Array
) -> list[TokenTree]:
    """Deserialize the stored trees, rebuilding any that are missing or don't match their text's length."""
    trees = [
        serialized and TokenTree.of_bytes(serialized)
        for serialized in stored.to_pylist()
    ]
    lengths = pc.utf8_length(texts).fill_null(0).to_pylist()
    stale_rows = [
        row
        for row, tree in enumerate(trees)
        if not tree or tree.total(CHARS) != lengths[row]
    ]
    for row, tree in zip(
        stale_rows,
        _build_token_trees(tokenizer, texts.take(pa.array(stale_rows, pa.int64()))),
    ):
        trees[row] = tree
    return trees


class _EditableDocument:
    """A document's text, token tree and pending edits."""

    def __init__(
        self, text: str | None, tree: TokenTree, edits: Iterable[dict | None] | None
    ):
        self.text, self.tree = text, tree
        self.pending = [
            edit for edit in edits or () if edit and edit["start"] is not None
        ][::-1]
        self.encoded_chars = 0

    def apply_next(self) -> tuple[int, int, str]:
        """Apply the next edit. Return the start leaf, exclusive end leaf and new text of the region to re-encode."""
        edit, text = self.pending.pop(), self.text or ""
        start = min(max(edit["start"], 0), len(text))
        end = min(start + max(edit["length"] or 0, 0), len(text))
        first_leaf, region_start = self.tree.leaf_at(start - CONTEXT_CHARS)
        last_leaf, last_leaf_start = self.tree.leaf_at(end + CONTEXT_CHARS - 1)
        region_end = last_leaf_start + self.tree.leaves.item(last_leaf, CHARS)
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        if text or region:
            self.text = text[:region_start] + region + text[region_end:]
        self.encoded_chars += len(region)
        return first_leaf, last_leaf + 1, region


def _apply_edits_to_batch(
    tokenizer: bytes, texts: pa.Array, stored: pa.Array, edits: pa.Array
) -> pa.Array:
    trees = _load_or_rebuild_trees(tokenizer, texts, stored)
    counts_before = _get_token_totals(trees)
    docs = list(map(_EditableDocument, texts.to_pylist(), trees, edits.to_pylist()))
    pending_docs = docs
    # Each round applies one edit per document and encodes the affected regions in a single batch.
    while pending_docs := [doc for doc in pending_docs if doc.pending]:
        starts, ends, regions = zip(*(doc.apply_next() for doc in pending_docs))
        all_leaves = _compute_leaf_counts(
            byte_bpe.load(tokenizer), pa.array(regions, pa.string())
        )
        for doc, start, end, leaves in zip(pending_docs, starts, ends, all_leaves):
            doc.tree.replace_leaves(start, end, leaves)
    return ragged.to_struct(
        text=pa.array([doc.text for doc in docs], pa.string()),
        **_serialize_trees(trees),
        n_tokens_before=counts_before,
        encoded_chars=pa.array([doc.encoded_chars for doc in docs], pa.int64()),
    )


def count_tokens(
    docs: DataFrame, tokenizer: str = byte_bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, and a ``token_tree`` to store with it for incremental updates.

    A null or empty text has zero tokens. Returns one row per input row. Other columns are preserved, unless an added
    column of the same name replaces them.
    """
    build_trees = partial(_build_serialized_trees, read_tokenizer_file(tokenizer))
    return expand_struct(
        docs, apply_arrow_udf(build_trees, "n_tokens bigint, token_tree binary", "text")
    )


def apply_edits(
    docs: DataFrame, edits: Column, tokenizer: str = byte_bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Edit ``text``, update ``n_tokens`` and ``token_tree``, and add ``n_tokens_before`` and ``encoded_chars``.

    ``edits`` is an array of structs with ``start``, ``length`` and ``replacement``, using zero-based code point offsets.
    Edits are applied in order, each to the previous result and clamped to its bounds. An edit with a null ``start`` is
    skipped; any other null is treated as empty. ``encoded_chars`` is the number of characters re-encoded for the edits.
    A tree that is missing, null or of a different length than its text is rebuilt first. Rows and other columns are
    preserved.
    """
    normalized_edits = transform(
        edits, lambda edit: struct(*(edit[name].alias(name) for name in EDIT_FIELDS))
    )
    edit_batch = partial(_apply_edits_to_batch, read_tokenizer_file(tokenizer))
    result_schema = "text string, n_tokens bigint, token_tree binary, n_tokens_before bigint, encoded_chars bigint"
    tree_col = (
        "token_tree"
        if ("token_tree", "binary") in docs.dtypes
        else lit(None).cast("binary")
    )
    return expand_struct(
        docs,
        apply_arrow_udf(edit_batch, result_schema, "text", tree_col, normalized_edits),
    )


def apply_edit_log(
    docs: DataFrame, edit_log: DataFrame, tokenizer: str = byte_bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Run ``apply_edits`` with an edit log, deduplicated, joined on ``doc_id`` and ordered by ``edit_no``."""
    doc_id_col = unique_column_name(docs, "_doc_id")
    edits_col = unique_column_name(docs, "_edits")
    sorted_edits_expr = f"sort_array(collect_set(struct(edit_no, {', '.join(EDIT_FIELDS)}))) AS {edits_col}"
    docs_with_edits = docs.join(
        aggregate(edit_log, [f"doc_id AS {doc_id_col}"], sorted_edits_expr),
        expr(f"doc_id = {doc_id_col}"),
        "left",
    )
    return apply_edits(docs_with_edits, col(edits_col), tokenizer).drop(
        doc_id_col, edits_col
    )
