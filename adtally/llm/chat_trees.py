"""Merge conversations into prefix trees, so a model processes their shared leading turns only once.

Sorting conversations by their turns gives the depth-first order of their prefix tree: each shares a prefix with the
previous one and appends its remaining turns. Trees can therefore be built in a single pass. The sort is
range-partitioned, which avoids skew: a prefix shared by a third of all conversations spans a third of the tasks.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.llm import byte_bpe, chat_template, ragged
from adtally.llm.runtime import map_rows, checkpoint_to_storage, read_tokenizer_file
from adtally.operators.frames import aggregate
from adtally.operators.joins import lookup_join
from adtally.operators.ordering import number_rows

TRAINED_ROLE = "assistant"
INTERVAL_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
NODE_TYPE = pa.struct(
    [
        *INTERVAL_TYPE,
        ("parent", pa.int32()),
        ("n_conversations", pa.int32()),
        ("attends", pa.list_(INTERVAL_TYPE)),
    ]
)
CONVERSATION_END_TYPE = pa.struct(
    {"conv_id": pa.int64(), "part": pa.int64(), "node": pa.int32()}
)
TREE_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(NODE_TYPE),
        "conversations": pa.list_(CONVERSATION_END_TYPE),
    }
)
DECODED_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class _Turn(NamedTuple):
    said: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


class _PrefixTreeBuilder:
    """Builds a prefix tree in depth-first order. ``path`` holds the node indices of the last conversation added."""

    def __init__(self):
        self.turns: list[_Turn] = []
        self.first_positions: list[int] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []
        self.n_tokens = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        return sum(
            takewhile(
                bool,
                (
                    self.turns[node].said == turn.said
                    for node, turn in zip(self.path, turns)
                ),
            )
        )

    def _add_node(self, turn: _Turn) -> None:
        parent = self.path[-1] if self.path else None
        start = self.n_tokens
        end = self.n_tokens + len(turn.ids)
        intervals = [] if parent is None else list(self.nodes[parent]["attends"])
        self.first_positions.append(
            sum(
                interval_end - interval_start
                for interval_start, interval_end in intervals
            )
        )
        intervals.append(
            (
                (
                    intervals.pop()[0]
                    if intervals and intervals[-1][1] == start
                    else start
                ),
                end,
            )
        )
        self.path.append(len(self.nodes))
        self.nodes.append(
            {
                "start": start,
                "end": end,
                "parent": parent,
                "n_conversations": 0,
                "attends": intervals,
            }
        )
        self.turns.append(turn)
        self.n_tokens = end

    def add(self, conv_id: int | None, part: int, turns: list[_Turn]) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            self._add_node(turn)
        for node in self.path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append(
            {"conv_id": conv_id, "part": part, "node": self.path[-1]}
        )

    def row(self) -> dict:
        return {
            "input_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": ragged.expand_ranges(
                np.array(self.first_positions), [len(turn.ids) for turn in self.turns]
            ),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _tokenize_paths(
    tokenizer: bytes, paths: pa.RecordBatch
) -> Iterator[tuple[int | None, int, list[_Turn]]]:
    turns, offsets = ragged.from_lists(paths["turns"])
    messages = list(
        zip(turns.field("role").to_pylist(), turns.field("text").to_pylist())
    )
    pieces = pa.array(
        [
            piece
            for role, text in messages
            for piece in chat_template.format_turn(role, text)
        ],
        pa.string(),
    )
    ids, piece_offsets = byte_bpe.load(tokenizer).encode(pieces)
    mask = np.repeat(
        [flag for role, _ in messages for flag in (False, role == TRAINED_ROLE, False)],
        np.diff(piece_offsets),
    )
    turn_boundaries = piece_offsets[3:-1:3]
    turns = list(
        map(
            _Turn,
            messages,
            np.split(ids, turn_boundaries),
            np.split(mask, turn_boundaries),
        )
    )
    turns_by_path = (turns[start:end] for start, end in pairwise(offsets))
    return zip(paths["conv_id"].to_pylist(), paths["part"].to_pylist(), turns_by_path)


def _build_trees(
    tokenizer: bytes, max_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    tree = _PrefixTreeBuilder()
    for paths in batches:
        for conv_id, part, turns in _tokenize_paths(tokenizer, paths):
            prefix_length = tree.shared_turns(turns)
            n_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
            is_full = (
                n_new_tokens
                and tree.n_tokens + n_new_tokens > max_tokens
                or len(tree.conversations) >= max_tokens
            )
            if tree.nodes and (is_full or not prefix_length):
                yield tree.row()
                tree = _PrefixTreeBuilder()
            tree.add(conv_id, part, turns)
    if tree.nodes:
        yield tree.row()


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, limiting ``turns`` to ``max_turns`` entries to bound task memory."""
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS id) AS conversation",
        "struct(turn IS NULL AS last, turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS said",
    )
    oversized = checkpoint_to_storage(
        aggregate(rows, ["conversation"], "count(*) AS n_turns").filter(
            f"n_turns > {max_turns:d}"
        )
    )
    flagged = lookup_join(rows, oversized, ["conversation"], "left")
    numbered = number_rows(
        flagged.filter("n_turns IS NOT NULL"), ["conversation", "said"], "number"
    )
    first_row_numbers = checkpoint_to_storage(
        aggregate(numbered, ["conversation"], "min(number) AS first_number")
    )
    split_turns = lookup_join(numbered, first_row_numbers, ["conversation"]).selectExpr(
        "conversation", f"(number - first_number) DIV {max_turns:d} AS part", "said"
    )
    unsplit_turns = flagged.filter("n_turns IS NULL").selectExpr(
        "conversation", "0L AS part", "said"
    )
    paths = aggregate(
        unsplit_turns.union(split_turns),
        ["conversation", "part"],
        "sort_array(collect_list(said)) AS turns",
    )
    return paths.selectExpr("conversation.id AS conv_id", "part", "turns")


def build_prefix_trees(
    turns: DataFrame,
    max_tokens: int = 8192,
    max_turns: int = 1024,
    tokenizer: str = byte_bpe.DEFAULT_TOKENIZER,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and merge conversations that share a prefix.

    Each output row is one tree. ``input_ids`` holds its turns in depth-first order, ``position_ids`` gives each
    token's position within its own conversation, and ``loss_mask`` marks the assistant's text. Each entry in ``nodes``
    is a turn, with its token range, its ``parent``, the number of conversations containing it (``n_conversations``,
    its loss weight) and the intervals it ``attends`` to: its ancestors and, causally, itself. ``conversations``
    records the final ``node`` of each conversation.

    When a tree would exceed ``max_tokens``, a new one starts and repeats the shared prefix; a single conversation over
    the limit is never truncated. A conversation with more than ``max_turns`` turns is split into multiple ``part``s.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows are preserved. A null role or text
    is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    keyed = _split_conversations(turns, max_turns).selectExpr(
        "*", "transform(turns, said -> xxhash64(said.role, said.text)) AS path"
    )
    sorted_paths = keyed.orderBy("path", "conv_id", "part").drop("path")
    return map_rows(
        sorted_paths,
        partial(_build_trees, read_tokenizer_file(tokenizer), max_tokens),
        TREE_SCHEMA,
    )


def _decode_trees(
    tokenizer: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    decode = byte_bpe.load(tokenizer).decode
    for trees in batches:
        for ids, mask, nodes, conversations in zip(*trees.columns):
            ids = ids.values.to_numpy()
            mask = mask.values.to_numpy(False)
            for conversation in conversations.as_py():
                intervals = nodes[conversation["node"]]["attends"].as_py()
                token_indices = np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in intervals
                    ]
                )
                formatted = decode(ids[token_indices])
                yield conversation | {
                    "turns": chat_template.parse_turns(formatted),
                    "loss_text": chat_template.unescape(
                        decode(ids[token_indices[mask[token_indices]]])
                    ),
                    "formatted_chars": len(formatted),
                }


def decode_conversations(
    trees: DataFrame, tokenizer: str = byte_bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Decode ``turns`` and ``loss_text`` for each ``conv_id`` and ``part`` from the tokens its last turn attends to."""
    encoded = trees.select("input_ids", "loss_mask", "nodes", "conversations")
    return map_rows(
        encoded,
        partial(_decode_trees, read_tokenizer_file(tokenizer)),
        DECODED_CONVERSATION_SCHEMA,
    )


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        totals = Counter()
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in conv_parts:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            totals.update(
                n_turns=len(part["turns"]),
                loss_chars=len(part["loss_text"]),
                formatted_chars=part["formatted_chars"],
            )
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each decoded conversation by streaming its parts in order."""
    sorted_parts = conversations.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_rows(sorted_parts, _digest_parts, DIGEST_SCHEMA)
