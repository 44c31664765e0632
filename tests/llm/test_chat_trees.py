"""Tests for conversation prefix tree structure and lossless round trips. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from adtally.llm.chat_template import TURN_END, TURN_START, format_turn, parse_turns
from adtally.llm.chat_trees import (
    compute_conversation_digests,
    build_prefix_trees,
    decode_conversations,
)
from adtally.sources.feeds import read_input
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.llm.tokens import library_ids

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKUP_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"\\#:hec \n<", "### ", "</turn>", "/turn>\n", ": "])
).map("".join)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    return expected


@given(st.lists(st.tuples(MARKUP_TEXT_STRATEGY, MARKUP_TEXT_STRATEGY)))
def test_text_cannot_inject_turn_delimiters(turns):
    formatted = "".join(piece for turn in turns for piece in format_turn(*turn))
    assert parse_turns(formatted) == turns
    assert (
        formatted.count(TURN_START) == formatted.count(TURN_END.strip()) == len(turns)
    )


def test_stored_conversations_round_trip(spark, medium_dir):
    actual_df = compute_conversation_digests(
        decode_conversations(
            build_prefix_trees(read_input(spark, medium_dir, "conversations"))
        )
    )
    rows = read_stored_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows(actual_df.drop("formatted_chars"), expected_digests(rows))


def test_shared_turns_are_deduplicated_and_branches_are_isolated(spark):
    prefix = [("system", "Be brief."), ("user", "Name a colour.")]
    conversations = {
        1: [*prefix, ("assistant", "Red.")],
        2: [*prefix, ("assistant", "Blue."), ("user", "Why?")],
        3: prefix,
        4: [*prefix, ("assistant", "Red.")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in zip(range(9), *zip(*turns))
    ]
    (tree,) = build_prefix_trees(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    assert sorted(node.n_conversations for node in tree.nodes) == [1, 1, 2, 4, 4]
    assert sum(tree.loss_mask) == len(library_ids("Red.") + library_ids("Blue."))
    for conv_id, _, node in tree.conversations:
        attended_indices = [
            index
            for start, end in tree.nodes[node].attends
            for index in range(start, end)
        ]
        pieces = [
            piece for turn in conversations[conv_id] for piece in format_turn(*turn)
        ]
        assert [tree.input_ids[index] for index in attended_indices] == [
            token for piece in pieces for token in library_ids(piece)
        ]
        assert [tree.position_ids[index] for index in attended_indices] == list(
            range(len(attended_indices))
        )


def test_handles_skewed_prefixes_long_conversations_and_edge_cases(spark, as_if_large):
    rows = [(conv_id, 0, "system", "Be brief.") for conv_id in range(300)]
    rows += [
        (conv_id, 1, "assistant", prose(conv_id % 100, 5)) for conv_id in range(300)
    ]
    rows += [(-1, turn // 2, "assistant", f"part {turn}\\") for turn in range(200)]
    rows += [
        (-2, turn % 3 or None, role, text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
        for role in ("assistant", None)
    ]
    rows += [(None, 0, "a: role", prose(1, 30_000)), (None, 1, "user", "hi"), rows[0]]
    trees_df = build_prefix_trees(
        with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        max_tokens=100,
        max_turns=16,
    )
    assert_same_rows(
        compute_conversation_digests(decode_conversations(trees_df)).drop(
            "formatted_chars"
        ),
        expected_digests(rows),
    )
    assert trees_df.filter(
        "size(nodes) > 16 OR size(input_ids) > 100 AND size(conversations) > 1"
    ).isEmpty()


def test_handles_empty_input(spark):
    assert (
        compute_conversation_digests(
            decode_conversations(
                build_prefix_trees(spark.createDataFrame([], TURNS_SCHEMA))
            )
        ).collect()
        == []
    )
