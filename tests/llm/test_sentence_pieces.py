"""Tests for encoding and decoding against the sentencepiece library."""

from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from adtally.llm import queries, sentence_pieces
from adtally.llm.runtime import read_tokenizer_file
from adtally.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, read_stored_rows

MODEL = read_tokenizer_file(sentence_pieces.DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
PIECE_STRATEGY = st.integers(0, len(REFERENCE_TOKENIZER) - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
REPEATED_CHAR_STRATEGY = st.builds(
    str.__mul__, st.sampled_from(" ▁\n\r-=*.a0é"), st.integers(1, 70)
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=5) | PIECE_STRATEGY | REPEATED_CHAR_STRATEGY).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(texts):
    model = sentence_pieces.load(MODEL)
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(130, 258)
        | st.sampled_from([0, 1, 2, 35, 198, 172, 259, 28_705])
    )
)
def test_decode_matches_reference_tokenizer(ids):
    assert sentence_pieces.load(MODEL).decode(
        pa.array([ids], pa.list_(pa.int32()))
    ).to_pylist() == [REFERENCE_TOKENIZER.decode(ids)]


def test_query_matches_reference_tokenizer(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        ids = REFERENCE_TOKENIZER.encode(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.sentence_piece_round_trip(spark, medium_dir), expected)


def test_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS * 2, prose(1, 400_000), "ab" * 50_000, " " * 20_001]
    encoded_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "ids", encode_pieces("text")
    )
    expected = [
        (
            text,
            ids := REFERENCE_TOKENIZER.encode(text or ""),
            REFERENCE_TOKENIZER.decode(ids),
        )
        for text in texts
    ]
    assert_same_rows(encoded_df.select("text", "ids", decode_pieces("ids")), expected)


def test_handles_null_ids_and_empty_input(spark):
    ids_df = spark.createDataFrame([(None,), ([None, 272, None],)], "ids array<int>")
    assert_same_rows(ids_df.select(decode_pieces("ids")), [("",), ("the",)])
    assert documents(spark, []).select(encode_pieces("text")).collect() == []
