"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

A piece sequence is the BPE encoding of its text if and only if re-encoding each adjacent pair yields the same two
pieces. The encoder therefore works left to right, choosing the longest piece compatible with the previous one and
backtracking to a shorter piece when none fits. Only one valid sequence ends at any position, so a failed position
never needs to be retried. Tracking failed positions in a bitset keeps the search linear.
"""

import codecs
from array import array
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from adtally.llm import ragged
from adtally.llm.chunks import ChunkEncoder
from adtally.llm.runtime import apply_arrow_udf, read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
MAX_CACHED_PAIRS = 300_000
# Detects any normalization beyond a leading space marker: contains double spaces, a tab and compatibility characters.
NORMALIZER_PROBE = " A  ﬁ\t① "

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def _build_matcher(pieces: set[str]) -> tuple[ahocorasick.Automaton, dict[str, str]]:
    """Build an automaton of multi-character pieces, and map each to its longest prefix piece or first character."""
    automaton = ahocorasick.Automaton()
    next_shorter = {}
    for piece in pieces:
        if len(piece) > 1:
            automaton.add_word(piece, piece)
            next_shorter[piece] = max(
                pieces.intersection(accumulate(piece[:-1])), default=piece[0]
            )
    automaton.make_automaton()
    return automaton, next_shorter


class PieceModel:
    """BPE tokenizer that uses ``sentencepiece`` only to load pieces and scores. Space markers are stored as spaces."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, bytes] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[ord(surfaces[-1])] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = array(
                    "i", [piece_id]
                ).tobytes(), processor.get_score(piece_id)
        is_bpe = all(score.is_integer() for score in self._scores.values())
        only_adds_space = (
            processor.normalize(NORMALIZER_PROBE).replace(SPACE_MARK, " ")
            == f" {NORMALIZER_PROBE}"
        )
        if not (is_bpe and only_adds_space and len(self._byte_ids) == 256):
            raise ValueError(
                "only a merge model with byte fallback that just puts a space before the text will do"
            )

        self._surfaces = pa.array(surfaces, pa.binary())
        self._starts_with_mark = np.char.startswith(
            processor.id_to_piece(list(range(len(processor)))), SPACE_MARK
        )
        self._can_join = np.zeros(1 << 16, bool)
        self._can_join[
            [
                left << 8 | right
                for piece in self._ids
                for left, right in pairwise(piece.encode())
            ]
        ] = True
        self._automaton, self._next_shorter = _build_matcher(
            {piece for piece in self._ids if self.merge(piece) == [piece]}
        )
        self._are_compatible = lru_cache(MAX_CACHED_PAIRS)(self._merge_again)
        self._chunks = ChunkEncoder(
            lambda chunks: list(map(self._encode_chunk, chunks))
        )

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest-scoring pair first. Ties go to the leftmost pair."""
        get_score = self._scores.get
        pieces = list(text)
        scores = [get_score(left + right, -inf) for left, right in pairwise(pieces)]
        while scores and (best_score := max(scores)) > -inf:
            pos = scores.index(best_score)
            pieces[pos] += pieces.pop(pos + 1)
            del scores[pos]
            if pos > 0:
                scores[pos - 1] = get_score(pieces[pos - 1] + pieces[pos], -inf)
            if pos < len(scores):
                scores[pos] = get_score(pieces[pos] + pieces[pos + 1], -inf)
        return pieces

    def _merge_again(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def backtrack(self, text: str) -> list[str]:
        """Tokenize text by backtracking. Each out-of-vocabulary character becomes its own piece."""
        longest_match = [*text, ""]
        for last_index, piece in self._automaton.iter(text):
            longest_match[last_index + 1 - len(piece)] = piece
        failed = bytearray(len(text) // 8 + 1)
        pieces, pos, piece = [], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (
                not pieces or self._are_compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                pos, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
        return pieces

    def _encode_chunk(self, chunk: bytes) -> bytes:
        return b"".join(
            self._ids.get(piece)
            or array("i", map(self._byte_ids.get, piece.encode())).tobytes()
            for piece in self.backtrack(chunk.decode(errors="replace"))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts in chunks, split at boundaries no piece can span, such as between a letter and the next space."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        data, offsets = ragged.from_texts(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ) & (data[1:] >> 6 != 0b10)
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        ids, chunk_offsets = self._chunks.encode(data, split_points)
        return ragged.to_lists(
            ids, chunk_offsets[np.searchsorted(split_points, offsets)]
        )

    def _decode_row(
        self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> str:
        # Only adjacent byte pieces can form a character, so even an empty piece ends the byte sequence.
        empty_indices = np.flatnonzero(offsets[1:] == offsets[:-1])
        spans = pairwise([offsets[0], *offsets[empty_indices], offsets[-1]])
        text = "".join(
            data[start:end].tobytes().decode(errors="replace_each_byte")
            for start, end in spans
        )
        return (
            text[1:]
            if text
            and self._starts_with_mark[
                ids[offsets.searchsorted(offsets[0], "right") - 1]
            ]
            else text
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        ids, row_offsets = ragged.from_lists(rows)
        data, byte_offsets = ragged.from_texts(self._surfaces.take(ids))
        ids = ids.fill_null(0).to_numpy()
        return pa.array(
            [
                self._decode_row(ids[start:end], data, byte_offsets[start : end + 1])
                for start, end in pairwise(row_offsets)
            ],
            pa.string(),
        )


load = lru_cache(maxsize=1)(PieceModel)


def _encode(model: bytes, texts: pa.Array) -> pa.Array:
    return load(model).encode(texts)


def _decode(model: bytes, rows: pa.Array) -> pa.Array:
    return load(model).decode(rows)


def _encode_and_decode(model: bytes, texts: pa.Array) -> pa.Array:
    ids = _encode(model, texts)
    return ragged.to_struct(ids=ids, decoded=_decode(model, ids))


def encode_pieces(text: Column | str, model_file: str = DEFAULT_MODEL) -> Column:
    """Encode the full text as token IDs, without BOS or EOS tokens. Null or empty text yields an empty array."""
    return apply_arrow_udf(
        partial(_encode, read_tokenizer_file(model_file)), "array<int>", text
    )


def decode_pieces(ids: Column | str, model_file: str = DEFAULT_MODEL) -> Column:
    """Decode token IDs. Nulls and control tokens decode to empty strings, and each invalid UTF-8 byte to U+FFFD."""
    return apply_arrow_udf(
        partial(_decode, read_tokenizer_file(model_file)), "string", ids
    )


def encode_and_decode(text: Column | str, model_file: str = DEFAULT_MODEL) -> Column:
    """Return a struct of token ``ids`` and ``decoded`` text. Chaining separate UDFs would use two Python workers."""
    return apply_arrow_udf(
        partial(_encode_and_decode, read_tokenizer_file(model_file)),
        "ids array<int>, decoded string",
        text,
    )
