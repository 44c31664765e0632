"""Fast byte-level BPE encoding for large corpora, producing the same token ids as the ``tokenizers`` library."""

import json
import os
from functools import lru_cache, partial
from itertools import batched, chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from adtally.llm import ragged
from adtally.llm.chunks import TOKEN_DTYPE, ChunkEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNKS_PER_CALL = 128

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_ENDS_WORD = np.isin(_BYTES, list(b'\n!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_STARTS_NON_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def find_pre_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed pre-tokenizer boundaries where each side can be split independently with the same result.

    Boundaries occur at ``offsets``, before a word's leading space, between a letter and punctuation, and after an
    isolated newline. Each depends on at most the two bytes before it and the two after.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    starts_non_space = _STARTS_NON_SPACE.take(data)
    is_boundary[:-2] = (data[:-1] == 0x20) & starts_non_space[1:]
    is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _ENDS_WORD.take(data[1:])
    newlines = np.flatnonzero(data[1:-1] == 0x0A) + 1
    is_boundary[newlines + 1] |= (
        _IS_VISIBLE[data[newlines - 1]] & starts_non_space[newlines + 1]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ByteBpe:
    """Byte-level BPE tokenizer that treats special token strings as plain text, so documents cannot inject them."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = json.loads(self._tokenizer.pre_tokenizer.__getstate__())
        is_supported = (
            pre_tokenizer["type"] == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            not is_supported
            or self._tokenizer.normalizer
            or not all(token.special for token in added_tokens)
        ):
            raise ValueError(
                "only a byte-level tokenizer without normalizer, prefix space and added words will do"
            )
        # Each character of a token string represents one byte.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._sizes = np.array([len(token or "") for token in tokens])
        self.chunks = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode each batch of chunks as one pre-tokenized text, then split the ids by chunk using token byte lengths."""
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        id_batches = (
            encode([list(words)])[0].ids for words in batched(texts, CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), TOKEN_DTYPE)
        _, chunk_offsets = ragged.from_texts(pa.array(texts, pa.string()))
        token_offsets = np.searchsorted(
            ragged.lengths_to_offsets(self._sizes[ids]), chunk_offsets
        )
        return (
            ragged.to_binary(ids, TOKEN_DTYPE.itemsize * token_offsets)
            .to_numpy(False)
            .tolist()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        data, offsets = ragged.from_texts(texts)
        boundaries = find_pre_token_boundaries(data, offsets)
        ids, chunk_offsets = self.chunks.encode(data, boundaries)
        return ids, chunk_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def load(definition: bytes) -> ByteBpe:
    """Return the worker's tokenizer, reusing its cache across tasks. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteBpe(definition)
