"""Encode a corpus in chunks. When tokens cannot span chunk boundaries, each distinct chunk is encoded only once."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from adtally.llm import ragged

TOKEN_DTYPE = np.dtype("<i4")
MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_LENGTH = 64


class ChunkEncoder:
    """Adds a bounded cache to a function that encodes chunks as serialized token ids."""

    def __init__(self, encode_chunks: Callable[[list[bytes]], Sequence[bytes]]):
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def look_up(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if cache_misses:
            if len(self._known) > MAX_CACHED_CHUNKS:
                self._known.clear()
            for index, ids in zip(
                cache_misses,
                self._encode_chunks([chunks[index] for index in cache_misses]),
                strict=True,
            ):
                encoded[index] = ids
                if len(chunks[index]) <= MAX_CACHED_CHUNK_LENGTH:
                    self._known[chunks[index]] = ids
        return encoded

    def encode(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``data`` at ``boundaries`` and return the concatenated token ids and per-chunk offsets."""
        chunks = ragged.to_binary(data, boundaries).dictionary_encode()
        encoded_chunks = pa.array(
            self.look_up(chunks.dictionary.to_numpy(False).tolist()), pa.large_binary()
        )
        ids, offsets = ragged.from_texts(encoded_chunks.take(chunks.indices))
        return ids.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
