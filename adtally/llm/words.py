"""Vectorized word tokenization and n-gram encoding for batches of texts."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from adtally.llm import ragged


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, a bijection that distributes them uniformly."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class Words:
    """A batch of texts tokenized on ASCII whitespace (space, and tab through carriage return).

    ``bounds`` holds each text's word offsets, and ``codes`` indexes into ``vocabulary``. ``data`` holds the
    concatenated bytes of all texts: ``starts`` and ``ends`` delimit its words, and ``data_bounds`` its texts.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.data_bounds = ragged.from_texts(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.data_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(in_word[boundaries[:-1]])
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.data_bounds)
        self.counts = np.diff(self.bounds)
        encoded = ragged.to_binary(
            self.data[in_word], ragged.lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.codes)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.parent_indices(self.bounds)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def _widen(
        self, values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Combine per-word values into per-n-gram values by repeatedly doubling the window, up to ``width``."""
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            values = combine(
                values, (np.roll(values, -step) + 1) * (self.remaining > step)
            )
            current_width += step
        return values

    def window_codes(self, width: int) -> np.ndarray:
        """Return a collision-free, batch-local code for the n-gram starting at each word.

        Codes are assigned in order of first appearance. N-grams are truncated at the end of their text.
        """
        return self._widen(
            self.codes.astype(np.int64),
            width,
            lambda head, tail: pd.factorize(head << 32 | tail)[0],
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, comparable across batches."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )
        return self._widen(
            hashes[self.codes], width, lambda head, tail: mix64(3 * head + tail)
        )
