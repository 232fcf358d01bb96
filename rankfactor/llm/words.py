"""Tokenize a batch of texts into flat arrays, so tasks can avoid per-word loops."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from rankfactor.llm.batches import sizes_to_offsets

# Lookup tables that flag which of the 256 byte values are part of a word.
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.

    ``data`` holds the UTF-8 encoded texts, with a newline before and after each one.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b"\n".join([b"", *encoded, b""])
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in encoded])
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary(self, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words (A-Z lowercased by default) and each word's index into them."""
        if not len(self):
            return pa.array([], pa.large_string()), np.zeros(0, np.int32)
        data = pa.py_buffer(self.data.lower() if lower else self.data)
        n_spans = len(self._edges) - 1
        words_and_gaps = pa.LargeStringArray.from_buffers(
            n_spans, pa.py_buffer(self._edges), data
        )
        encoded = words_and_gaps.take(np.arange(0, n_spans, 2)).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def rolling(self, values: np.ndarray, k: int, base: int) -> np.ndarray:
        """Compute a 64-bit polynomial hash in ``base`` of the ``k`` values starting at each word.

        Windows that run past the end of a text are zero-padded.
        """
        positions = np.arange(len(self)) + (k - 1) * self.text_numbers
        padded = np.zeros(len(self) + (k - 1) * (len(self.counts) + 1), np.uint64)
        padded[positions] = values
        n_windows = len(padded) - k + 1
        hashes = padded[:n_windows].copy()
        for offset in range(1, k):
            hashes *= np.uint64(base)
            hashes += padded[offset : offset + n_windows]
        return hashes[positions]

    def code_points(
        self, offsets: np.ndarray, text_idx: np.ndarray | int
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        starts = self.text_starts[text_idx]
        n_continuation = np.searchsorted(self._trailing, offsets) - np.searchsorted(
            self._trailing, starts
        )
        return offsets - starts - n_continuation

    @cached_property
    def _trailing(self) -> np.ndarray:
        """Offsets of the UTF-8 continuation bytes."""
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)
