"""Vectorized word splitting and hashing for text batches, avoiding a Python object per word."""

from collections.abc import Sequence

import numpy as np
import xxhash

from ledgerflow.llm.arrays import sliding_uint64, mix64, lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MAX_VECTORIZED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word boundaries in a batch of texts split on ``separators``, which must include a space.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` begins at ``text_starts[t]`` and contains
    the words from ``offsets[t]`` up to ``offsets[t + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ) -> None:
        joined = b" ".join([b"", *texts, b""])
        self.data = joined.lower() if lower else joined
        translation_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(translation_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.stops = boundaries[1::2].copy()
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def take(self, selection: slice | np.ndarray) -> list[bytes]:
        """Return the words selected by a slice, index array or boolean mask."""
        spans = zip(self.starts[selection].tolist(), self.stops[selection].tolist())
        return [self.data[start:stop] for start, stop in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending]) ^ chunk
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.stops[index]]
            )
        return mix64(hashes)
