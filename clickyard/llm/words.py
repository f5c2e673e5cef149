"""Vectorized tokenization and word hashing for a batch of texts, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np

from clickyard.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    run_ids,
    concat_ranges,
    run_offsets,
)

# Lookup tables marking which of the 256 byte values are word characters.
NON_SPACE_BYTES = bytes(not bytes([value]).isspace() for value in range(256))
ALNUM_OR_NON_ASCII_BYTES = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts as ordered byte spans of ``joined``. ``counts`` is the word count per text."""

    joined: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text of each word."""
        return run_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each full word."""
        hashes = self.stem_hashes(8) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._bytes_at(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        chunks = mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_word_idx] += np.add.reduceat(
            chunks, run_offsets(extra_chunk_counts)
        )
        return hashes

    def pairs(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each bigram, computed from ``word_hashes``."""
        text_idx = self.owners
        second_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
        return text_idx[second_idx], mix64(
            word_hashes[second_idx - 1] * GOLDEN_GAMMA + word_hashes[second_idx]
        )

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``prefix_length`` bytes (at most eight)."""
        return mix64(
            self._bytes_at(self.starts, np.minimum(self.lengths, prefix_length))
        )

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.joined) - 7, "<u8", self.joined, strides=(1,)
        )
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: list[bytes], word_bytes: bytes = NON_SPACE_BYTES) -> Words:
    """Tokenize texts into maximal runs of ``word_bytes``. Splits on ASCII whitespace by default."""
    joined = b" ".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(joined.translate(word_bytes), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(
        joined,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, text_ends)),
    )
