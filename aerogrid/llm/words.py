"""Vectorized tokenization of texts into arrays of word offsets and hashes. Runs on executors."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Odd multipliers, each of which defines an independent rolling hash of word n-grams.
FIRST_HASH = 0x9E3779B97F4A7C15
SECOND_HASH = 0xD1342543DE82EF95


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes for :class:`TokenizedTexts`, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([np.zeros(1, counts.dtype), np.cumsum(counts)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


class TokenizedTexts:
    """UTF-8 ``texts`` split into words on ASCII whitespace (space and control codes 9 to 13).

    Words are indexed across all texts; text ``i`` has ``counts[i]`` words starting at ``first[i]``.
    ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.to_pylist()
        joined = b" ".join([b"", *texts, b" " * 8])
        self._data = joined.lower() if fold_case else joined
        byte_values = np.frombuffer(self._data, np.uint8)
        in_word = (byte_values != 32) & (byte_values - 9 > 4)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.first = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.first)

    def hash_runs(
        self,
        starts: np.ndarray,
        ngram_sizes: np.ndarray | int,
        multiplier: int = FIRST_HASH,
    ) -> np.ndarray:
        """Return a position-independent 64-bit hash of the n-gram at each of ``starts``."""
        num_words = len(self._hashes)
        powers = np.cumprod(np.full(num_words, multiplier, np.uint64))
        inverses = np.cumprod(
            np.full(num_words, pow(multiplier, -1, 1 << 64), np.uint64)
        )
        prefix_sums = counts_to_offsets(self._hashes * powers)
        return mix64(
            (prefix_sums[starts + ngram_sizes] - prefix_sums[starts]) * inverses[starts]
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        offsets = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        selected_idx = np.flatnonzero(keep_mask)
        texts = pa.LargeListArray.from_arrays(
            np.searchsorted(selected_idx, self.first),
            words_and_separators.take(2 * selected_idx),
        )
        return pc.binary_join(texts, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        """Per-word hashes, computed by summing the hashes of each word's 8-byte chunks."""
        lengths = self._ends - self._starts
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = enumerate_runs(chunk_counts)
        bytes_left = (lengths[word_idx] - 8 * chunk_idx).view(np.uint64)
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        chunks = uint64_view[self._starts[word_idx] + 8 * chunk_idx] << (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        return np.diff(
            counts_to_offsets(mix64(chunks + bytes_left * FIRST_HASH))[
                counts_to_offsets(chunk_counts)
            ]
        )
