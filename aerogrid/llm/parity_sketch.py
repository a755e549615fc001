"""Parity sketches of word shingle sets. Runs on executors.

Each shingle is XORed into the sketch cell selected by its hash. Shingles common to two sets cancel
out, so the Hamming distance between sketches is at most the size of the sets' symmetric difference.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerogrid.llm.batching import split_batches
from aerogrid.llm.words import TokenizedTexts, enumerate_runs, mix64, counts_to_offsets

PROFILE_SCHEMA = (
    "size bigint, owner bigint, checksum bigint, needed array<bigint>, cells bigint"
)

# Ratio between the upper bounds of consecutive size bands. Low thresholds use a larger ratio.
_BAND_RATIO = Fraction(3, 2)

# Sketch cells allocated per shingle of a band's maximum allowed symmetric difference.
_CELLS_PER_DIFFERENCE = 1.25


class Sketcher:
    """Builds sketches of ``shingle_words``-word shingles for a Jaccard join at ``threshold``.

    Sets in the same size band have equal-length sketches. A pair is detected in the band of its
    smaller set, so a set that could match one in the band below is also sketched for that band.
    The lowest bit of a cell key stores the band's parity to distinguish the two sketches.
    """

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        ratio = Fraction(threshold).limit_denominator(10_000)
        self._shingle_words, self._shared, self._whole = (
            shingle_words,
            *ratio.as_integer_ratio(),
        )
        upper_bounds = [0, 1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / ratio))
            )
        self._tops = np.array(upper_bounds)
        self._cells = np.ceil(
            (self._slack(self._tops) + 1) * _CELLS_PER_DIFFERENCE
        ).astype(int)

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each batch's ``text`` column with the :data:`PROFILE_SCHEMA` columns.

        ``owner`` and ``checksum`` together fingerprint the shingle set. ``needed`` holds the
        minimum number of cells that its even-band and odd-band sketches share with a similar set.
        """
        for batch in split_batches(batches):
            shingles, sizes = self._sets(batch["text"])
            doc_idx, band = self._bands(sizes)
            min_shared_cells = np.zeros((len(batch), 2), np.int64)
            capped_sizes = np.minimum(sizes[doc_idx], self._tops[band])
            min_shared_cells[doc_idx, band & 1] = self._cells[band] - self._slack(
                capped_sizes
            )
            profile = {
                "size": sizes,
                "owner": _segment_sums(shingles, sizes),
                "checksum": _segment_sums(mix64(shingles), sizes),
                "needed": pa.array(min_shared_cells.tolist()),
                "cells": np.bincount(doc_idx, self._cells[band], len(batch)).astype(
                    np.int64
                ),
            }
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | profile
            )

    def cells(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sketch cell's ``owner``, its key, and its key without the band parity bit.

        The key is a hash of the cell's band, position and value.
        """
        shingles, sizes = self._sets(batch["text"])
        doc_idx, band = self._bands(sizes)
        cell_offsets = counts_to_offsets(self._cells[band])
        sketch_idx, position = enumerate_runs(sizes[doc_idx])
        hashes = shingles[counts_to_offsets(sizes)[doc_idx][sketch_idx] + position]
        cell_idx = ((hashes >> 33).view(np.int64) * self._cells[band][sketch_idx]) >> 31
        values = np.zeros(cell_offsets[-1], np.uint64)
        np.bitwise_xor.at(values, cell_offsets[sketch_idx] + cell_idx, hashes)

        sketch_idx, position = enumerate_runs(self._cells[band])
        address = (band[sketch_idx] << 40 | position).view(np.uint64)
        keys = mix64(values + mix64(address)) << 1 | (address >> 40 & 1)
        return _segment_sums(shingles, sizes)[doc_idx][sketch_idx], keys, keys >> 1

    def compare(
        self, tile: pa.Table, left_rows: range, right_rows: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tile's similar pairs, skipping those that share a lower id in ``groups``.

        Sketches with one-bit cells prune most pairs; the rest are verified by exact intersection.
        """
        shingles, sizes, doc_idx = self._tile_sets(tile)
        num_bits = 4 * int(self._slack(sizes.max())) + 64
        sketches = _build_parity_bitmaps(
            len(tile), doc_idx, (shingles % num_bits).view(np.int64)
        )
        bitsets = _encode_shared_values(len(tile), doc_idx, shingles)
        groups = tile["groups"].combine_chunks()
        member_idx = pc.list_parent_indices(groups).to_numpy()
        group_ids = groups.flatten().to_numpy()
        is_lower = group_ids < tile["group"][0].as_py()
        lower_groups = _encode_shared_values(
            len(tile), member_idx[is_lower], group_ids[is_lower]
        )

        matches = []
        for a in left_rows:
            b = np.arange(max(a + 1, right_rows.start), right_rows.stop)
            b = b[~(lower_groups[b] & lower_groups[a]).any(axis=1)]
            b = b[
                self._is_close(
                    sizes[a] + sizes[b], _popcount_rows(sketches[b] ^ sketches[a])
                )
            ]
            total = sizes[a] + sizes[b]
            matches.append(
                b[
                    self._is_close(
                        total, total - 2 * _popcount_rows(bitsets[b] & bitsets[a])
                    )
                ]
            )
        yield np.repeat(left_rows, list(map(len, matches))), np.concatenate(matches)

    def near_pivot(
        self,
        radius_factor: Fraction,
        tile: pa.Table,
        left_rows: range,
        right_rows: range,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair the pivot (the tile's first document) with each document near it.

        The maximum Jaccard distance is ``radius_factor * (1 - threshold)``.
        """
        shingles, sizes, doc_idx = self._tile_sets(tile)
        overlap = np.bincount(
            doc_idx[np.isin(shingles, shingles[: sizes[0]])], minlength=len(tile)
        )
        union = sizes + sizes[0] - overlap
        radius = radius_factor * Fraction(self._whole - self._shared, self._whole)
        neighbours = np.flatnonzero(
            (union - overlap) * radius.denominator <= union * radius.numerator
        )[1:]
        yield np.zeros_like(neighbours), neighbours

    def _tile_sets(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return :meth:`_sets` for a whole tile, plus the document index of each shingle."""
        batch_sets = [
            self._sets(batch["text"]) for batch in split_batches(tile.to_batches())
        ]
        shingles, sizes = (np.concatenate(arrays) for arrays in zip(*batch_sets))
        return shingles, sizes, np.repeat(np.arange(len(tile)), sizes)

    def _is_close(self, total_size: np.ndarray, difference: np.ndarray) -> np.ndarray:
        """Check whether two sets with this symmetric ``difference`` meet the Jaccard threshold."""
        return self._whole * (total_size - difference) >= self._shared * (
            total_size + difference
        )

    def _slack(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of a set of ``size`` and a larger match."""
        return size * (self._whole - self._shared) // self._shared

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and size band of each sketch."""
        primary_band = np.searchsorted(self._tops, sizes)
        can_match_lower = (
            sizes * self._shared <= self._tops[primary_band - 1] * self._whole
        )
        doc_idx, band_offset = np.nonzero(
            np.column_stack([sizes > 0, (sizes > 0) & can_match_lower])
        )
        return doc_idx, primary_band[doc_idx] - band_offset

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct shingle hashes, flattened, and the count per document."""
        words = TokenizedTexts(texts, fold_case=True)
        widths = np.clip(words.counts, 1, self._shingle_words)
        counts = words.counts - widths + 1
        doc_idx, position = enumerate_runs(counts)
        shingles = words.hash_runs(words.first[doc_idx] + position, widths[doc_idx])
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        is_distinct = (position == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_distinct], np.bincount(
            doc_idx[is_distinct], minlength=len(texts)
        )


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[counts_to_offsets(sizes)]).view(np.int64)


def _popcount_rows(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _build_parity_bitmaps(
    num_rows: int, row_idx: np.ndarray, bit_idx: np.ndarray
) -> np.ndarray:
    """Create ``num_rows`` zeroed bitmaps and toggle the bit at each ``(row_idx, bit_idx)``."""
    packed = np.zeros((num_rows, bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_xor.at(
        packed, (row_idx, bit_idx >> 6), np.uint64(1) << (bit_idx & 63).view(np.uint64)
    )
    return packed


def _encode_shared_values(
    num_rows: int, row_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Encode each row's distinct ``values`` as a bitmap, omitting values unique to one row."""
    _, value_idx, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[value_idx]
    return _build_parity_bitmaps(
        num_rows, row_idx[is_shared], (np.cumsum(counts > 1) - 1)[value_idx[is_shared]]
    )
