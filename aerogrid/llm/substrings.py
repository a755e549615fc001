"""Deduplicate passages that appear in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted
into the set by a common offset smaller than the period. Two occurrences of a long passage therefore
always share a shorter n-gram, an anchor, that starts at a cover position in both. Only anchors are
hashed and shuffled; full windows are hashed only around the anchors that turn out to be shared.
(Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking", 2003.)
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogrid.llm.batching import split_batches
from aerogrid.llm.shared_keys import find_shared_keys
from aerogrid.llm.words import (
    SECOND_HASH,
    TokenizedTexts,
    enumerate_runs,
    mix64,
    encode_utf8,
)

# Typical size of a word including its space. Only used to size the shuffle buckets.
_WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    period: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller integer id.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by single spaces. Windows are matched against the original input, before
    any removal. ``period`` affects cost but not the result: a longer period produces fewer but
    shorter anchors.

    Null or blank texts have no words, and long texts are never truncated. Passages repeated only
    within one id are kept, so duplicate rows do not remove each other's words. Rows with a null id
    keep all their words and do not affect other rows. Other columns are ignored regardless of their
    names, and empty input produces empty output.
    """
    if not 1 <= period <= window_words:
        raise ValueError("the period must be between 1 and the words of a window")
    search = _PassageSearch(window_words, period, difference_cover(period))
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("owner"), encode_utf8(text_col).alias("text")
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_anchors = text_bytes / _WORD_BYTES * len(search.cover) / period

    # A false-positive anchor only adds a few windows to check and does not change the result.
    texts_with_id = texts.filter(F.isnotnull("owner"))
    shared_anchors = find_shared_keys(
        texts_with_id, search.anchors, estimated_anchors, short_keys=True
    )
    # Blank out texts without anchors instead of filtering them, so both joins reuse one shuffle.
    anchored_texts = _join_shared_keys(texts, shared_anchors).withColumn(
        "text", F.when(F.isnotnull("keys"), F.col("text")).otherwise(F.lit(b""))
    )
    shared_windows = find_shared_keys(
        anchored_texts, search.windows_around, estimated_anchors
    )
    duplicate_windows = shared_windows.filter(
        ~F.col("least").eqNullSafe(F.col("owner"))
    )
    deduplicated = _join_shared_keys(texts, duplicate_windows).mapInArrow(
        search.cut, "owner bigint, n_words bigint, n_removed bigint, kept_text binary"
    )
    kept_text = F.col("kept_text").cast("string")
    return deduplicated.select(
        F.col("owner").alias(id_col), "n_words", "n_removed", kept_text
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Greedily choose a small set whose differences cover all residues modulo ``period``."""

    def count_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a in residues for b in residues})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return tuple(sorted(cover))


def _join_shared_keys(texts: DataFrame, shared_keys: DataFrame) -> DataFrame:
    keys_by_owner = shared_keys.groupBy("owner").agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    return texts.join(keys_by_owner.hint("merge"), "owner", "left")


@dataclass(frozen=True)
class _PassageSearch:
    """The three executor-side passes: hash anchors, hash candidate windows, remove duplicates."""

    window_words: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor_words(self) -> int:
        return self.window_words - self.period + 1

    def anchors(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash every anchor-length n-gram that starts at a cover position."""
        words = TokenizedTexts(batch["text"])
        text_idx, starts = self._anchor_starts(words)
        keys = words.hash_runs(starts, self.anchor_words)
        return batch["owner"].to_numpy()[text_idx], keys, keys >> 32

    def windows_around(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash every window that contains a shared anchor listed in its text's ``keys``."""
        words = TokenizedTexts(batch["text"])
        shared_starts = _filter_starts_by_keys(
            batch, words, *self._anchor_starts(words), self.anchor_words
        )
        near_anchor = _coverage_mask(
            words, np.maximum(shared_starts - self.period + 1, 0), shared_starts + 1
        )
        text_idx, starts = _ngram_starts(words, self.window_words)
        text_idx = text_idx[near_anchor[starts]]
        starts = starts[near_anchor[starts]]
        return (
            batch["owner"].take(text_idx).to_numpy(),
            words.hash_runs(starts, self.window_words),
            words.hash_runs(starts, self.window_words, SECOND_HASH),
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the words covered by the duplicate windows listed in each text's ``keys``."""
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            ngram_size = self.window_words
            starts = _filter_starts_by_keys(
                batch, words, *_ngram_starts(words, ngram_size), ngram_size
            )
            is_removed = _coverage_mask(words, starts, starts + ngram_size)
            yield pa.record_batch(
                {
                    "owner": batch["owner"],
                    "n_words": words.counts,
                    "n_removed": np.diff(
                        np.searchsorted(np.flatnonzero(is_removed), words.first)
                    ),
                    "kept_text": words.joined(~is_removed),
                }
            )

    def _anchor_starts(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        text_idx, starts = _ngram_starts(words, self.anchor_words)
        in_cover = np.isin(np.arange(self.period), self.cover)
        is_anchor = in_cover[(starts - words.first[text_idx]) % self.period]
        return text_idx[is_anchor], starts[is_anchor]


def _ngram_starts(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word index of every n-gram of ``ngram_size`` words."""
    text_idx, position = enumerate_runs(np.maximum(words.counts - ngram_size + 1, 0))
    return text_idx, words.first[text_idx] + position


def _filter_starts_by_keys(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """Return the ``starts`` of n-grams whose 64-bit or 32-bit hash is in their text's ``keys``."""
    salts = mix64(np.arange(len(batch), dtype=np.uint64)).view(np.int64)
    keys = batch["keys"].flatten().to_numpy()
    key_counts = pc.list_value_length(batch["keys"]).fill_null(0).to_numpy()
    text_idx, starts = (
        text_idx[key_counts[text_idx] > 0],
        starts[key_counts[text_idx] > 0],
    )
    hashes = words.hash_runs(starts, ngram_size).astype(keys.dtype)
    is_match = pc.is_in(
        hashes ^ salts[text_idx], pa.array(keys ^ np.repeat(salts, key_counts))
    )
    return starts[is_match.to_numpy(zero_copy_only=False)]


def _coverage_mask(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the ``[start, end)`` ranges."""
    size = words.first[-1] + 1
    depth = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return depth[:-1] > 0
