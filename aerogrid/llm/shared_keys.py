"""Find the few keys shared by multiple owners among trillions of hashes.

One row per hash would make the shuffle several times larger than the corpus. Hashes are instead
shuffled as arrays, one per input batch and bucket, and only shared keys are exploded into rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogrid.llm.batching import batch_by_size, with_memory_release, split_batches
from aerogrid.session import get_shuffle_partitions

# Target number of entries per bucket; a task keeps one bucket in memory.
BUCKET_ENTRIES = 1_000_000

# Owner counts at which a key is flagged as hot (``crowded``), per input batch and per bucket.
SLICE_CROWD, BUCKET_CROWD = 4, 1024

# Maps a batch of rows to each entry's owner, its key, and a second hash used for bucketing.
EntryExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]

_COLUMNS = ("owner", "key", "crowded")


def find_shared_keys(
    rows: DataFrame,
    entries: EntryExtractor,
    expected_entries: float,
    short_keys: bool = False,
) -> DataFrame:
    """Return each ``owner`` of every shared ``key``, with the key's minimum owner as ``least``.

    ``rows`` must have a binary ``text`` column, and ``entries`` extracts their keys. To avoid skew,
    the owners of a hot key (flagged ``crowded``) are never collected in one task: once a hot key is
    detected, all but its minimum owner are resolved early with a null ``least``, and the minimum
    owner represents them downstream. An owner of a hot key may be returned more than once.
    ``expected_entries`` only determines the number of buckets.

    With ``short_keys``, only the lower 32 bits of each key are shuffled and returned. This halves
    the shuffle with no false negatives, but about one key in 4,000 is a false positive.
    """
    key_sql_type, key_type = ("int", np.int32) if short_keys else ("bigint", np.int64)
    array_fields = (
        f"owner array<bigint>, key array<{key_sql_type}>, crowded array<boolean>"
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    buckets = num_partitions * max(
        1, math.ceil(expected_entries / (num_partitions * BUCKET_ENTRIES))
    )
    # Sort so that a retried task sees the same batches and therefore detects the same hot keys.
    sorted_df = rows.sortWithinPartitions(F.xxhash64(*rows.columns))
    bucket_fn = with_memory_release(
        partial(_bucket_entries, entries, buckets, key_type)
    )
    search_fn = with_memory_release(_find_shared_in_bucket)
    return (
        sorted_df.mapInArrow(bucket_fn, f"bucket int, settled boolean, {array_fields}")
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            search_fn,
            f"owner bigint, key {key_sql_type}, crowded boolean, least bigint",
        )
    )


def _bucket_entries(
    entries: EntryExtractor,
    buckets: int,
    key_type: type,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        owner, key, bucket_hash = entries(batch)
        entries_pdf = pd.DataFrame(
            {"owner": owner, "key": key.view(np.int64), "crowded": False}
        )
        entries_pdf["bucket"] = (bucket_hash % buckets).astype(np.int32)
        singletons, candidates, resolved = _preaggregate_entries(
            entries_pdf, SLICE_CROWD
        )
        # Restore the original owner order so that the owner arrays compress to almost nothing.
        unresolved = pd.concat([singletons, candidates]).sort_index()
        yield _pack(unresolved.astype({"key": key_type}), settled=False)
        # Resolved entries only pass through, so they can go to any bucket that balances the load.
        salted_bucket = (resolved.owner + TaskContext.get().partitionId()) % buckets
        yield _pack(
            resolved.assign(bucket=salted_bucket).astype({"key": key_type}),
            settled=True,
        )


def _find_shared_in_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    singletons = candidates = None
    sized_batches = ((len(batch["key"].flatten()), batch) for batch in batches)
    for batch in map(pa.concat_batches, batch_by_size(BUCKET_ENTRIES, sized_batches)):
        is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
        entries_pdf = pd.concat(
            [singletons, candidates, _unpack(batch.filter(~is_resolved))],
            ignore_index=True,
        )
        singletons, candidates, resolved = _preaggregate_entries(
            entries_pdf, BUCKET_CROWD
        )
        for output_pdf in (_unpack(batch.filter(is_resolved)), resolved):
            yield _with_min_owner(output_pdf, pa.nulls(len(output_pdf), pa.int64()))
    owners = candidates.groupby("key", sort=False).owner
    is_shared = candidates.crowded | (owners.transform("size") > 1)
    yield _with_min_owner(
        candidates[is_shared], pa.array(owners.transform("min")[is_shared])
    )


def _preaggregate_entries(
    pdf: pd.DataFrame, crowd: int
) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Split entries into singleton keys, deduplicated candidates and resolved hot-key entries."""
    is_candidate = pdf.key.duplicated(keep=False) | pdf.crowded
    candidates = pdf[is_candidate]
    candidates = candidates.assign(
        crowded=candidates.key.isin(candidates.key[candidates.crowded])
    )
    candidates = candidates.drop_duplicates(["key", "owner"])
    owners = candidates.groupby("key", sort=False).owner
    candidates = candidates.assign(
        crowded=candidates.crowded | (owners.transform("size") >= crowd)
    )
    is_resolved = candidates.crowded & (candidates.owner != owners.transform("min"))
    return pdf[~is_candidate], candidates[~is_resolved], candidates[is_resolved]


def _pack(pdf: pd.DataFrame, settled: bool) -> pa.RecordBatch:
    pdf = pdf.sort_values("bucket", kind="stable")
    bucket = pdf.bucket.to_numpy(np.int32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = pa.array(np.append(starts, len(pdf)), pa.int32())
    array_cols = {
        name: pa.ListArray.from_arrays(offsets, pdf[name].to_numpy())
        for name in _COLUMNS
    }
    scalar_cols = {"bucket": bucket[starts], "settled": np.full(len(starts), settled)}
    return pa.record_batch(scalar_cols | array_cols)


def _unpack(batch: pa.RecordBatch) -> pd.DataFrame:
    return pd.DataFrame({name: batch[name].flatten().to_pandas() for name in _COLUMNS})


def _with_min_owner(pdf: pd.DataFrame, least: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pdf[name].to_numpy() for name in _COLUMNS} | {"least": least}
    )
