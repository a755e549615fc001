"""Limit task memory usage by splitting input into batches and releasing unused memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per slice. Texts are never split, so a long text can exceed this.
SLICE_BYTES = 2 << 20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap ``transform`` to call :func:`release_memory` after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's pool and the C allocator used by NumPy.

    Executors reuse Python workers between tasks, so idle workers would otherwise retain it.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to roughly :data:`SLICE_BYTES` of ``text`` each."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        split_indices = (
            np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // SLICE_BYTES)) + 1
        )
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def batch_by_size[Item](
    limit: int, items: Iterable[tuple[int, Item]]
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for size, item in items:
        batch.append(item)
        if (batch_size := batch_size + size) >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
