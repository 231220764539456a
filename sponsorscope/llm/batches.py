"""Executor-side helpers for bounded row batching and array arithmetic."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_ROWS_PER_SLICE = 64


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, copying one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_SLICE).columns
                )
            )


def chunk_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group items into chunks, emitting each as soon as its total weight reaches ``limit``."""
    chunk, total_weight = [], 0
    for item in items:
        chunk.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield chunk
            chunk, total_weight = [], 0
    if chunk:
        yield chunk


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty list of tuples to an Arrow record batch."""
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing hash to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 29
    return mixed
