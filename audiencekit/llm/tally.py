"""Counts over a whole table in an array of fixed size.

Values are counted by bucket. The array is the same size for every input, so it can be
broadcast; on large inputs buckets are shared by more values. Callers use the counts only
to order or to pre-filter, never to decide a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from audiencekit.llm.words import mix

BUCKETS = 1 << 20
SLICES = 32


def bucket_of(values: np.ndarray) -> np.ndarray:
    """The bucket of each 64-bit value."""
    return (mix(values.view(np.uint64)) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _rows(counts: np.ndarray, slices: list[int]) -> Iterator[pa.RecordBatch]:
    parts = counts.reshape(len(slices), -1)
    for i, part in zip(slices, parts):
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["slice", "counts"])


def tally(df: DataFrame, values: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Count the 64-bit values that `values` gives for the rows of `df`, by bucket.

    Every task counts its own rows into one array; the arrays are added up slice by slice
    while they stream in, so a task never holds more than one array.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.uint32)
        for batch in batches:
            for found in values(batch):
                counts += np.bincount(bucket_of(found), minlength=BUCKETS).astype(np.uint32)
        if counts.any():
            yield from _rows(counts, list(range(SLICES)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch["slice"].to_pylist(), batch["counts"]):
                part = np.frombuffer(part.as_buffer(), dtype=np.uint32)
                sums[i] = sums[i] + np.minimum(part, ~sums[i]) if i in sums else part
        for i, part in sums.items():
            yield from _rows(part, [i])

    schema = "slice int, counts binary"
    total = np.zeros((SLICES, BUCKETS // SLICES), dtype=np.uint32)
    # SLICES rows of a fixed size come back, whatever the input.
    for i, part in df.mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect():
        total[i] = np.frombuffer(part, dtype=np.uint32)
    return total.reshape(-1)
