"""A frequency table of fixed size over any number of 64-bit hashes.

Every hash counts in one of ``BUCKETS`` buckets, so the table (4 MB) can be sent
to all tasks however large the corpus is. A bucket's count is never below the
count of a hash in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1 << 20
_SHIFT = np.uint64(44)
_REGIONS = 256


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> _SHIFT).astype(np.int64)


def bucket_counts(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """How many of the hashes that ``hashes_of`` finds in all batches of ``df`` fall in each bucket."""

    def as_rows(counts: np.ndarray) -> pa.RecordBatch:
        regions = counts.reshape(_REGIONS, -1)
        used = np.flatnonzero(regions.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([regions[r].tobytes() for r in used], pa.binary())],
            ["region", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for hashes in hashes_of(batch):
                counts += np.bincount(bucket(hashes), minlength=BUCKETS).astype(np.uint32)
        yield as_rows(counts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.uint32)
        regions = counts.reshape(_REGIONS, -1)
        for batch in batches:
            for region, part in zip(*(c.to_pylist() for c in batch.columns)):
                regions[region] += np.frombuffer(part, np.uint32)
        yield as_rows(counts)

    schema = "region int, counts binary"
    table = np.zeros((_REGIONS, BUCKETS // _REGIONS), np.uint32)
    for row in df.mapInArrow(count, schema).repartition("region").mapInArrow(add_up, schema).collect():
        table[row.region] = np.frombuffer(row.counts, np.uint32)
    return table.reshape(-1)
