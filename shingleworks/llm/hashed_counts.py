"""Counts of hashed items over a whole table, in an array of fixed size."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 256


def hashed_counts(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], scale: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of the ``uint32`` array that ``count`` makes of a task's rows, passed through ``scale``.

    The arrays are summed in parts on the executors.  Only the scaled sum
    reaches the driver; its size is that of one task's array.  ``count`` must
    return an array whose length is a multiple of ``PARTS``.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count(batches)
        parts = [zlib.compress(p.tobytes(), 1) for p in counts.reshape(PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                counts = np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint32)
                sums[part] = sums.get(part, 0) + counts.astype(np.uint64)
        done = [scale(s).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(done, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    parts = rows.mapInArrow(partial, schema).repartition("part").mapInArrow(total, schema).collect()
    kind = scale(np.zeros(1, np.uint64)).dtype
    return np.concatenate([np.frombuffer(r.counts, kind) for r in sorted(parts, key=lambda r: r.part)] or [np.zeros(0, kind)])
