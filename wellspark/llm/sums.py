"""Arrays that tasks make of their rows, summed on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Pieces that an array is cut into, so that several tasks add up.
PIECES = 16


def summed(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """The sum of the flat arrays that `part` makes of the partitions, None if it makes none.

    Only the sum reaches the driver, however many partitions there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part(batches)
        if total is not None:
            pieces = [piece.astype(np.float32).tobytes() for piece in np.array_split(total, PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int64()), pa.array(pieces, pa.binary())], ["piece", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, total = 0, 0.0
        for batch in batches:
            for number, part in zip(batch.column("piece").to_pylist(), batch.column("part"), strict=True):
                piece, total = number, total + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["piece", "part"])

    schema = "piece long, part binary"
    found = sorted(rows.mapInArrow(run, schema).groupBy("piece").applyInArrow(add, schema).collect())
    return np.concatenate([np.frombuffer(row.part, np.float32) for row in found]) if found else None
