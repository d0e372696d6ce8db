"""Vectors as exact integers, and arrays of totals over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components beyond this would take squared distances out of the range of a long.
LARGEST = 1 << 27


def is_usable(vector: str, dimension: int) -> Column:
    """Whether a vector has this many components, none of them null, NaN or infinite."""
    return (F.size(vector) == dimension) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def as_integers(column: pa.ListArray, scale: int) -> np.ndarray:
    """One row of integers floor(scale * x) per vector; all vectors are equally long."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype("f8") * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise OverflowError(f"a vector component times {scale} exceeds {LARGEST}")
    return values.astype("i8").reshape(len(column), len(values) // max(1, len(column)))


def nearest_of(rows: np.ndarray, entries: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and its distance, from candidate pairs sorted by row and entry.

    Every row has a candidate; of equally near entries the first one wins.
    """
    opens = np.flatnonzero(np.append(True, np.diff(rows) != 0))
    least = np.minimum.reduceat(distances, opens)
    at = np.flatnonzero(distances == np.repeat(least, np.diff(np.append(opens, len(rows)))))
    first = at[np.append(True, np.diff(rows[at]) != 0)]
    return entries[first], least


def total_over_tasks(table: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all batches of an array of longs, whose size does not depend on the data.

    Each task adds up its own batches, so only one array per task is shuffled.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, "i8")
        for batch in batches:
            if batch.num_rows:
                total += partial(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype("i4")), pa.array(total.ravel()[used])], ["cell", "n"])

    found = table.mapInArrow(added, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(np.prod(shape)), "i8")
    total[found["cell"].to_numpy("i8")] = found["n"].to_numpy("i8")
    return total.reshape(shape)
